"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns those it keeps, with
the columns of ``documents``; the last returns where each document's tokens lie.

Null and empty texts are scored like any other and match no other document, line or passage.
Rows that share an id go together once a stage rejects one of them; repeated rows are no
near duplicates of each other and stay. Further columns pass through up to the last stage.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import decontaminate, line_dedup, near_duplicates, packing, quality_model
from tillroll.llm.common import small, staged, tokenizer_folder
from tillroll.sources.tables import scan_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; only ids are joined, and broadcast if they are few."""
    return docs.join(small(staged(rejected.select("doc_id"), "rejected")), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality_model.score_quality(docs, scan_table(spark, folder, "labels"))
    return _without(docs, scores.where("predicted = 0"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that spread over many sites; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text").cast("bigint"))
                              .otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    found = decontaminate.find_contamination(docs, scan_table(spark, folder, "benchmark"))
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, f"{tokenizer_folder(None)}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each result for the next."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
