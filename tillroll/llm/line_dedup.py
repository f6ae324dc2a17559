"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch per line hash estimates on how many distinct sites a line occurs;
sketches merge, so a very common line costs one partial row per task. Only lines whose
estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.common import small, staged
from tillroll.sources.tables import scan_table

#: Lines on at least this many sites are boilerplate.
LEAST_SITES = 5
#: Shorter lines are left alone: they recur in ordinary prose.
LEAST_WORDS = 5
#: Standard error of the sketches. The band that is counted exactly reaches from half to
#: twice the threshold, so a line outside it would need an error of five times this.
SKETCH_ERROR = 0.1


def _hash(line: Column) -> Column:
    """Hash of a line without the white space around it, that of Windows line ends included."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v")))


def boilerplate_lines(docs: DataFrame, least_sites: int = LEAST_SITES, least_words: int = LEAST_WORDS) -> DataFrame:
    """Line hashes on at least ``least_sites`` distinct sources, with the first document of each.

    A null source counts as one site of its own.
    """
    lines = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"),
                         F.explode(F.split("text", "\n")).alias("line"))
             .where(F.size(F.split(F.trim("line"), r"\s+")) >= least_words)
             .select("doc_id", "site", _hash(F.col("line")).alias("hash")))
    spread = staged(lines.groupBy("hash")
                    .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("first"))
                    .where(F.col("sites") >= least_sites / 2), "spread")
    near = spread.where(F.col("sites") < 2 * least_sites)
    exact = (lines.join(small(near.select("hash", "first")), "hash").select("hash", "first", "site").distinct()
             .groupBy("hash", "first").count().where(F.col("count") >= least_sites))
    return staged(exact.select("hash", "first").union(
        spread.where(F.col("sites") >= 2 * least_sites).select("hash", "first")), "boilerplate")


def remove_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and ``n_lines_removed``, replaced if it is there.

    The document with the smallest id keeps the line, so no text leaves the corpus
    altogether. A document that holds nothing else keeps its row, with an empty text.
    Null and empty texts stay as they are; other columns pass through.
    """
    listed = small(boilerplate_lines(docs, least_sites, least_words))
    per_doc = staged(
        docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", _hash(F.col("line")).alias("hash")).join(listed, "hash")
        .where("doc_id != first").groupBy("doc_id").agg(F.collect_set("hash").alias("listed")), "removals")
    # The document travels as one column, so no name of its columns can clash.
    doc, apply = F.col("doc"), F.col("listed").isNotNull()
    lines = F.split(doc["text"], "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("listed", _hash(line)))
    cleaned = (docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(small(per_doc), "doc_id", "left")
               .select("doc", F.when(apply, left).alias("left"), F.size(lines).alias("n_lines")))
    text = F.when(F.col("left").isNotNull(), F.array_join("left", "\n")).otherwise(doc["text"])
    removed = F.when(F.col("left").isNotNull(), F.col("n_lines") - F.size("left")).otherwise(0).cast("bigint")
    return cleaned.select(*[(text if c == "text" else doc[c]).alias(c) for c in docs.columns if c != "n_lines_removed"],
                          removed.alias("n_lines_removed"))


def run_remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that spread over many sites."""
    return remove_boilerplate(scan_table(spark, folder, "documents"))
