"""Helpers that the corpus operators share: shared storage, size-checked broadcasts, text maps."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Rows of a small table (ids, hashes, counts) that every executor may hold.
BROADCAST_ROWS = 500_000
#: Texts that a Python worker turns into Python strings at a time.
SLICE = 256

_SPARK_TYPES = {"int64": "bigint", "int32": "int", "double": "double", "bool": "boolean",
                "string": "string", "binary": "binary", "list<item: int64>": "array<bigint>",
                "list<item: double>": "array<double>"}
_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a temporary one only for a local session without it."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir") or _local_folders.get(sc.applicationId)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="corpus-")
    return folder.rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from stored files: nothing is computed twice, and a
    lost executor costs a reread only. The files stay until the folder is
    cleared, because the returned DataFrame reads them lazily.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``rows`` rows; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df


def map_documents(docs: DataFrame, fields: list[tuple[str, pa.DataType]],
                  rows_of: Callable[[int, str | None], Iterable[tuple]]) -> DataFrame:
    """Apply ``rows_of(doc_id, text)`` to every document and return the rows that it gives.

    Only the columns doc_id and text are read, whatever else ``docs`` holds.
    """
    schema = pa.schema(fields)

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE):
                part = batch.slice(lo, SLICE)
                rows = [row for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                        for row in rows_of(i, text)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ddl = ", ".join(f"{f.name} {_SPARK_TYPES[str(f.type)]}" for f in schema)
    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def tokenizer_folder(folder: str | None) -> str:
    """The given folder of vocabulary files, or the one that TOKENIZER_DIR names."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder of vocabulary files or set TOKENIZER_DIR")
    return found


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each node of ``edges`` (a, b): columns node, component.

    Alternates large-star and small-star steps, each a grouped minimum and a join,
    until the edges no longer change; every pass is stored, so the plan stays short
    and a node with very many neighbours only adds to a partial minimum.
    """
    pairs = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a and b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = staged(large.union(lowest.where("a != low")).distinct(), "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        step = large.join(lowest, "a")
        pairs = staged(step.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest).distinct(), "edges")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
