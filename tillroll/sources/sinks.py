"""Writing warehouse tables: create, append, replace, refresh partitions, truncate.

Tables are Parquet folders. Parquet cannot update rows in place, so every
change is computed as a DataFrame and written back whole (or per partition):

* ``replace_table`` writes the new rows beside the table before overwriting it,
  so a table can be rewritten from itself and survives a stop in the middle.
* ``write_partitions`` overwrites only the partitions present in the new rows
  (dynamic partition overwrite). The folder of a partition that became empty is
  removed if this process wrote the table; in any other table the partition is
  overwritten with no rows. A rewrite that was cut short is repeated by
  ``finish_partitions``.
* ``write_batch`` adds the rows of a micro-batch so that a replay replaces them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Tables that this process wrote as a whole.
_OWN_TABLES: set[str] = set()


def new_table(root: str, name: str) -> str:
    """A path for a new table under ``root``."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _by_partition(df: DataFrame, parts: list[str]) -> DataFrame:
    """Group rows of one partition value into few files.

    The rebalance hint shuffles by the partition columns and lets adaptive
    execution split a partition value that holds too many rows and merge
    small ones, so a hot day neither lands in one task nor leaves many tiny
    files.
    """
    return df.hint("rebalance", *parts) if parts else df


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table, with its declared column order when ``schema`` is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write ``df`` as the whole table at ``path`` (replacing earlier contents)."""
    parts = list(partition_by)
    writer = _by_partition(df, parts).write.mode("overwrite").option(
        "partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    _OWN_TABLES.add(path)


def insert_rows(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Append rows without rewriting existing files."""
    parts = list(partition_by)
    writer = _by_partition(df, parts).write.mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def append_missing(spark: SparkSession, rows: DataFrame, path: str, ids: list[str],
                   schema: StructType) -> DataFrame:
    """Append the rows whose ``ids`` the table at ``path`` lacks; return its rows with these ids.

    Loading the same rows again adds nothing and returns them as first stored. Columns that
    older files of the table lack read as NULL.
    """
    fixed = rows.checkpoint(eager=True)
    new = fixed
    if path_exists(spark, path):
        held = read_table(spark, path, schema).select(*[F.col(c).alias(f"_{c}") for c in ids]).distinct()
        new = fixed.join(held, _same(fixed, held, ids), "left_anti").checkpoint(eager=True)
    insert_rows(new, path)
    wanted = fixed.select(*[F.col(c).alias(f"_{c}") for c in ids]).distinct()
    stored = read_table(spark, path, schema)
    return stored.join(wanted, _same(stored, wanted, ids), "left_semi").select(*rows.columns)


def _same(left: DataFrame, right: DataFrame, ids: list[str]):
    """Equal ``ids``, NULL equal to NULL; the columns of ``right`` are prefixed with ``_``."""
    return reduce(and_, [left[c].eqNullSafe(right[f"_{c}"]) for c in ids])


def replace_table(df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with ``df``, which may be computed from that table.

    The new rows are complete in ``<path>_next`` before the table is touched, so a stop at any
    moment loses nothing: :func:`table_ready` finishes the replacement.
    """
    ahead = f"{path}_next"
    write_table(df, ahead)
    write_table(read_table(df.sparkSession, ahead, df.schema), path)


def table_ready(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a complete table is at ``path``, once a replacement that was cut short is finished."""
    ahead = f"{path}_next"
    if not path_exists(spark, f"{path}/_SUCCESS") and path_exists(spark, f"{ahead}/_SUCCESS"):
        write_table(read_table(spark, ahead, schema), path)
    return path_exists(spark, f"{path}/_SUCCESS")


def truncate_reload(spark: SparkSession, path: str, schema: StructType,
                    rows: DataFrame | None = None) -> DataFrame:
    """Empty the table at ``path`` keeping its schema, optionally refill it, and read it back."""
    write_table(spark.createDataFrame([], schema), path)
    if rows is not None:
        insert_rows(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), path)
    return read_table(spark, path, schema)


def write_partitions(spark: SparkSession, df: DataFrame | None, path: str, partition_col: str,
                     touched: DataFrame, settled: DataFrame | None = None) -> None:
    """Rewrite the partitions in ``touched`` (one column of partition values) from ``df`` and ``settled``.

    Rows of ``df`` are shuffled so that each partition gets few files. ``settled`` has rows that lie
    together by partition already, as read from the table, and are not shuffled. One of the two may be None.

    Partitions present in the rows are overwritten; touched partitions that
    the rows leave empty are removed. The new rows are complete
    in a folder of ``<path>_redo`` before the table is touched, so a stop at any
    moment loses nothing: :func:`finish_partitions` repeats the rewrite.
    """
    redo = new_table(f"{path}_redo", "write")
    touched.select(F.col(touched.columns[0]).alias(partition_col)).distinct().write.parquet(f"{redo}/touched")
    parts = [settled, _by_partition(df, [partition_col]) if df is not None else None]
    reduce(DataFrame.unionByName, [p for p in parts if p is not None]).write.parquet(f"{redo}/rows")
    _apply_partitions(spark, redo, path)
    _file_system(spark, redo).delete(_hadoop_path(spark, redo), True)


def finish_partitions(spark: SparkSession, path: str) -> None:
    """Repeat a partition rewrite of the table at ``path`` that was cut short; call it before reading."""
    if not path_exists(spark, f"{path}_redo"):
        return
    for entry in _file_system(spark, path).listStatus(_hadoop_path(spark, f"{path}_redo")):
        redo = entry.getPath().toString()
        if path_exists(spark, f"{redo}/rows/_SUCCESS") and not path_exists(spark, f"{redo}/applied"):
            _apply_partitions(spark, redo, path)
            _file_system(spark, redo).create(_hadoop_path(spark, f"{redo}/applied")).close()


def _apply_partitions(spark: SparkSession, redo: str, path: str) -> None:
    touched, rows = spark.read.parquet(f"{redo}/touched"), spark.read.parquet(f"{redo}/rows")
    partition_col = touched.columns[0]
    (rows.write.mode("overwrite")  # they lie together by partition
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    emptied = touched.join(rows.select(partition_col).distinct(), partition_col, "left_anti")
    nothing = spark.createDataFrame([], rows.drop(partition_col).schema)
    for folder in [f"{path}/{partition_col}={r[0]}" for r in emptied.collect()]:
        if path in _OWN_TABLES:
            _file_system(spark, folder).delete(_hadoop_path(spark, folder), True)
        elif path_exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Iterable[str] = (),
                settled: bool = False) -> None:
    """Add the rows of one micro-batch, partitioned by ``batch_id`` last.

    A replay of the batch overwrites its own rows and no others. ``settled`` rows lie together by
    partition already and are not shuffled.
    """
    parts = [*partition_by, "batch_id"]
    rows = df.withColumn("batch_id", F.lit(batch_id))
    ((rows if settled else _by_partition(rows, parts)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``, on whatever file system it names."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of the folder at ``path`` with their full paths, hidden ones left out."""
    entries = _file_system(spark, path).listStatus(_hadoop_path(spark, path))
    return sorted(f"{path.rstrip('/')}/{name}" for name in (e.getPath().getName() for e in entries)
                  if not name.startswith(("_", ".")))


def register_table(spark: SparkSession, database: str, name: str, path: str,
                   database_root: str) -> str:
    """Register the Parquet folder at ``path`` as ``database.name`` in the session catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_root}/{database}.db'")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")
    if spark.table(f"{database}.{name}").schema and spark.sql(
            f"DESCRIBE TABLE EXTENDED {database}.{name}").where("col_name = 'Partition Provider'").count():
        spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {database}.{name}")
    return f"{database}.{name}"
