"""Scans of stored warehouse tables.

A table is a Parquet dataset named ``<name>.parquet`` inside a layer folder
(or a table registered in the session catalog). Scans are lazy, so filters
and column selections of the jobs are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table by name from ``folder``.

    The warehouse tables have declared schemas (:mod:`tillroll.schemas`); when
    the stored file carries other types the scan fails rather than silently
    re-typing columns.
    """
    df = spark.read.parquet(table_path(folder, name))
    declared = schemas.TABLES.get(name)
    if declared is not None:
        stored = {f.name: f.dataType for f in df.schema.fields}
        wrong = [f.name for f in declared.fields
                 if f.name in stored and stored[f.name] != f.dataType]
        missing = [f.name for f in declared.fields if f.name not in stored]
        if wrong or missing:
            raise ValueError(f"table {name}: columns {missing} missing, {wrong} of another type")
        df = df.select(*[f.name for f in declared.fields])
    return df


def scan_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Scan several tables of one folder."""
    return {name: scan_table(spark, folder, name) for name in names}
