"""Keep one row per key: the latest, by a total order.

Both functions number the rows of a key and keep the first. Spark applies such
a limit in every task before the shuffle, so a key with millions of restatements
sends one candidate per task rather than all its rows. Rows are sorted by key on
both sides of the shuffle.

``latest_per_key`` orders by the given columns, then by every other column, all
descending with NULL lowest: the tie rule the warehouse uses throughout (later
load time first, then larger values). ``dedupe_latest`` takes its own order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_by`` (descending, NULL lowest).

    Rows equal in every ordering column are told apart by the remaining
    columns, so the result is deterministic. Output keeps ``df``'s columns.
    NULL keys form one group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    return dedupe_latest(df, keys, [F.desc_nulls_last(c) for c in (*order_by, *rest)])


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
