"""Top-k rows per group.

``row_number() <= k`` over a window partitioned by the group lets Spark insert
a group-limit step before the shuffle, so each map task forwards at most ``k``
rows per group and a hot group never sorts all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], order_by: Sequence[Column],
                    n: int, rank_column: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by`` (a total order)."""
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return (df.withColumn(rank_column, F.row_number().over(w))
            .where(F.col(rank_column) <= n))


def top_n(df: DataFrame, order_by: Sequence[Column], n: int,
          rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` under a total order, numbered 1..n.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most ``n`` rows per partition; only those ``n`` rows are numbered.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
