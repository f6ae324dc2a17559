"""Star-join and grouped-sum building blocks.

The serving views join a fact to dimensions by surrogate key and sum the
fact's measures per dimension attributes. Two rewrites keep those plans cheap
at scale without changing a single result:

* **Eager aggregation.** The fact is summed per join key before any join, so a
  hot key (the best-selling product, the web store) reaches the join as one
  row per key instead of millions, and no row pairs are materialised.
* **Dimension multiplicity.** A dimension may repeat a key. Joining fact rows
  to ``k`` identical dimension rows multiplies them ``k`` times, so each
  dimension is reduced to its distinct attribute tuples with a row count
  ``m`` and the partial sums are scaled by ``m``. Distinct tuples of one key
  stay separate groups, exactly as the literal join would produce them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def dimension_tuples(dim: DataFrame, key: str, attributes: Iterable[str],
                     weight: str) -> DataFrame:
    """Distinct ``(key, *attributes)`` tuples of a dimension with their row count."""
    return dim.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias(weight))


def key_counts(dim: DataFrame, key: str, weight: str) -> DataFrame:
    """Row count per key of a dimension (how many rows a join on ``key`` matches)."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias(weight))


def scaled(total: Column, weight: Column, money: bool) -> Column:
    """``total × weight`` exactly: money as ``decimal(38,2)``, counts as ``bigint``."""
    if money:
        return (total * weight.cast("decimal(18,0)")).cast(MONEY_TOTAL)
    return (total * weight).cast("bigint")


def zero_fill(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Replace NULL measures by 0 after an outer join or aggregation."""
    fills = {m: F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType)) for m in measures}
    return df.withColumns(fills)
