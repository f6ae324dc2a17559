"""Data quality checks: one-pass metrics, duplicate grain keys and orphan references.

``quality_metrics`` evaluates every expectation in a single aggregation over
the table (one scan, partial aggregation, a one-row result) and unpivots it
into one row per check. ``duplicate_keys`` and ``orphan_counts`` reduce the
child table to distinct key values before any comparison, so repeated keys
(a hot key included) cost one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A named check: an aggregate giving a count and a rule on that count."""

    name: str
    value: Column
    passes: Callable[[Column], Column]


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def is_zero(v: Column) -> Column:
    return v == 0


def quality_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check``, ``value`` (bigint) and ``passed``.

    All checks run in one aggregation; a check whose value is NULL fails.
    """
    row = df.agg(*[c.value.cast("bigint").alias(f"_v{i}") for i, c in enumerate(checks)])
    entries = [F.struct(F.lit(c.name).alias("check"), F.col(f"_v{i}").alias("value"),
                        F.coalesce(c.passes(F.col(f"_v{i}")), F.lit(False)).alias("passed"))
               for i, c in enumerate(checks)]
    return row.select(F.inline(F.array(*entries)))


def key_text(columns: Sequence[str]) -> Column:
    """Key values as text joined by ``|``, NULL written as ``NULL``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                              for c in columns])


def duplicate_keys(df: DataFrame, table_name: str, grain: Sequence[str]) -> DataFrame:
    """Key values occurring more than once at ``grain`` (NULLs compare equal)."""
    return (df.groupBy(*grain).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(",".join(grain)).alias("grain"),
                    key_text(grain).alias("key_value"), "occurrences"))


@dataclass(frozen=True)
class Relationship:
    """A reference from ``child_table.child_column`` to ``parent_table.parent_column``.

    Without a parent column, ``has_parent`` tells from a value alone whether it has a parent
    (used for the calendar, whose keys are a rule rather than rows).
    """

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str | None = None
    has_parent: Callable[[Column], Column] | None = None


def reference_values(child: DataFrame, relationships: Sequence[tuple[int, Relationship]]) -> DataFrame:
    """Non-NULL values of several references of one table, read in one pass: relationship, value, rows."""
    references = [F.struct(F.lit(number).alias("relationship"), F.col(r.child_column).cast("bigint").alias("value"))
                  for number, r in relationships]
    return (child.select(F.inline(F.array(*references))).where(F.col("value").isNotNull())
            .groupBy("relationship", "value").agg(F.count(F.lit(1)).alias("rows")))


def orphan_counts(tables: dict[str, DataFrame], relationships: Sequence[Relationship]) -> DataFrame:
    """Per relationship, child rows and distinct values whose non-NULL reference has no parent.

    Every child table is scanned once for all of its references, and every parent column once.
    The values meet their parents in a single join, after repeats are counted.
    """
    numbered = list(enumerate(relationships))
    values = reduce(DataFrame.unionByName, [
        reference_values(tables[child], [(n, r) for n, r in numbered if r.child_table == child])
        for child in dict.fromkeys(r.child_table for r in relationships)])
    parents = []
    for table, column in dict.fromkeys((r.parent_table, r.parent_column) for r in relationships if r.parent_column):
        served = [n for n, r in numbered if (r.parent_table, r.parent_column) == (table, column)]
        keys = tables[table].select(F.col(column).cast("bigint").alias("value")).distinct()
        parents.append(keys.select(F.explode(F.array(*map(F.lit, served))).alias("relationship"), "value"))
    orphans = values.join(reduce(DataFrame.unionByName, parents), ["relationship", "value"], "left_anti")
    for n, r in numbered:
        if r.has_parent:
            orphans = orphans.where((F.col("relationship") != n) | ~F.coalesce(r.has_parent(F.col("value")), F.lit(False)))
    counts = orphans.groupBy("relationship").agg(F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    names = F.array(*[F.struct(F.lit(n).alias("relationship"), F.lit(r.child_table).alias("child_table"),
                               F.lit(r.child_column).alias("child_column"), F.lit(r.parent_table).alias("parent_table"))
                      for n, r in numbered])
    every = counts.sparkSession.range(1).select(F.inline(names))
    return every.join(counts, "relationship", "left").select(
        "child_table", "child_column", "parent_table", F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).alias("orphan_keys"))
