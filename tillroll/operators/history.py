"""Versioned (type 2) dimensions: build, merge, look up, repair and check history.

A version holds a business key's attributes over ``[effective_from,
effective_to)``; the open version has a NULL ``effective_to`` and is current.

* ``scd2_history`` turns a change feed (full states with a time and a
  sequence number) into versions: at equal time the highest sequence wins, and
  a state equal to the previous one (NULL equal to NULL) is no new version.
* ``scd2_merge`` applies a batch, late changes included, by rebuilding only
  the business keys the batch touches; untouched rows pass through unchanged
  and surviving versions keep their surrogate keys.
* ``assign_keys`` numbers new rows without a global sort: rows are hashed
  into buckets, numbered within their bucket, and shifted by the sizes of the
  buckets before them. The numbering depends only on the data, so reruns give
  the same keys.
* ``version_conflicts`` counts overlapping version pairs by a sweep over
  interval ends and starts, never by pairing versions.

Windows are partitioned by business key: a key's versions are ordered within
one task, as a streaming, spillable sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_per_key

FROM, TO, CURRENT = "effective_from", "effective_to", "is_current"


def valid_rows(dim: DataFrame, at: str | None = None, from_col: str = FROM,
               to_col: str = TO, current_col: str = CURRENT) -> DataFrame:
    """Rows in force at ``at`` (half-open interval, NULL end open; NULL start never).

    Without ``at``, the rows flagged current.
    """
    if at is None:
        return dim.where(F.col(current_col))
    moment = F.lit(at).cast(dim.schema[from_col].dataType)
    return dim.where((F.col(from_col) <= moment)
                     & (F.col(to_col).isNull() | (moment < F.col(to_col))))


def same_values(columns: Sequence[str], window) -> Column:
    """True when every column equals its value on the previous row (NULL equal to NULL)."""
    conds = [F.col(c).eqNullSafe(F.lag(c).over(window)) for c in columns]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def collapse_states(states: DataFrame, key: str, ts: str, tracked: Sequence[str]) -> DataFrame:
    """Versions from one state per (key, ts): repeats of the previous state are absorbed.

    Adds ``effective_from`` (the state's time), ``effective_to`` (the next
    version's start) and ``is_current``.
    """
    w = Window.partitionBy(key).orderBy(ts)
    first = F.row_number().over(w) == 1
    kept = states.withColumn("_new", first | ~same_values(tracked, w)).where(F.col("_new"))
    nxt = F.lead(ts).over(Window.partitionBy(key).orderBy(ts))
    return (kept.drop("_new")
            .withColumn(FROM, F.col(ts))
            .withColumn(TO, nxt)
            .withColumn(CURRENT, F.col(TO).isNull()))


#: Rows that one task numbers, on average.
NUMBERED_ROWS = 1_000_000


def assign_keys(df: DataFrame, order_cols: Sequence[str], key_col: str, start_after: int,
                buckets: int = 256, rows_per_bucket: int = NUMBERED_ROWS) -> DataFrame:
    """Add ``key_col``: unique keys ``start_after + 1 ...`` in a data-determined order.

    ``order_cols`` must identify a row. Rows are spread over buckets by
    hash (so one large business key does not fill one bucket), numbered
    within their bucket, and offset by the row counts of lower buckets. The
    number of ``buckets`` grows with the rows, so no task numbers more than about
    ``rows_per_bucket`` of them. The same rows get the same keys again.
    """
    buckets = max(buckets, -(-df.count() // rows_per_bucket))
    bucket = F.pmod(F.xxhash64(*order_cols), F.lit(buckets)).cast("int")
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_bucket")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_bucket", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(key_col, (F.lit(start_after) + F.col("_offset") + F.col("_rn"))
                        .cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Greatest value of ``key_col`` (0 for an empty table)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def latest_states(changes: DataFrame, key: str, ts: str, seq: str) -> DataFrame:
    """One state per (key, ts): the highest ``seq`` (equal repeats count once)."""
    return latest_per_key(changes, [key, ts], [seq])


def scd2_history(changes: DataFrame, key: str, ts: str, seq: str, tracked: Sequence[str],
                 surrogate: str, start_after: int = 0) -> DataFrame:
    """Versions of each business key from a feed of full states.

    Output: ``surrogate``, ``key``, tracked attributes, ``effective_from``,
    ``effective_to``, ``is_current``. Load order plays no part.
    """
    states = latest_states(changes.select(key, ts, seq, *tracked), key, ts, seq)
    versions = collapse_states(states, key, ts, tracked)
    keyed = assign_keys(versions, [key, FROM], surrogate, start_after)
    return keyed.select(surrogate, key, *tracked, FROM, TO, CURRENT)


def reuse_keys(versions: DataFrame, existing: DataFrame, key: str, surrogate: str,
               start_after: int) -> DataFrame:
    """Add ``surrogate``: that of the existing version with the same start, else a new key.

    Of repeated existing versions the greatest key counts; new keys start above ``start_after``.
    """
    known = (existing.groupBy(key, FROM).agg(F.max(surrogate).alias("_old"))
             .withColumnRenamed(key, "_k").withColumnRenamed(FROM, "_f"))
    matched = versions.join(known, (versions[key] == known["_k"])
                            & versions[FROM].eqNullSafe(known["_f"]), "left").drop("_k", "_f")
    # Counted, numbered and returned below: the history is built once for all of them.
    matched = matched.checkpoint(eager=True)
    reused = matched.where(F.col("_old").isNotNull()).withColumnRenamed("_old", surrogate)
    fresh = assign_keys(matched.where(F.col("_old").isNull()).drop("_old"), [key, FROM], surrogate,
                        start_after)
    return reused.unionByName(fresh)


def scd2_merge(dim: DataFrame, batch: DataFrame, key: str, ts: str, seq: str,
               tracked: Sequence[str], surrogate: str, start_after: int | None = None,
               past_changes: DataFrame | None = None) -> DataFrame:
    """The dimension after applying ``batch``, rebuilding only touched business keys.

    A touched key's existing versions become states at their start (the
    greatest surrogate wins at equal starts); a batch change at the same time
    replaces that state. Rebuilt versions whose (key, start) existed keep
    their surrogate; the others get new keys above the dimension's maximum.
    Rerunning the same batch leaves the dimension unchanged. ``start_after``
    (default: the maximum of ``dim``) is the key above which new keys start,
    for callers that pass only part of a stored dimension.

    Versions leave out states that repeat the one before, so a late change
    between two equal states needs ``past_changes``, the changes applied
    earlier: with them the result equals a build from all changes.
    """
    touched = batch.select(key).distinct()
    untouched = dim.join(touched, key, "left_anti")
    old = dim.join(touched, key, "left_semi")
    old_states = old.select(key, F.col(FROM).alias(ts), F.lit(0).alias("_prio"),
                            F.col(surrogate).alias("_rank"), *tracked)
    changes = batch.select(key, ts, seq, *tracked)
    if past_changes is not None:
        changes = changes.unionByName(past_changes.select(*changes.columns).join(touched, key, "left_semi"))
    new_states = (latest_states(changes, key, ts, seq)
                  .select(key, ts, F.lit(1).alias("_prio"), F.col(seq).alias("_rank"),
                          *tracked))
    states = latest_per_key(old_states.unionByName(new_states), [key, ts], ["_prio", "_rank"])
    versions = collapse_states(states.drop("_prio", "_rank"), key, ts, tracked)
    rebuilt = reuse_keys(versions, old, key, surrogate,
                         max_key(dim, surrogate) if start_after is None else start_after)
    return untouched.select(*dim.columns).unionByName(rebuilt.select(*dim.columns))


def scd2_lookup(facts: DataFrame, fact_key: str, fact_ts: str, id_cols: Sequence[str],
                dim: DataFrame, dim_key: str, surrogate: str, out: str) -> DataFrame:
    """Add ``out``: the surrogate of the version of ``fact_key`` valid at ``fact_ts``.

    Equi-join on the business key plus ``from <= ts < to`` (NULL end open); the
    greatest surrogate wins when versions overlap; NULL when none is valid.
    ``id_cols`` identify a fact row.
    """
    versions = dim.select(F.col(dim_key).alias("_bk"), F.col(FROM).alias("_from"),
                          F.col(TO).alias("_to"), F.col(surrogate).alias("_sk"))
    cond = ((facts[fact_key] == versions["_bk"]) & (versions["_from"] <= facts[fact_ts])
            & (versions["_to"].isNull() | (facts[fact_ts] < versions["_to"])))
    joined = facts.join(versions, cond, "left")
    rest = [c for c in facts.columns if c not in id_cols]
    return (joined.groupBy(*id_cols)
            .agg(*[F.first(c).alias(c) for c in rest], F.max("_sk").alias(out))
            .select(*facts.columns, out))


def repair_intervals(dim: DataFrame, key: str, surrogate: str,
                     tracked: Sequence[str]) -> DataFrame:
    """Consistent, non-overlapping versions per business key from a dimension's rows.

    Rows without a start are dropped and exact repeats count once; at equal
    starts the greatest surrogate wins; rows equal to the previous kept row
    are absorbed. Each kept row keeps its surrogate and attributes and is
    closed by the next kept row's start.
    """
    rows = dim.where(F.col(FROM).isNotNull()).select(surrogate, key, *tracked, FROM)
    per_start = latest_per_key(rows, [key, FROM], [surrogate])
    w = Window.partitionBy(key).orderBy(FROM)
    kept = (per_start.withColumn("_new", (F.row_number().over(w) == 1)
                                 | ~same_values(tracked, w))
            .where(F.col("_new")).drop("_new"))
    return (kept.withColumn(TO, F.lead(FROM).over(Window.partitionBy(key).orderBy(FROM)))
            .withColumn(CURRENT, F.col(TO).isNull())
            .select(surrogate, key, *tracked, FROM, TO, CURRENT))


def version_conflicts(dim: DataFrame, table_name: str, key: str) -> DataFrame:
    """Business keys with other than one current version, or overlapping intervals.

    ``overlaps`` counts unordered pairs of versions whose ``[from, to)``
    intersect (NULL end open; rows without a start, and empty or inverted
    intervals, overlap nothing). For ``n`` such intervals it equals
    ``n(n-1)/2`` minus the ordered pairs where one ends at or before the other
    starts, which a running count of ends over starts gives.
    """
    current = dim.groupBy(key).agg(
        F.count_if(F.coalesce(F.col(CURRENT), F.lit(False))).alias("current_versions"))
    spans = dim.where(F.col(FROM).isNotNull()
                      & (F.col(TO).isNull() | (F.col(TO) > F.col(FROM))))
    ends = spans.where(F.col(TO).isNotNull()).select(
        key, F.col(TO).alias("_t"), F.lit(0).alias("_kind"))
    starts = spans.select(key, F.col(FROM).alias("_t"), F.lit(1).alias("_kind"))
    w = (Window.partitionBy(key).orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = ends.unionByName(starts).withColumn(
        "_ended", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(w))
    disjoint = events.groupBy(key).agg(
        F.sum(F.when(F.col("_kind") == 1, F.col("_ended")).otherwise(0)).alias("_disjoint"),
        F.sum("_kind").alias("_n"))
    pairs = disjoint.select(key, (F.expr("_n * (_n - 1) div 2") - F.col("_disjoint"))
                            .cast("bigint").alias("overlaps"))
    return (current.join(pairs, key, "left")
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("business_key"), "current_versions",
                    F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"))
            .where((F.col("current_versions") != 1) | (F.col("overlaps") > 0)))
