"""Versioned history: build, merge, key assignment and point-in-time lookup.

Each operator runs on small feeds built here, with repeated rows, NULL
attributes, equal timestamps and late changes, and is compared with a
brute-force construction in plain Python.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillroll.operators import history

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "id string, ts timestamp_ntz, seq bigint, a string, b bigint"


def _feed(seed: int, keys: int = 6, rows: int = 60):
    rnd = random.Random(seed)
    out = []
    for _ in range(rows):
        out.append((f"k{rnd.randrange(keys)}", T0 + dt.timedelta(days=rnd.randrange(10)),
                    rnd.randrange(4), rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])))
    out += out[:5]  # repeated rows
    return out


def _rank(seq, a, b):
    """Order of states at one moment: sequence, then larger values, NULL lowest."""
    return (seq, a is not None, a or "", b is not None, b or 0)


def _best_states(feed):
    best = {}
    for k, ts, seq, a, b in feed:
        if (k, ts) not in best or _rank(seq, a, b) > _rank(best[(k, ts)][0], *best[(k, ts)][1]):
            best[(k, ts)] = (seq, (a, b))
    return best


def _brute_versions(feed):
    return _collapse(_best_states(feed))


def _brute_merge(versions, batch):
    """Existing versions of touched keys become states; batch states replace equal times."""
    touched = {r[0] for r in batch}
    states = {(k, f): (0, (a, b)) for k, a, b, f, _, _ in versions if k in touched}
    states.update(_best_states(batch))
    kept = [v for v in versions if v[0] not in touched]
    return sorted(kept + _collapse(states), key=repr)


def _collapse(best):
    versions = []
    for k in sorted({k for k, _ in best}):
        states = sorted((ts, st) for (kk, ts), (_, st) in best.items() if kk == k)
        kept = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        for i, (ts, (a, b)) in enumerate(kept):
            end = kept[i + 1][0] if i + 1 < len(kept) else None
            versions.append((k, a, b, ts, end, end is None))
    return sorted(versions, key=repr)


def _versions(df):
    return sorted(((r.id, r.a, r.b, r.effective_from, r.effective_to, r.is_current)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_matches_brute_force(spark, seed):
    feed = _feed(seed)
    built = history.scd2_history(spark.createDataFrame(feed, SCHEMA), "id", "ts", "seq",
                                 ["a", "b"], "sk")
    assert _versions(built) == _brute_versions(feed)
    keys = [r.sk for r in built.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_history_ignores_load_order(spark):
    feed = _feed(7)
    one = history.scd2_history(spark.createDataFrame(feed, SCHEMA), "id", "ts", "seq", ["a", "b"],
                               "sk")
    two = history.scd2_history(spark.createDataFrame(list(reversed(feed)), SCHEMA).repartition(3),
                               "id", "ts", "seq", ["a", "b"], "sk")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


@pytest.mark.parametrize("seed", [4, 5])
def test_merge_equals_rebuild_and_keeps_keys(spark, seed):
    feed = _feed(seed)
    rnd = random.Random(seed)
    late = [r for r in feed if rnd.random() < 0.3]
    early = [r for r in feed if r not in late]
    dim = history.scd2_history(spark.createDataFrame(early, SCHEMA), "id", "ts", "seq",
                               ["a", "b"], "sk").cache()
    merged = history.scd2_merge(dim, spark.createDataFrame(late, SCHEMA), "id", "ts", "seq",
                                ["a", "b"], "sk").cache()
    assert _versions(merged) == _brute_merge(_versions(dim), late)
    keys = [r.sk for r in merged.collect()]
    assert len(keys) == len(set(keys))
    before = {(r.id, r.effective_from): r.sk for r in dim.collect()}
    after = {(r.id, r.effective_from): r.sk for r in merged.collect()}
    assert all(after[k] == v for k, v in before.items() if k in after)
    again = history.scd2_merge(merged, spark.createDataFrame(late, SCHEMA), "id", "ts", "seq",
                               ["a", "b"], "sk")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_assign_keys_unique_contiguous_repeatable(spark):
    rows = [(f"c{i % 37}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "cid string, n bigint")
    one = history.assign_keys(df, ["cid", "n"], "k", 1000, buckets=8)
    two = history.assign_keys(df.repartition(5), ["cid", "n"], "k", 1000, buckets=8)
    got = {(r.cid, r.n): r.k for r in one.collect()}
    assert sorted(got.values()) == list(range(1001, 1501))
    assert got == {(r.cid, r.n): r.k for r in two.collect()}


def test_lookup_matches_brute_force(spark):
    feed = _feed(9)
    dim = history.scd2_history(spark.createDataFrame(feed, SCHEMA), "id", "ts", "seq", ["a", "b"],
                               "sk").cache()
    versions = dim.collect()
    rnd = random.Random(9)
    facts = [(i, f"k{rnd.randrange(8)}", T0 + dt.timedelta(hours=rnd.randrange(-24, 300)))
             for i in range(80)]
    fdf = spark.createDataFrame(facts, "line bigint, id string, at timestamp_ntz")
    got = {r.line: r.sk for r in history.scd2_lookup(fdf, "id", "at", ["line"], dim, "id", "sk",
                                                      "sk").collect()}
    for line, key, at in facts:
        valid = [v.sk for v in versions if v.id == key and v.effective_from <= at
                 and (v.effective_to is None or at < v.effective_to)]
        assert got[line] == (max(valid) if valid else None)


def test_conflicts_found_by_sweep(spark):
    def day(d):
        return T0 + dt.timedelta(days=d)

    rows = [(1, "p", day(0), day(5), False), (2, "p", day(3), None, True),
            (3, "q", day(0), day(2), False), (4, "q", day(2), None, True),
            (5, "r", day(0), None, True), (6, "r", day(1), None, True)]
    dim = spark.createDataFrame(rows, "sk bigint, id string, effective_from timestamp_ntz, "
                                      "effective_to timestamp_ntz, is_current boolean")
    out = {r.business_key: (r.current_versions, r.overlaps)
           for r in history.version_conflicts(dim, "t", "id").collect()}
    assert out == {"p": (1, 1), "r": (2, 1)}


def test_stored_merge_rewrites_only_touched_buckets(spark, small_dir, scratch):
    import os

    from pyspark.sql import functions as F

    from tests.conftest import rows_of
    from tillroll.plans import customers
    from tillroll.sources.tables import scan_table

    dim = scan_table(spark, small_dir, "dim_customer")
    feed = scan_table(spark, small_dir, "customer_feed")
    ids = [r[0] for r in feed.select("customer_id").distinct().orderBy("customer_id")
           .limit(5).collect()]
    batch = feed.where(F.col("customer_id").isin(ids))
    path = os.path.join(scratch, "dim_customer")
    customers.store_customer_dimension(dim, path)
    touched = {f"{customers.BUCKET}={r[0]}" for r in
               batch.select(customers.customer_bucket()).distinct().collect()}

    def files():
        return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path)
                if d.startswith(customers.BUCKET)}

    before = files()
    merged = rows_of(customers.merge_stored_customer_history(spark, path, batch))
    assert merged == rows_of(customers.merge_customer_history(dim, batch))
    after = files()
    assert {d for d in before if before[d] != after.get(d)} <= touched
    assert rows_of(customers.merge_stored_customer_history(spark, path, batch)) == merged


def test_versions_are_built_once_when_they_are_keyed(spark):
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    start = dt.datetime(2026, 1, 1)
    versions = spark.createDataFrame([(k, start) for k in range(10)], "id bigint, effective_from timestamp_ntz")
    known = spark.createDataFrame([(1, start, 7)], "id bigint, effective_from timestamp_ntz, k bigint")
    keyed = history.reuse_keys(versions.mapInArrow(count, versions.schema), known, "id", "k", 7)
    assert sorted(r["k"] for r in keyed.collect()) == list(range(7, 17))
    assert built.value == 10
