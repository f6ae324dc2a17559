"""File streams: how arriving files are dealt into micro-batches."""

from __future__ import annotations

import datetime as dt

from tillroll.streaming import jobs


def test_small_files_share_a_micro_batch(spark, scratch):
    for k in range(5):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
    batches = []

    def run():
        stream = jobs.file_stream(spark, f"{scratch}/arriving", spark.range(0).schema)
        jobs.drain(stream, f"{scratch}/checkpoint", lambda batch, epoch: batches.append((epoch, batch.count())))

    run()
    spark.range(2).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
    run()
    assert batches == [(0, 5), (1, 2)]


def test_facts_are_matched_once_with_a_batch_of_changes(spark):
    columns = "sale_key bigint, quantity bigint, payment_method string"
    stored = spark.createDataFrame([(1, 1, None), (1, 2, None), (2, 1, "CARD"), (3, 1, "CARD"), (None, 1, None),
                                    (None, 2, None)], columns)
    changes = spark.createDataFrame(
        [(1, 1, None, "DELETE"), (2, 5, "CASH", "INSERT"), (3, 9, "CARD", "DELETE"), (None, 1, None, "DELETE"),
         (None, 7, None, "INSERT")], f"{columns}, action string")
    left = jobs.facts_left(stored, changes)
    assert {tuple(r) for r in left.collect()} == {(1, 2, None), (3, 1, "CARD"), (None, 2, None)}
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_redeliveries_are_told_in_one_pass(spark):
    at = dt.datetime(2026, 1, 1, 12)
    schema = ", ".join(["record_no bigint", "loaded_at timestamp_ntz", *[f"{c} string" for c in jobs.VALUE_COLUMNS]])
    rows = [(0, 0, "a"), (1, 0, "a"), (2, 120, "a"), (3, 241, "a"), (4, 0, None), (5, 1, None), (6, 1, "b"), (7, None, "b")]
    records = spark.createDataFrame(
        [(no, None if minute is None else at + dt.timedelta(minutes=minute), *[value] * len(jobs.VALUE_COLUMNS))
         for no, minute, value in rows], schema)
    marked = jobs.mark_redelivered(records, dt.timedelta(hours=2))
    assert {r["record_no"] for r in marked.where("_again").collect()} == {2, 5}
    assert "Join " not in marked._jdf.queryExecution().optimizedPlan().toString()
