"""Cases that once gave wrong rows: late changes, broken feed documents, emptied partitions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import build_dim_date
from tillroll.functions.ipv4 import address_value
from tillroll.operators import feeds, history
from tillroll.sources import sinks


def test_late_change_between_equal_states_and_lower_sequence(spark):
    def feed(*rows):
        return spark.createDataFrame([("c", dt.datetime(2024, 1, d), q, v) for d, q, v in rows],
                                     "id string, at timestamp_ntz, seq bigint, v string")

    first, late = feed((1, 5, "x"), (9, 5, "x")), feed((4, 1, "y"), (1, 2, "z"))
    built = history.scd2_history(first, "id", "at", "seq", ["v"], "k")
    merged = history.scd2_merge(built, late, "id", "at", "seq", ["v"], "k", past_changes=first)
    rows = [(r["v"], r["effective_from"].day) for r in merged.orderBy("effective_from").collect()]
    assert rows == [("x", 1), ("y", 4), ("x", 9)]


def test_feed_entries_are_strings_of_one_complete_object(spark):
    payloads = ['{"actions": ["10.0.0.0/8", 5, true, null]}', '{"actions": ["a"]} tail', '{"actions": ["a"]', None]
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select(feeds.feed_entries(F.col("p")))
    assert [r[0] for r in rows.collect()] == [["10.0.0.0/8"], [], [], []]


def test_address_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("10.1.1.1\n",), ("10.1.1.1",)], "a string").select(address_value(F.col("a")))
    assert [r[0] for r in rows.collect()] == [None, 10 * 2**24 + 2**16 + 2**8 + 1]


def test_partition_emptied_by_another_process(spark, scratch):
    path = f"{scratch}/table"
    spark.createDataFrame([(1, 1), (2, 2)], "v int, day int").write.partitionBy("day").parquet(path)
    left = spark.createDataFrame([(3, 2)], "v int, day int")
    sinks.write_partitions(spark, left, path, "day", spark.createDataFrame([(1,), (2,)], "day int"))
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2)]


def test_folders_of_emptied_partitions_are_gone(spark, scratch, monkeypatch):
    path, days = f"{scratch}/table", spark.createDataFrame([(1,), (2,), (9,)], "day int")
    sinks.write_table(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "v int, day int"), path, ["day"])
    left = spark.createDataFrame([(4, 2)], "v int, day int")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_apply_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        sinks.write_partitions(spark, left, path, "day", days)
    monkeypatch.undo()
    assert os.path.isdir(f"{path}/day=1")
    sinks.finish_partitions(spark, path)
    assert sorted(f for f in os.listdir(path) if "=" in f) == ["day=2", "day=3"]
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(3, 3), (4, 2)]


def test_numbering_spreads_with_the_rows(spark):
    rows = spark.range(1000).withColumn("name", F.lit("x"))
    plans = [history.assign_keys(rows, ["id"], "key", 7, 1, n) for n in (10**6, 20)]
    for df in plans:
        assert sorted(r["key"] for r in df.collect()) == list(range(8, 1008))
    buckets = F.pmod(F.xxhash64("id"), F.lit(50))
    assert rows.groupBy(buckets).count().agg(F.max("count")).first()[0] < 60
    assert "50" in plans[1]._jdf.queryExecution().optimizedPlan().toString()


def test_date_dimension_with_a_shifted_fiscal_year(spark):
    rows = {str(r["date"]): r for r in build_dim_date(spark, "2023-12-30", "2024-07-04", fiscal_start_month=7).collect()}
    assert len(rows) == 188
    assert tuple(rows["2023-12-31"]) == (20231231, dt.date(2023, 12, 31), 31, 12, "December", 4, 2023, 7, "Sunday", True,
                                         False, "FY2024-P06")
    assert tuple(rows["2024-07-04"]) == (20240704, dt.date(2024, 7, 4), 4, 7, "July", 3, 2024, 4, "Thursday", False,
                                         True, "FY2025-P01")
    assert rows["2024-06-30"]["fiscal_period"] == "FY2024-P12" and rows["2024-01-01"]["is_holiday"]


def test_partition_rewrite_cut_short_is_repeated(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    spark.createDataFrame([(1, 1), (2, 2), (5, 3)], "v int, day int").write.partitionBy("day").parquet(path)

    def stop(*_):
        os.rename(f"{path}/day=2", f"{scratch}/lost")  # the old rows are gone, the new ones not in place
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_apply_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        sinks.write_partitions(spark, spark.createDataFrame([(3, 2)], "v int, day int"), path, "day",
                               spark.createDataFrame([(1,), (2,)], "day int"))
    monkeypatch.undo()
    sinks.finish_partitions(spark, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(3, 2), (5, 3)]
    spark.createDataFrame([(7, 2)], "v int, day int").write.partitionBy("day").mode("append").parquet(path)
    sinks.finish_partitions(spark, path)
    assert spark.read.parquet(path).count() == 3
