"""Approximate distinct counts and quantiles against exact answers computed here."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import sketches
from tillroll.sources.tables import scan_tables


def _tables(spark):
    return scan_tables(spark, os.path.join(data_root(), "sf0.01"), "fact_sales", "dim_store")


def test_distinct_customers_within_five_percent(spark):
    sales = _tables(spark)["fact_sales"]
    exact = sales.groupBy("date_key", "store_key").agg(
        F.count_distinct("customer_key").cast("double").alias("exact"))
    got = sketches.approx_daily_distinct_customers(sales)
    joined = got.join(exact, ["date_key", "store_key"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("distinct_customers").isNull()).count() == 0
    assert joined.where(F.abs(F.col("distinct_customers") - F.col("exact"))
                        > 0.05 * F.col("exact")).count() == 0


def test_distinct_customers_of_guests_and_repeats(spark):
    rows = [(1, 1, None), (1, 1, None), (2, 1, 5), (2, 1, 5), (2, 1, None), (2, 1, 6)]
    df = spark.createDataFrame(rows, "date_key int, store_key bigint, customer_key bigint")
    got = {(r[0], r[1]): r[2] for r in sketches.approx_daily_distinct_customers(df).collect()}
    assert got == {(1, 1): 0.0, (2, 1): 2.0}


def test_quantiles_within_rank_error(spark):
    t = _tables(spark)
    types = defaultdict(set)
    for r in t["dim_store"].select("store_key", "store_type").distinct().collect():
        types[r.store_key].add(r.store_type)
    values, stores = defaultdict(lambda: None), defaultdict(set)
    for r in t["fact_sales"].select("order_id", "store_key", "net_amount").collect():
        if r.net_amount is not None:
            values[r.order_id] = (values[r.order_id] or 0) + r.net_amount
        stores[r.order_id].add(r.store_key)
    groups = defaultdict(list)
    for order, value in list(values.items()):
        kinds = {kind for store in stores[order] for kind in types.get(store, ())}
        for kind in kinds:
            groups[kind].append(value)
    groups = {k: sorted(v) for k, v in groups.items()}
    got = sketches.approx_order_value_quantiles(t["fact_sales"], t["dim_store"]).collect()
    assert {r.store_type for r in got} == set(groups)
    for r in got:
        vals = groups[r.store_type]
        n = len(vals)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
