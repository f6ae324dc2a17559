"""Store demand forecast: exact estimates on built sales, and held-out accuracy on the tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import forecast
from tillroll.sources.tables import scan_tables

SALES = ("sale_key bigint, load_timestamp timestamp_ntz, date_key int, product_key bigint, "
         "store_key bigint, quantity bigint")
PRODUCTS = "product_key bigint, effective_from timestamp_ntz, category string"
LOAD = dt.datetime(2025, 1, 1)


def _key(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def test_estimates_match_closed_form(spark):
    end = dt.date(2025, 3, 31)
    rows, n = [], 0
    for i in range(90):
        day = end - dt.timedelta(days=i)
        n += 1
        rows.append((n, LOAD, _key(day), 1, 10, 2 if day.weekday() == 5 else 1))
        if i % 9 == 0:
            n += 1
            rows.append((n, LOAD, _key(day), 2, 20, 3))
    reloaded = next(r for r in rows if r[3] == 2)
    rows.append((reloaded[0], LOAD + dt.timedelta(hours=1), *reloaded[2:]))  # a line loaded twice
    rows += [(900, LOAD, 0, 1, 10, 50), (901, LOAD, 20250230, 1, 10, 50),  # no valid day
             (902, LOAD, _key(end), 1, 10, None)]
    sales = spark.createDataFrame(rows, SALES)
    products = spark.createDataFrame([(1, LOAD, "Audio"), (2, LOAD, None)], PRODUCTS)
    demand = forecast.daily_demand(sales).cache()
    assert forecast.last_day(demand) == end
    model = forecast.fit_demand(spark, demand, products, end, window_days=90, prior_days=10.0,
                                factor_weight=5.0)
    units = {(1, 10): sum(r[5] for r in rows[:-3] if r[3] == 1),
             (2, 20): sum(r[5] for r in rows[:-4] if r[3] == 2)}
    total = sum(units.values())
    got = {(r.product_key, r.store_key): r.base_rate for r in model["rates"].collect()}
    for (p, s), u in units.items():
        prior = u / 90 * (u / total)
        assert got[(p, s)] == pytest.approx((u + 10.0 * prior) / 100.0)
    saturdays = sum(r[5] for r in rows[:-4] if r[3] == 1 and
                    dt.datetime.strptime(str(r[2]), "%Y%m%d").weekday() == 5)
    weekday = {(r.store_key, r.weekday): r.weekday_factor for r in model["weekday"].collect()}
    assert weekday[(10, 7)] == pytest.approx((saturdays + 5.0) / (units[(1, 10)] / 7 + 5.0))
    out = forecast.forecast_demand(model, end + dt.timedelta(days=1), 14)
    assert out.count() == 2 * 14
    assert out.where(F.col("forecast_units") < 0).count() == 0
    assert {r.category for r in out.collect()} == {"Audio", "(none)"}


def test_backtest_on_held_out_weeks(spark):
    folder = os.path.join(data_root(), "sf0.01")
    t = scan_tables(spark, folder, "fact_sales", "dim_product")
    scores = forecast.forecast_backtest(spark, t["fact_sales"], t["dim_product"])
    totals = scores.agg(*[F.sum(c).alias(c) for c in scores.columns[1:]]).first()
    assert totals.actual_units > 0
    assert 0.5 < totals.forecast_units / totals.actual_units < 2.0
    assert totals.forecast_sq_error <= 1.001 * totals.average_sq_error


def test_weekday_factors_are_used_where_they_help(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(400)]
    rows = [(i, LOAD, _key(d), 1, 10, 30 if d.weekday() == 5 else 1) for i, d in enumerate(days)]
    products = spark.createDataFrame([(1, LOAD, "Audio")], PRODUCTS)
    score = forecast.forecast_backtest(spark, spark.createDataFrame(rows, SALES), products).first()
    assert score.forecast_sq_error < 0.2 * score.average_sq_error
