"""Store demand forecast: daily units per product and store for the coming weeks.

Sales are sparse at the product-and-store grain (most pairs sell a few times a
year), so the model pools what it learns over larger groups and shrinks each
pair towards them:

* **base rate** per product and store: units sold in the training window,
  shrunk towards a prior of the product's rate over all stores times the
  store's share of all units (a gamma-Poisson estimate with ``prior_days``
  pseudo-days of prior weight);
* **weekday factor** per store: units on each weekday against the store's
  average, shrunk towards 1 with ``factor_weight`` pseudo-units;
* **season factor** per category and calendar month over the whole history,
  shrunk the same way;
* **level** per store: brings the sum of its base rates back to its average,
  because the prior also spreads units to pairs that never sold.

forecast(product, store, day) = base rate × level × weekday factor × season factor.

Factors learned from noise do harm, so they must prove themselves: a trial fit
without the last weeks of the history forecasts these weeks, and the weekday and
season factors are used only if they beat each store's plain average there.

Every estimate is a grouped sum over the sales (partial aggregation before
each shuffle, no per-series sort and no zero-filled day grid), so fitting
costs a few passes over the fact table whatever the number of series. The
forecast rows come from a generator per active series, not from a join with
a calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of_key
from tillroll.operators.latest import latest_per_key
from tillroll.session import work_root
from tillroll.sources.tables import scan_tables

WINDOW_DAYS = 364
HORIZON_DAYS = 28
PRIOR_DAYS = 56.0
FACTOR_WEIGHT = 20.0


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units per product, store and valid sale day, each sale line counted once (latest load)."""
    lines = latest_per_key(sales.select("sale_key", "load_timestamp", "date_key", "product_key",
                                        "store_key", "quantity"),
                           ["sale_key"], ["load_timestamp"])
    return (lines.select("product_key", "store_key", day_of_key("date_key").alias("day"),
                         "quantity")
            .where(F.col("day").isNotNull() & F.col("quantity").isNotNull())
            .groupBy("product_key", "store_key", "day")
            .agg(F.sum("quantity").cast("double").alias("units")))


def last_day(demand: DataFrame) -> _dt.date:
    """The latest day with demand: the default end of the training history."""
    value = demand.agg(F.max("day")).first()[0]
    if value is None:
        raise ValueError("no sales on valid days to learn from")
    return value


def _days_per_month(first: _dt.date, last: _dt.date) -> dict[int, float]:
    """Number of calendar days of each month of the year in [first, last] (twelve numbers)."""
    counts: dict[int, float] = {}
    for offset in range((last - first).days + 1):
        month = (first + _dt.timedelta(days=offset)).month
        counts[month] = counts.get(month, 0.0) + 1.0
    return counts


def fit_demand(spark: SparkSession, demand: DataFrame, products: DataFrame, cutoff: _dt.date,
               window_days: int = WINDOW_DAYS, prior_days: float = PRIOR_DAYS,
               factor_weight: float = FACTOR_WEIGHT) -> dict[str, DataFrame]:
    """Learn the model from demand on or before ``cutoff``.

    Returns ``rates`` (product_key, store_key, category, base_rate) for every
    pair that sold in the window, ``level`` (store_key, average, level),
    ``weekday`` (store_key, weekday, weekday_factor) and ``season`` (category,
    month, season_factor).
    """
    start = cutoff - _dt.timedelta(days=window_days - 1)
    history = demand.where(F.col("day") <= F.lit(cutoff))
    window = history.where(F.col("day") >= F.lit(start))
    w = float(window_days)

    pair_units = window.groupBy("product_key", "store_key").agg(F.sum("units").alias("u_ps"))
    product_rate = window.groupBy("product_key").agg((F.sum("units") / w).alias("r_p"))
    store_units = window.groupBy("store_key").agg(F.sum("units").alias("u_s"))
    first, total_units = history.agg(
        F.min("day"), F.coalesce(F.sum(F.when(F.col("day") >= F.lit(start), F.col("units"))), F.lit(0.0))).first()
    store_share = store_units.select(
        "store_key", (F.col("u_s") / F.lit(max(total_units, 1.0))).alias("share_s"))
    category = (latest_per_key(products.select("product_key", "effective_from", "category"),
                               ["product_key"], ["effective_from"])
                .select("product_key", F.coalesce("category", F.lit("(none)")).alias("category")))
    rates = (pair_units.join(product_rate, "product_key").join(store_share, "store_key")
             .join(category, "product_key", "left")
             .select("product_key", "store_key",
                     F.coalesce("category", F.lit("(none)")).alias("category"),
                     ((F.col("u_ps") + F.lit(prior_days) * F.col("r_p") * F.col("share_s"))
                      / F.lit(w + prior_days)).alias("base_rate")))
    level = (rates.groupBy("store_key").agg(F.sum("base_rate").alias("_rates")).join(store_units, "store_key")
             .select("store_key", (F.col("u_s") / w).alias("average"),
                     F.coalesce(F.try_divide(F.col("u_s") / w, "_rates"), F.lit(1.0)).alias("level")))

    weekday = (window.groupBy("store_key", F.dayofweek("day").alias("weekday"))
               .agg(F.sum("units").alias("u_wd"))
               .join(store_units, "store_key")
               .select("store_key", "weekday",
                       ((F.col("u_wd") + F.lit(factor_weight))
                        / (F.col("u_s") / F.lit(7.0) + F.lit(factor_weight)))
                       .alias("weekday_factor")))

    month_days = _days_per_month(first, cutoff)
    total_days = float((cutoff - first).days + 1)
    by_month = (history.join(category, "product_key", "left")
                .select(F.coalesce("category", F.lit("(none)")).alias("category"),
                        F.month("day").alias("month"), "units")
                .groupBy("category", "month").agg(F.sum("units").alias("u_cm")))
    cat_units = by_month.groupBy("category").agg(F.sum("u_cm").alias("u_c"))
    days = F.create_map(*[F.lit(v) for kv in sorted(month_days.items()) for v in kv])
    season = (cat_units.select("category", "u_c",
                               F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
              .withColumn("days", F.coalesce(days[F.col("month")], F.lit(0.0)))
              .join(by_month, ["category", "month"], "left")
              .select("category", "month",
                      ((F.coalesce("u_cm", F.lit(0.0)) + F.lit(factor_weight))
                       / (F.col("u_c") * F.col("days") / F.lit(total_days) + F.lit(factor_weight)))
                      .alias("season_factor")))
    return {"rates": rates, "level": level, "weekday": weekday, "season": season}


def fit_proven(spark: SparkSession, demand: DataFrame, products: DataFrame, cutoff: _dt.date,
               trial_days: int = HORIZON_DAYS) -> dict[str, DataFrame]:
    """The model of :func:`fit_demand`, without weekday and season factors unless they help.

    They help if a fit that ends ``trial_days`` earlier forecasts the days since then with a
    smaller squared error than the stores' averages.
    """
    model = fit_demand(spark, demand, products, cutoff)
    before = cutoff - _dt.timedelta(days=trial_days)
    if demand.where(F.col("day") <= F.lit(before)).isEmpty():
        return without_factors(model)
    trial = store_days(demand, fit_demand(spark, demand, products, before),
                       before + _dt.timedelta(days=1), trial_days)
    gain = trial.agg(F.sum((F.col("actual") - F.col("average")) ** 2
                           - (F.col("actual") - F.col("forecast")) ** 2)).first()[0]
    return model if gain and gain > 0 else without_factors(model)


def without_factors(model: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The model with every weekday and season alike: a store's forecast is its average."""
    return model | {name: model[name].limit(0) for name in ("weekday", "season")}


def forecast_demand(model: dict[str, DataFrame], first_day: _dt.date,
                    horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Daily forecast units for ``horizon_days`` days from ``first_day`` for every fitted pair."""
    last = first_day + _dt.timedelta(days=horizon_days - 1)
    days = model["rates"].select(
        "*", F.explode(F.sequence(F.lit(first_day), F.lit(last))).alias("forecast_date"))
    out = (days.withColumn("weekday", F.dayofweek("forecast_date"))
           .withColumn("month", F.month("forecast_date"))
           .join(model["level"].select("store_key", "level"), "store_key")
           .join(model["weekday"], ["store_key", "weekday"], "left")
           .join(model["season"], ["category", "month"], "left"))
    units = (F.col("base_rate") * F.col("level") * F.coalesce("weekday_factor", F.lit(1.0))
             * F.coalesce("season_factor", F.lit(1.0)))
    return out.select("product_key", "store_key", "category", "forecast_date",
                      F.round(units, 6).alias("forecast_units"),
                      F.round("base_rate", 6).alias("base_daily_units"))


def store_days(demand: DataFrame, model: dict[str, DataFrame], first: _dt.date, days: int) -> DataFrame:
    """Units per store and day from ``first`` on: actual, forecast and the store's average."""
    last = first + _dt.timedelta(days=days - 1)
    # Products of a category share all factors, so their rates are summed before days multiply the rows.
    rates = (model["rates"].groupBy("store_key", "category").agg(F.sum("base_rate").alias("base_rate"))
             .withColumn("product_key", F.lit(None).cast("bigint")))
    predicted = (forecast_demand(model | {"rates": rates}, first, days)
                 .groupBy("store_key", F.col("forecast_date").alias("day"))
                 .agg(F.sum("forecast_units").alias("forecast")))
    actual = (demand.where(F.col("day").between(F.lit(first), F.lit(last)))
              .groupBy("store_key", "day").agg(F.sum("units").alias("actual")))
    grid = model["level"].select("store_key", "average",
                                 F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return (grid.join(predicted, ["store_key", "day"], "left")
            .join(actual, ["store_key", "day"], "full_outer")
            .select("store_key", "day", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                          for c in ("actual", "forecast", "average")]))


def store_demand_forecast(spark: SparkSession, sales: DataFrame, products: DataFrame,
                          horizon_days: int = HORIZON_DAYS,
                          cutoff: _dt.date | None = None) -> DataFrame:
    """Learn from all sales up to ``cutoff`` (default: the last sale day) and forecast after it."""
    work_root(spark)
    demand = daily_demand(sales).checkpoint(eager=True)
    end = cutoff or last_day(demand)
    model = fit_proven(spark, demand, products, end)
    return forecast_demand(model, end + _dt.timedelta(days=1), horizon_days)


def forecast_backtest(spark: SparkSession, sales: DataFrame, products: DataFrame,
                      holdout_days: int = HORIZON_DAYS) -> DataFrame:
    """Held-out accuracy per store: fit without the last ``holdout_days`` days, score on them.

    Per store: actual and forecast units over the holdout, and the absolute
    and squared errors of the store's daily totals, for the forecast and for
    two baselines: no demand (zero) and the store's average daily units over
    the window. The forecast estimates mean demand, so squared error is its
    score; absolute error favours a median, which for sparse demand is zero.
    """
    work_root(spark)
    demand = daily_demand(sales).checkpoint(eager=True)
    cutoff = last_day(demand) - _dt.timedelta(days=holdout_days)
    known = demand.where(F.col("day") <= F.lit(cutoff))
    scored = store_days(demand, fit_proven(spark, known, products, cutoff),
                        cutoff + _dt.timedelta(days=1), holdout_days)
    return (scored.groupBy("store_key").agg(
        F.round(F.sum("actual"), 6).alias("actual_units"),
        F.round(F.sum("forecast"), 6).alias("forecast_units"),
        F.round(F.sum(F.abs(F.col("actual") - F.col("forecast"))), 6).alias("forecast_abs_error"),
        F.round(F.sum(F.abs("actual")), 6).alias("zero_abs_error"),
        F.round(F.sum(F.abs(F.col("actual") - F.col("average"))), 6).alias("average_abs_error"),
        F.round(F.sum((F.col("actual") - F.col("forecast")) ** 2), 6).alias("forecast_sq_error"),
        F.round(F.sum(F.col("actual") ** 2), 6).alias("zero_sq_error"),
        F.round(F.sum((F.col("actual") - F.col("average")) ** 2), 6).alias("average_sq_error")))


def run_forecast_store_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_product")
    return store_demand_forecast(spark, t["fact_sales"], t["dim_product"])


def run_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_product")
    return forecast_backtest(spark, t["fact_sales"], t["dim_product"])
