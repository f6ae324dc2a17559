"""Approximate distinct counts, quantiles and heavy hitters over the sales fact.

Sketches merge across partitions (HyperLogLog sketches, quantile
summaries), so each map task sends one small sketch per group and no group is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.star import MONEY_TOTAL
from tillroll.sources.tables import scan_table, scan_tables

#: Size of the distinct-count sketch as log2 of its registers: 2^14 registers give a
#: relative standard error of about 0.8 %, so an error beyond 5 % is six standard errors away.
DISTINCT_LG_K = 14

#: Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct non-guest customers per sale day and store.

    A HyperLogLog sketch (DataSketches) per group: it holds a short list of
    hashes while a group is small and switches to registers as it grows, so
    the many small day-and-store groups cost little memory while a hot store
    still merges one bounded sketch per map task. NULL customers are skipped.
    """
    return sales.groupBy("date_key", "store_key").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", DISTINCT_LG_K)),
                   F.lit(0)).cast("double").alias("distinct_customers"))


def approx_order_value_quantiles(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Order count and approximate median, 90th and 99th percentile order value per store type.

    An order's value is the sum of its lines' net amounts; an order belongs to
    every store type of the stores its lines name.
    """
    values = (sales.groupBy("order_id").agg(F.sum("net_amount").alias("_value"))
              .where(F.col("_value").isNotNull()))
    types = stores.select("store_key", "store_type").distinct()
    order_types = (sales.select("order_id", "store_key").distinct()
                   .join(types, "store_key").select("order_id", "store_type").distinct())
    q = F.percentile_approx("_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (order_types.join(values, "order_id")
            .groupBy("store_type")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("store_type", "orders",
                    *[F.col("_q")[i].cast(MONEY_TOTAL).alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_products_by_units(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all units sold, with their units.

    Per-product totals are exact (partial aggregation leaves one row per
    product per task), which meets any heavy-hitter error bound; the total is
    a single scalar.
    """
    per_product = sales.groupBy("product_key").agg(F.sum("quantity").alias("_units"))
    total = sales.agg(F.sum("quantity")).first()[0]
    if total is None or total <= 0:
        return per_product.limit(0).select("product_key",
                                           F.col("_units").cast("bigint").alias("units_estimate"))
    return (per_product.where(F.col("_units") >= F.lit(share * float(total)))
            .select("product_key", F.col("_units").cast("bigint").alias("units_estimate")))


APPROX_TOP_PRODUCTS_BY_UNITS_SQL = """
WITH p AS (SELECT product_key, SUM(quantity) AS u FROM fact_sales GROUP BY 1),
t AS (SELECT SUM(quantity) AS total FROM fact_sales)
SELECT product_key, CAST(u AS BIGINT) AS units_estimate FROM p, t
WHERE t.total > 0 AND u >= 0.01 * t.total
"""


def run_approx_daily_distinct_customers(spark, folder: str) -> DataFrame:
    return approx_daily_distinct_customers(scan_table(spark, folder, "fact_sales"))


def run_approx_order_value_quantiles(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_store")
    return approx_order_value_quantiles(t["fact_sales"], t["dim_store"])


def run_approx_top_products_by_units(spark, folder: str) -> DataFrame:
    return approx_top_products_by_units(scan_table(spark, folder, "fact_sales"))
