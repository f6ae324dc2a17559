"""Stock movement: what counts, sales and returns say about each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_day
from tillroll.operators.latest import latest_per_key
from tillroll.sources.tables import scan_tables

_PLACE = ["product_key", "store_key"]


def _moved(facts: DataFrame, key: str, out: str) -> DataFrame:
    """Units per product, store and day; a line that was loaded twice counts once."""
    order = ["load_timestamp", "date_key", *_PLACE, "quantity"]
    real = facts.select(key, *order).where(calendar_day("date_key").isNotNull())
    return (latest_per_key(real, [key], order).groupBy(*_PLACE, calendar_day("date_key").alias("count_date"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias(out)))


def stock_movement(counts: DataFrame, sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per count with an earlier one, the change on hand against units sold and returned between.

    Movements are summed per product, store and day first. Running totals over those days then
    give the units between two counts as a difference, so counts are never joined to sales.
    """
    held = (counts.where("on_hand_qty IS NOT NULL").withColumn("count_date", calendar_day("snapshot_date_key"))
            .where("count_date IS NOT NULL").groupBy(*_PLACE, "count_date")
            .agg(F.max(F.struct("load_timestamp", "on_hand_qty")).getField("on_hand_qty").alias("on_hand")))
    days = (held.unionByName(_moved(sales, "sale_key", "sold"), allowMissingColumns=True)
            .unionByName(_moved(returns, "return_key", "returned"), allowMissingColumns=True)
            .groupBy(*_PLACE, "count_date")
            .agg(F.max("on_hand").alias("on_hand"), F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"),
                 F.coalesce(F.sum("returned"), F.lit(0)).alias("returned")))
    by_day = Window.partitionBy(*_PLACE).orderBy("count_date")
    totals = days.withColumns({c: F.sum(c).over(by_day) for c in ("sold", "returned")}).where("on_hand IS NOT NULL")

    def change(c: str):
        return F.col(c) - F.lag(c).over(by_day)

    left = F.col("on_hand_change") + F.col("units_sold") - F.col("units_returned")
    return (totals.select(*_PLACE, "count_date", F.lag("count_date").over(by_day).alias("previous_date"),
                          change("on_hand").alias("on_hand_change"), change("sold").alias("units_sold"),
                          change("returned").alias("units_returned"))
            .where("previous_date IS NOT NULL")
            .withColumn("unexplained_units", left).withColumn("shrinkage", F.col("unexplained_units") < 0))


STOCK_MOVEMENT_RECONCILIATION_SQL = """
WITH c AS (
  SELECT product_key, store_key, CAST(try_strptime(CAST(snapshot_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d,
         on_hand_qty FROM fact_inventory
  WHERE on_hand_qty IS NOT NULL AND try_strptime(CAST(snapshot_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_key, store_key, snapshot_date_key
    ORDER BY load_timestamp DESC NULLS LAST, on_hand_qty DESC) = 1),
p AS (SELECT *, lag(d) OVER w AS pd, lag(on_hand_qty) OVER w AS pq FROM c
      WINDOW w AS (PARTITION BY product_key, store_key ORDER BY d)),
s AS (
  SELECT *, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fact_sales
  WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_key ORDER BY load_timestamp DESC NULLS LAST, date_key DESC,
    product_key DESC NULLS LAST, store_key DESC NULLS LAST, quantity DESC NULLS LAST) = 1),
r AS (
  SELECT *, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fact_returns
  WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY return_key ORDER BY load_timestamp DESC NULLS LAST, date_key DESC,
    product_key DESC NULLS LAST, store_key DESC NULLS LAST, quantity DESC NULLS LAST) = 1),
m AS (
  SELECT p.product_key, p.store_key, p.d, p.pd, p.on_hand_qty - p.pq AS change,
         COALESCE((SELECT SUM(quantity) FROM s WHERE s.product_key = p.product_key AND s.store_key = p.store_key
                   AND s.d > p.pd AND s.d <= p.d), 0) AS sold,
         COALESCE((SELECT SUM(quantity) FROM r WHERE r.product_key = p.product_key AND r.store_key = p.store_key
                   AND r.d > p.pd AND r.d <= p.d), 0) AS returned
  FROM p WHERE p.pd IS NOT NULL)
SELECT product_key, store_key, d AS count_date, pd AS previous_date, change AS on_hand_change,
       sold AS units_sold, returned AS units_returned, change + sold - returned AS unexplained_units,
       change + sold - returned < 0 AS shrinkage
FROM m
"""


def run_stock_movement_reconciliation(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_inventory", "fact_sales", "fact_returns")
    return stock_movement(t["fact_inventory"], t["fact_sales"], t["fact_returns"])
