"""What products earn after their cost, and how sales follow a change of the list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_day
from tillroll.plans.customers import REPAIR_PRODUCT_HISTORY_SQL, repair_product_history
from tillroll.sources.tables import scan_tables

#: Days compared before and after a price change.
PRICE_WINDOW_DAYS = 28


def gross_margin_by_category(sales: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly net sales, refunds, cost of the goods kept and gross margin per category.

    Facts are summed per month and product key before they meet the products, so the join
    carries one row per product and month. ``uncosted_rows`` counts facts without a quantity
    or a unit cost: their amounts count, their cost does not.
    """
    def per_product(facts: DataFrame, amount: str, sign: int) -> DataFrame:
        return (facts.where(calendar_day("date_key").isNotNull())
                .groupBy(F.expr("CAST(date_key DIV 100 AS INT)").alias("month"), "product_key")
                .agg(F.sum(amount).alias(amount), (F.sum("quantity") * sign).alias("kept"),
                     F.count(F.lit(1)).alias("rows"), F.count("quantity").alias("counted")))

    facts = per_product(sales, "net_amount", 1).unionByName(per_product(returns, "refund_amount", -1),
                                                            allowMissingColumns=True)
    known = products.groupBy("product_key").agg(F.max("category").alias("category"), F.max("unit_cost").alias("unit_cost"))
    uncosted = F.when(F.col("unit_cost").isNull(), F.col("rows")).otherwise(F.col("rows") - F.col("counted"))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")

    return (facts.join(known, "product_key", "left").groupBy("month", "category")
            .agg(total("net_amount").alias("net_sales"), total("refund_amount").alias("refund_total"),
                 total(F.col("kept") * F.col("unit_cost")).alias("cost"), F.sum(uncosted).alias("uncosted_rows"))
            .select("month", "category", "net_sales", "refund_total", "cost",
                    (F.col("net_sales") - F.col("refund_total") - F.col("cost")).cast("decimal(38,2)").alias("gross_margin"),
                    "uncosted_rows"))


def _sql_real_day(column: str) -> str:
    return (f"{column} BETWEEN 10000101 AND 99991231 AND "
            f"try_strptime(CAST({column} AS VARCHAR), '%Y%m%d') IS NOT NULL")


GROSS_MARGIN_BY_CATEGORY_SQL = f"""
WITH known AS (SELECT product_key, max(category) AS category, max(unit_cost) AS unit_cost FROM dim_product GROUP BY 1),
facts AS (
  SELECT date_key, product_key, quantity, quantity AS kept, net_amount, NULL AS refund_amount FROM fact_sales
  UNION ALL
  SELECT date_key, product_key, quantity, -quantity, NULL, refund_amount FROM fact_returns),
sums AS (
  SELECT CAST(date_key // 100 AS INT) AS month, category,
         COALESCE(SUM(net_amount), 0) AS net_sales, COALESCE(SUM(refund_amount), 0) AS refund_total,
         COALESCE(SUM(kept * unit_cost), 0) AS cost,
         COUNT(*) FILTER (WHERE quantity IS NULL OR unit_cost IS NULL) AS uncosted_rows
  FROM facts LEFT JOIN known USING (product_key)
  WHERE {_sql_real_day('date_key')}
  GROUP BY 1, 2)
SELECT month, category, CAST(net_sales AS DECIMAL(38,2)), CAST(refund_total AS DECIMAL(38,2)),
       CAST(cost AS DECIMAL(38,2)), CAST(net_sales - refund_total - cost AS DECIMAL(38,2)), uncosted_rows
FROM sums
"""


def price_change_effect(products: DataFrame, sales: DataFrame, days: int = PRICE_WINDOW_DAYS) -> DataFrame:
    """Units and net sales in the ``days`` before and from every change of a SKU's list price.

    Sales are summed per SKU and day first; a price change then meets the few days around it.
    A change without sales stays, and overlapping periods each count the shared sales in full.
    """
    history = Window.partitionBy("sku").orderBy("effective_from")
    changes = (repair_product_history(products)
               .select("sku", F.col("effective_from").alias("changed_at"), F.lag("list_price").over(history).alias("old_price"),
                       F.col("list_price").alias("new_price")).where("old_price != new_price"))
    daily = (sales.withColumn("day", calendar_day("date_key")).where(F.col("day").isNotNull())
             .groupBy("product_key", "day").agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("net"))
             .join(products.select("product_key", "sku").distinct(), "product_key")
             .groupBy(F.col("sku").alias("sold_sku"), "day").agg(F.sum("units").alias("units"), F.sum("net").alias("net")))
    since = F.datediff("day", F.to_date("changed_at"))
    near = changes.join(daily, (F.col("sku") == F.col("sold_sku")) & since.between(-days, days - 1), "left")

    def total(measure, when, kind):
        return F.coalesce(F.sum(F.when(when, F.col(measure))), F.lit(0)).cast(kind)

    return near.groupBy("sku", "changed_at", "old_price", "new_price").agg(
        total("units", since < 0, "bigint").alias("units_before"), total("units", since >= 0, "bigint").alias("units_after"),
        total("net", since < 0, "decimal(38,2)").alias("net_before"),
        total("net", since >= 0, "decimal(38,2)").alias("net_after"))


PRICE_CHANGE_EFFECT_SQL = f"""
WITH versions AS ({REPAIR_PRODUCT_HISTORY_SQL}),
changes AS (
  SELECT * FROM (SELECT sku, effective_from AS changed_at,
                        lag(list_price) OVER (PARTITION BY sku ORDER BY effective_from) AS old_price,
                        list_price AS new_price FROM versions) v
  WHERE old_price <> new_price),
sold AS (
  SELECT p.sku, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, quantity, net_amount
  FROM (SELECT * FROM fact_sales WHERE {_sql_real_day('date_key')}) f
  JOIN (SELECT DISTINCT product_key, sku FROM dim_product) p USING (product_key))
SELECT c.sku, changed_at, old_price, new_price,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE day < CAST(changed_at AS DATE)), 0) AS BIGINT),
       CAST(COALESCE(SUM(quantity) FILTER (WHERE day >= CAST(changed_at AS DATE)), 0) AS BIGINT),
       CAST(COALESCE(SUM(net_amount) FILTER (WHERE day < CAST(changed_at AS DATE)), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(net_amount) FILTER (WHERE day >= CAST(changed_at AS DATE)), 0) AS DECIMAL(38,2))
FROM changes c LEFT JOIN sold s
  ON s.sku = c.sku AND s.day BETWEEN CAST(changed_at AS DATE) - 28 AND CAST(changed_at AS DATE) + 27
GROUP BY ALL
"""


def run_gross_margin_by_category(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "fact_returns", "dim_product")
    return gross_margin_by_category(t["fact_sales"], t["fact_returns"], t["dim_product"])


def run_price_change_effect(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "dim_product", "fact_sales")
    return price_change_effect(t["dim_product"], t["fact_sales"])
