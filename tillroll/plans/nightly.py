"""The nightly load: customer changes, sales and returns into the star schema, then monthly results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import calendar_day
from tillroll.operators import history
from tillroll.plans import landing, loads, restatements
from tillroll.session import work_root
from tillroll.sources import sinks
from tillroll.sources.tables import scan_tables


def results_by_tier(sales: DataFrame, returns: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and money sold and returned per month, store and the customer's loyalty tier.

    Facts are summed per customer key before the join, so it carries one row per month, store
    and customer. Rows without a real day are left out.
    """
    zero = F.lit(0)
    sold = sales.select("date_key", "store_key", "customer_key", F.col("quantity").alias("units_sold"),
                        F.col("net_amount").alias("net_sales"))
    back = returns.select("date_key", "store_key", "customer_key", F.col("quantity").alias("units_returned"),
                          F.col("refund_amount").alias("refund_total"))
    measures = ["units_sold", "net_sales", "units_returned", "refund_total"]
    per_customer = (sold.unionByName(back, allowMissingColumns=True).where(calendar_day("date_key").isNotNull())
                    .groupBy(F.expr("CAST(date_key DIV 100 AS INT)").alias("month"), "store_key", "customer_key")
                    .agg(*[F.sum(m).alias(m) for m in measures]))
    tiers = customers.groupBy("customer_key").agg(F.max("loyalty_tier").alias("loyalty_tier"))
    kinds = {"net_sales": "decimal(38,2)", "refund_total": "decimal(38,2)"}
    return (per_customer.join(tiers, "customer_key", "left").groupBy("month", "store_key", "loyalty_tier")
            .agg(*[F.coalesce(F.sum(m), zero).cast(kinds.get(m, "bigint")).alias(m) for m in measures]))


def run_nightly_warehouse_load(spark, folder: str) -> DataFrame:
    """Restate history and past facts, load the night's sales and returns, publish the results.

    Every step stores its table and the next one reads it. Loading the same night again changes
    nothing: history merges, upserts and appends all recognise what they hold.
    """
    root = work_root(spark)
    t = scan_tables(spark, folder, "fact_sales", "fact_returns", "landed_sales", "landed_returns", "dim_product",
                    "dim_store", "dim_employee")
    before, customers = restatements.restated_dimension(spark, folder)
    sales_path = loads.store_by_month(spark, restatements.move_customer_keys(t["fact_sales"], before, customers))
    returns_path = sinks.new_table(root, "fact_returns")
    sinks.write_table(restatements.move_customer_keys(t["fact_returns"], before, customers), returns_path)

    conformed = landing.conform_landed_sales(t["landed_sales"])
    deduped = landing.dedupe_landed_sales(conformed).checkpoint(eager=True)
    loaded, unresolved = loads.load_sales_batch(
        deduped, sinks.read_table(spark, sales_path, schemas.FACT_SALES), t["dim_product"], customers,
        t["dim_store"], t["dim_employee"])
    sinks.write_table(loads.sales_quarantine(conformed, unresolved), sinks.new_table(root, "sales_quarantine"))
    sales = loads.upsert_sales(spark, sales_path, deduped, loaded.checkpoint(eager=True))

    rows, rejected = loads.load_returns_batch(t["landed_returns"], sales, t["dim_product"], customers,
                                              t["dim_store"], history.max_key(t["fact_returns"], "return_key"))
    loads.append_returns(spark, rows, rejected, returns_path, ["return_id"])
    returns = sinks.read_table(spark, returns_path, schemas.STORED_RETURNS)

    results = results_by_tier(sales, returns, customers)
    target = sinks.new_table(root, "monthly_results")
    sinks.write_table(results, target)
    return sinks.read_table(spark, target, results.schema)
