"""Fill an empty environment from landed records alone, then publish its daily results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.calendar import calendar_day
from tillroll.plans import customers, landing, loads, maintenance
from tillroll.session import work_root
from tillroll.sources import sinks
from tillroll.sources.tables import scan_tables


def daily_results(sales: DataFrame, returns: DataFrame, products: DataFrame, people: DataFrame) -> DataFrame:
    """Units and money sold and returned, and distinct customers, per day, store and SKU."""
    sold = sales.select("date_key", "store_key", "product_key", "customer_key", F.col("quantity").alias("units_sold"),
                        F.col("net_amount").alias("net_sales"))
    back = returns.select("date_key", "store_key", "product_key", F.col("quantity").alias("units_returned"),
                          F.col("refund_amount").alias("refund_total"))

    def total(measure, kind):
        return F.coalesce(F.sum(measure), F.lit(0)).cast(kind).alias(measure)

    return (sold.unionByName(back, allowMissingColumns=True)
            .join(products.select("product_key", "sku").distinct(), "product_key", "left")
            .join(people.select("customer_key", "customer_id").distinct(), "customer_key", "left")
            .groupBy(calendar_day("date_key").alias("date"), "store_key", "sku")
            .agg(total("units_sold", "bigint"), total("net_sales", "decimal(38,2)"),
                 F.count_distinct("customer_id").alias("customers"),
                 total("units_returned", "bigint"), total("refund_total", "decimal(38,2)")))


def run_seed_environment(spark: SparkSession, folder: str, as_of: str = "2025-12-31") -> DataFrame:
    """Build dimensions and facts from the landed records of ``folder`` and return the published results.

    Only the store dimension is taken as it is. Each table is stored in a new environment
    folder and read from there by the next step; rejected records lie beside it with their reasons.
    """
    root = sinks.new_table(work_root(spark), "environment")
    t = scan_tables(spark, folder, "customer_feed", "landed_products", "landed_employees", "landed_sales",
                    "landed_returns", "dim_store")

    def stored(name: str, rows: DataFrame, schema: StructType | None = None) -> DataFrame:
        sinks.write_table(rows, f"{root}/{name}")
        return sinks.read_table(spark, f"{root}/{name}", schema or rows.schema)

    def empty(schema: StructType) -> DataFrame:
        return spark.createDataFrame([], schema)

    feed = stored("customer_feed", customers.conform_customer_feed(t["customer_feed"]))
    stored("customer_feed_rejected", feed.where("NOT accepted"))
    people = stored("dim_customer", customers.build_customer_history(feed.where("accepted").drop("accepted", "reasons")),
                    schemas.DIM_CUSTOMER)
    built, rejected = customers.build_dim_product(t["landed_products"], empty(schemas.DIM_PRODUCT))
    products = stored("dim_product", built, schemas.DIM_PRODUCT)
    stored("dim_product_rejected", rejected)
    built, rejected = maintenance.build_dim_employee(t["landed_employees"], empty(schemas.DIM_EMPLOYEE), t["dim_store"], as_of)
    staff = stored("dim_employee", built, schemas.DIM_EMPLOYEE)
    stored("dim_employee_rejected", rejected)

    conformed = stored("landed_sales_checked", landing.conform_landed_sales(t["landed_sales"]))
    loaded, unresolved = loads.load_sales_batch(landing.dedupe_landed_sales(conformed), empty(schemas.FACT_SALES),
                                                products, people, t["dim_store"], staff)
    sales = stored("fact_sales", loaded, schemas.FACT_SALES)
    stored("fact_sales_rejected", loads.sales_quarantine(conformed, unresolved))

    undated = F.col("return_date").isNull()
    loaded, unmatched = loads.load_returns_batch(t["landed_returns"].where(~undated), sales, products, people, t["dim_store"])
    returns = stored("fact_returns", loaded, schemas.FACT_RETURNS)
    stored("fact_returns_rejected", unmatched.unionByName(
        t["landed_returns"].where(undated).withColumn("reason", F.lit("null:return_date"))))
    return stored("daily_results", daily_results(sales, returns, products, people))
