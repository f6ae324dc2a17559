"""Product recommendations learned from purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_day
from tillroll.session import work_root
from tillroll.sources.tables import scan_tables

#: Purchase lines of all customers that weigh as much as a segment's own when its favourites are ranked.
PRIOR_LINES = 20_000
#: Places of each segment's ranking that are broadcast; segments are a handful.
NEAR = 1_000


def purchases_before(sales: DataFrame, customers: DataFrame, cutoff: str) -> DataFrame:
    """Purchase lines per customer and product before ``cutoff``, with the customer's segment."""
    latest = F.max(F.struct("effective_from", "customer_key", "segment")).getField("segment")
    segments = customers.groupBy("customer_id").agg(F.coalesce(latest, F.lit("")).alias("segment"))
    owner = customers.groupBy("customer_key").agg(F.max("customer_id").alias("customer_id"))
    return (sales.where(calendar_day("date_key") < F.lit(cutoff).cast("date"))
            .groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("lines"))
            .join(owner, "customer_key").groupBy("customer_id", "product_key").agg(F.sum("lines").alias("lines"))
            .join(segments, "customer_id"))


def recommend_products(sales: DataFrame, customers: DataFrame, cutoff: str, size: int = 10,
                       prior: int = PRIOR_LINES) -> DataFrame:
    """``size`` products per customer that they have not bought, by what their segment buys most.

    A product's score is its share of the segment's purchase lines, shrunk towards its share of
    all lines. A customer who bought n products needs only the first n + ``size`` places of the
    segment's ranking, so the work grows with the purchases, not with customers times products.
    All customers ask for the first places, so these are broadcast; the places beyond ``NEAR`` are
    joined by key, as only customers with that many purchases ask for them.
    """
    bought = purchases_before(sales, customers, cutoff).checkpoint(eager=True)
    overall = bought.groupBy("product_key").agg(F.sum("lines").alias("all_lines"))
    total = overall.agg(F.sum("all_lines")).first()[0] or 1
    own = bought.groupBy("segment", "product_key").agg(F.sum("lines").alias("own"))
    segments = own.groupBy("segment").agg(F.sum("own").alias("segment_lines"))
    score = ((F.coalesce("own", F.lit(0)) + prior * F.col("all_lines") / total) / (F.col("segment_lines") + prior))
    # Every product is ranked in every segment: segments are a handful.
    every = overall.withColumn("segment", F.explode(F.lit([r[0] for r in segments.select("segment").collect()])
                                                    .cast("array<string>")))
    ranked = (every.join(own, ["segment", "product_key"], "left").join(segments, "segment")
              .select("segment", "product_key", score.alias("score"))
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("segment").orderBy(F.desc("score"), "product_key")))
              .checkpoint(eager=True))
    asked = (bought.groupBy("customer_id", "segment").agg(F.count(F.lit(1)).alias("n"))
             .select("customer_id", "segment", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + size))
                     .alias("place")))
    best = Window.partitionBy("customer_id").orderBy("place")
    near = F.col("place") <= NEAR
    found = (asked.where(near).join(F.broadcast(ranked.where(near)), ["segment", "place"])
             .unionByName(asked.where(~near).join(ranked.where(~near), ["segment", "place"])))
    return (found
            .join(bought.select("customer_id", "product_key"), ["customer_id", "product_key"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
            .select("customer_id", "rank", "product_key", "score"))


def run_recommend_products(spark, folder: str, cutoff: str = "2025-12-01") -> DataFrame:
    work_root(spark)
    t = scan_tables(spark, folder, "fact_sales", "dim_customer")
    return recommend_products(t["fact_sales"], t["dim_customer"], cutoff)
