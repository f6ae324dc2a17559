"""Corrections that reach back in time: month-close figures and the customers of past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_day
from tillroll.operators.latest import dedupe_latest
from tillroll.operators.matching import split_by_keys
from tillroll.plans import customers
from tillroll.session import work_root
from tillroll.sources import sinks
from tillroll.sources.tables import scan_table, scan_tables


def month_close_restatements(facts: DataFrame, log: DataFrame, close_day: int = 6) -> DataFrame:
    """Per month and store, lines and net sales at month close and today.

    ``log`` holds each sales line as it was just before a change, so a state holds from the
    change before it up to its own. A month closes at 00:00 on ``close_day`` of the next month,
    and each state is only ever compared with the close of its own month: one pass over all
    states, without a join. States with an impossible day are left out.
    """
    state = ["sale_key", "date_key", "store_key", "net_amount", "load_timestamp"]
    today = dedupe_latest(facts.select(*state), ["sale_key"],
                          [F.asc_nulls_first("load_timestamp"), F.desc_nulls_last("date_key"),
                           F.desc_nulls_last("store_key"), F.desc_nulls_last("net_amount")])
    states = log.select(*state, "changed_at", "change_no").unionByName(today, allowMissingColumns=True)
    line = Window.partitionBy("sale_key").orderBy(F.asc_nulls_last("changed_at"), "change_no")
    day = calendar_day("date_key")
    close = F.date_add(F.add_months(F.trunc(day, "month"), 1), close_day - 1).cast("timestamp_ntz")
    since = F.lag("changed_at").over(line)
    at_close = (F.coalesce(since <= close, F.lit(True)) & F.coalesce(F.col("changed_at") > close, F.lit(True))
                & F.coalesce(F.col("load_timestamp") <= close, F.lit(True)))
    marked = (states.withColumn("_closed", at_close).withColumn("_now", F.col("changed_at").isNull())
              .where(day.isNotNull() & (F.col("_closed") | F.col("_now"))))

    def total(mark: str):
        return F.coalesce(F.sum(F.when(F.col(mark), F.col("net_amount"))), F.lit(0)).cast("decimal(38,2)")

    return (marked.groupBy(F.expr("CAST(date_key DIV 100 AS INT)").alias("month"), "store_key")
            .agg(F.count_if("_closed").alias("lines_at_close"), F.count_if("_now").alias("lines_now"),
                 total("_closed").alias("net_at_close"), total("_now").alias("net_now"))
            .withColumn("restated", (F.col("net_now") - F.col("net_at_close")).cast("decimal(38,2)")))


MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH today AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY sale_key ORDER BY load_timestamp ASC NULLS FIRST,
    date_key DESC NULLS LAST, store_key DESC NULLS LAST, net_amount DESC NULLS LAST) = 1),
closes AS (
  SELECT DISTINCT date_trunc('month', d) AS m, date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS t
  FROM (SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS d
        FROM (SELECT date_key FROM fact_sales UNION SELECT date_key FROM sales_log)) x WHERE d IS NOT NULL),
past AS (
  SELECT c.m, c.t, l.sale_key, l.date_key, l.store_key, l.net_amount, l.load_timestamp
  FROM closes c JOIN sales_log l ON l.changed_at > c.t
  QUALIFY row_number() OVER (PARTITION BY c.t, l.sale_key ORDER BY l.changed_at, l.change_no) = 1),
held AS (
  SELECT * FROM past
  UNION ALL
  SELECT c.m, c.t, f.sale_key, f.date_key, f.store_key, f.net_amount, f.load_timestamp
  FROM closes c JOIN today f ON date_trunc('month', try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')) = c.m
  WHERE NOT EXISTS (SELECT 1 FROM sales_log l WHERE l.sale_key = f.sale_key AND l.changed_at > c.t)),
rows AS (
  SELECT date_key // 100 AS month, store_key, 1 AS c, 0 AS n, net_amount FROM held
  WHERE date_trunc('month', try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) = m
    AND (load_timestamp IS NULL OR load_timestamp <= t)
  UNION ALL
  SELECT date_key // 100, store_key, 0, 1, net_amount FROM today
  WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)
SELECT month, store_key, SUM(c) AS lines_at_close, SUM(n) AS lines_now,
       CAST(COALESCE(SUM(net_amount) FILTER (c = 1), 0) AS DECIMAL(38,2)) AS net_at_close,
       CAST(COALESCE(SUM(net_amount) FILTER (n = 1), 0) AS DECIMAL(38,2)) AS net_now,
       CAST(COALESCE(SUM(net_amount) FILTER (n = 1), 0) - COALESCE(SUM(net_amount) FILTER (c = 1), 0)
            AS DECIMAL(38,2)) AS restated
FROM rows GROUP BY month, store_key
"""


def restate_customer_keys(facts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows with ``customer_key`` moved to the customer version valid on their day.

    ``before`` is the dimension that the stored keys refer to, ``after`` the one with restated
    history. A row keeps its key while that version was in force at some moment of its day.
    Otherwise it takes the customer's latest version begun by the end of the day, or the
    earliest one. Rows whose key names no customer, or several, and rows without a real day
    keep their key. Adds the version's ``customer_id`` and ``version_from``.
    """
    return (facts.join(_versions_by_day(facts, before, after), ["customer_key", "date_key"], "left")
            .withColumn("customer_key", F.coalesce("_new", "customer_key"))
            .select(*facts.columns, "customer_id", "version_from"))


def move_customer_keys(facts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``facts`` with the keys that :func:`restate_customer_keys` gives, and no further columns.

    Most rows keep their key; only those that may change it are shuffled.
    """
    key = ["customer_key", "date_key"]
    moved = (_versions_by_day(facts, before, after).where("_new != customer_key").select(*key, "_new")
             .checkpoint(eager=True))
    changed, same = split_by_keys(facts, moved.select(*key), key)
    return same.unionByName(changed.join(moved, key, "left").withColumn("customer_key", F.coalesce("_new", "customer_key"))
                            .select(*facts.columns))


def _versions_by_day(facts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The customer version (``_new``) for each customer key and day of ``facts``, looked up once, not per row."""
    owner = (before.where("customer_key IS NOT NULL").groupBy("customer_key")
             .agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("_other"))
             .where("customer_id = _other").drop("_other"))
    asked = (facts.select("customer_key", "date_key").where("customer_key IS NOT NULL").distinct()
             .withColumn("_day", calendar_day("date_key")).where("_day IS NOT NULL").join(owner, "customer_key"))
    versions = after.select("customer_id", F.col("customer_key").alias("_key"),
                            F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to"))
    start = F.col("_day").cast("timestamp_ntz")
    end = F.date_add("_day", 1).cast("timestamp_ntz")
    begun = F.col("_from") < end
    in_force = begun & (F.col("_to").isNull() | (F.col("_to") > start))
    version = F.struct("_from", "_key")
    return (asked.join(versions, "customer_id").groupBy("customer_key", "date_key", "customer_id")
            .agg(F.max(F.when(in_force & (F.col("_key") == F.col("customer_key")), version)).alias("_kept"),
                 F.max(F.when(begun, version)).alias("_latest"),
                 F.min(F.struct("_from", (-F.col("_key")).alias("_key"))).alias("_first"))
            .withColumn("_first", F.struct(F.col("_first._from").alias("_from"), (-F.col("_first._key")).alias("_key")))
            .withColumn("_version", F.coalesce("_kept", "_latest", "_first"))
            .select("customer_key", "date_key", "customer_id", F.col("_version._key").alias("_new"),
                    F.col("_version._from").alias("version_from")))


def restated_dimension(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The customer dimension before and after the change feed; the new one is a stored table."""
    path = sinks.new_table(work_root(spark), "dim_customer")
    before = scan_table(spark, folder, "dim_customer").where("effective_from IS NOT NULL")
    customers.store_customer_dimension(before, path)
    after = customers.merge_stored_customer_history(spark, path, scan_table(spark, folder, "customer_feed"))
    return before, after


# Jobs over a folder of stored tables --------------------------------------------------------

def run_month_close_restatements(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "sales_log")
    return month_close_restatements(t["fact_sales"], t["sales_log"])


def run_restate_sales_customer_keys(spark, folder: str) -> DataFrame:
    """Store the restated sales as a new version of the fact table and return it."""
    before, after = restated_dimension(spark, folder)
    restated = restate_customer_keys(scan_table(spark, folder, "fact_sales"), before, after)
    path = sinks.new_table(work_root(spark), "fact_sales")
    sinks.write_table(restated, path)
    return sinks.read_table(spark, path, restated.schema)
