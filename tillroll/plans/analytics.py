"""Sales, returns and stock analytics over the star schema.

Each job is a function of DataFrames and returns a DataFrame; a ``run_*``
wrapper reads the stored tables of a folder. Each ``*_SQL`` constant states
the same result as plain SQL (DuckDB dialect) over the stored tables, and the
tests compare the two.

Scale notes that apply throughout:

* facts are reduced (summed per join key, or per group) before they meet a
  dimension, so the hot product and the web store reach joins as a handful of
  partial rows;
* dimensions are joined as distinct attribute tuples with a row count, which
  reproduces inner-join multiplication without materialising duplicates;
* day validity is a column expression (no calendar join) wherever the
  calendar only filters rows;
* guests (NULL customer keys) are filtered before any customer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (build_dim_date, calendar_day, day_of_key,
                                         fiscal_period)
from tillroll.operators.latest import latest_per_key
from tillroll.operators.ranking import top_n, top_n_per_group
from tillroll.operators.star import MONEY_TOTAL, dimension_tuples, key_counts, scaled
from tillroll.plans.serve import DIM_DATE_SQL, latest_positions
from tillroll.session import work_root
from tillroll.sources.tables import scan_table, scan_tables

#: Any real calendar day of a yyyyMMdd key (DuckDB dialect), NULL otherwise.
_SQL_DAY = ("CASE WHEN {k} BETWEEN 10000101 AND 99991231 "
            "THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END")


def _sql_day(k: str) -> str:
    return _SQL_DAY.format(k=k)


# Monthly sales by category --------------------------------------------------------------------

def monthly_sales_by_category(sales: DataFrame, stores: DataFrame, products: DataFrame,
                              fiscal_start_month: int = 1) -> DataFrame:
    """Orders, units and net sales per fiscal period and product category.

    Lines are those of the daily sales view (valid day, known store and
    product, repeated dimension keys multiplying). Orders are distinct
    ``order_id`` values. Sums are first taken per (period, category, order),
    which is also the grain of the distinct count, then per (period, category).
    """
    lines = (sales.select("order_id", "store_key", "product_key", "quantity", "net_amount",
                          fiscal_period(day_of_key("date_key"), fiscal_start_month)
                          .alias("fiscal_period"))
             .where(F.col("fiscal_period").isNotNull()))
    joined = (lines.join(key_counts(stores, "store_key", "_ws"), "store_key")
              .join(dimension_tuples(products, "product_key", ["category"], "_wp"),
                    "product_key"))
    weight = F.col("_ws") * F.col("_wp")
    per_order = joined.groupBy("fiscal_period", "category", "order_id").agg(
        F.sum(scaled(F.col("quantity"), weight, False)).alias("units"),
        F.sum(scaled(F.col("net_amount"), weight, True)).alias("net"))
    return per_order.groupBy("fiscal_period", "category").agg(
        F.count(F.col("order_id")).alias("orders"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("net").cast(MONEY_TOTAL).alias("net_sales"))


MONTHLY_SALES_BY_CATEGORY_SQL = f"""
WITH {DIM_DATE_SQL}
SELECT 'FY' || CAST(year(d.date) AS VARCHAR) || '-P' || lpad(CAST(month(d.date) AS VARCHAR), 2, '0')
         AS fiscal_period,
       p.category,
       COUNT(DISTINCT f.order_id) AS orders,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_store s ON s.store_key = f.store_key
JOIN dim_product p ON p.product_key = f.product_key
GROUP BY 1, 2
"""


# Return rates -------------------------------------------------------------------------------

def return_rates_by_product(sales: DataFrame, returns: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Units sold, units returned and their ratio per product key of the product dimension."""
    keys = products.select("product_key").distinct()
    sold = sales.groupBy("product_key").agg(F.sum("quantity").alias("units_sold"))
    back = returns.groupBy("product_key").agg(F.sum("quantity").alias("units_returned"))
    j = keys.join(sold, "product_key", "left").join(back, "product_key", "left")
    units_sold = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    units_returned = F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    return j.select(
        "product_key", units_sold.alias("units_sold"), units_returned.alias("units_returned"),
        F.when(units_sold != 0, units_returned.cast("double") / units_sold.cast("double"))
        .alias("return_rate"))


RETURN_RATES_BY_PRODUCT_SQL = """
WITH k AS (SELECT DISTINCT product_key FROM dim_product),
s AS (SELECT product_key, SUM(quantity) q FROM fact_sales GROUP BY 1),
r AS (SELECT product_key, SUM(quantity) q FROM fact_returns GROUP BY 1)
SELECT k.product_key, CAST(COALESCE(s.q, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(r.q, 0) AS BIGINT) AS units_returned,
       CASE WHEN COALESCE(s.q, 0) <> 0
            THEN CAST(COALESCE(r.q, 0) AS DOUBLE) / CAST(s.q AS DOUBLE) END AS return_rate
FROM k LEFT JOIN s USING (product_key) LEFT JOIN r USING (product_key)
"""


# Customer lifetime value --------------------------------------------------------------------

def customer_lifetime_value(sales: DataFrame, returns: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Orders, net sales, refunds and first and last purchase day per customer ID.

    All versions of a customer count as one customer: keys map to IDs through
    the dimension's distinct (key, ID) pairs. Sales are first reduced to one
    row per (customer key, order), so the ID-level distinct count and sums
    work on orders, not lines.
    """
    ids = customers.select("customer_key", "customer_id").distinct()
    per_order = (sales.where(F.col("customer_key").isNotNull())
                 .withColumn("_day", calendar_day("date_key"))
                 .groupBy("customer_key", "order_id")
                 .agg(F.sum("net_amount").alias("_net"), F.min("_day").alias("_first"),
                      F.max("_day").alias("_last")))
    bought = (per_order.join(ids, "customer_key")
              .groupBy("customer_id", "order_id")
              .agg(F.sum("_net").alias("_net"), F.min("_first").alias("_first"),
                   F.max("_last").alias("_last"))
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("_net").alias("net_sales"),
                   F.min("_first").alias("first_sale"), F.max("_last").alias("last_sale")))
    refunds = (returns.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(F.sum("refund_amount").alias("_refund"),
                                            F.count(F.lit(1)).alias("_n"))
               .join(ids, "customer_key")
               .groupBy("customer_id").agg(F.sum("_refund").alias("refund_total")))
    j = bought.join(refunds, "customer_id", "full_outer")
    return j.select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("net_sales"), F.lit(0)).cast(MONEY_TOTAL).alias("net_sales"),
        F.coalesce(F.col("refund_total"), F.lit(0)).cast(MONEY_TOTAL).alias("refund_total"),
        "first_sale", "last_sale")


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH ids AS (SELECT DISTINCT customer_key, customer_id FROM dim_customer),
s AS (SELECT i.customer_id, COUNT(DISTINCT f.order_id) AS orders, SUM(f.net_amount) AS net,
             MIN({_sql_day('f.date_key')}) AS first_sale, MAX({_sql_day('f.date_key')}) AS last_sale
      FROM fact_sales f JOIN ids i ON i.customer_key = f.customer_key GROUP BY 1),
r AS (SELECT i.customer_id, SUM(r.refund_amount) AS refund
      FROM fact_returns r JOIN ids i ON i.customer_key = r.customer_key GROUP BY 1)
SELECT COALESCE(s.customer_id, r.customer_id) AS customer_id,
       CAST(COALESCE(s.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(s.net, 0) AS DECIMAL(38,2)) AS net_sales,
       CAST(COALESCE(r.refund, 0) AS DECIMAL(38,2)) AS refund_total,
       s.first_sale, s.last_sale
FROM s FULL OUTER JOIN r ON s.customer_id = r.customer_id
"""


# Leaderboards -------------------------------------------------------------------------------

def top_products_by_store(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest net sales in each store, all dates."""
    per_pair = (sales.groupBy("store_key", "product_key")
                .agg(F.sum("net_amount").cast(MONEY_TOTAL).alias("net_sales"))
                .where(F.col("net_sales").isNotNull()))
    ranked = top_n_per_group(per_pair, ["store_key"],
                             [F.col("net_sales").desc(), F.col("product_key").asc()], n)
    return ranked.select("store_key", "rank", "product_key", "net_sales")


TOP_PRODUCTS_BY_STORE_SQL = """
SELECT store_key, CAST(rank AS INTEGER) AS rank, product_key, net_sales FROM (
  SELECT store_key, product_key, net_sales,
         row_number() OVER (PARTITION BY store_key ORDER BY net_sales DESC, product_key) AS rank
  FROM (SELECT store_key, product_key, CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_sales
        FROM fact_sales GROUP BY 1, 2) x
  WHERE net_sales IS NOT NULL) y
WHERE rank <= 5
"""


def employee_sales_leaderboard(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` employees with the highest net sales in each store where they sold."""
    per_pair = (sales.where(F.col("employee_key").isNotNull())
                .groupBy("store_key", "employee_key")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("net_amount").cast(MONEY_TOTAL).alias("net_sales"))
                .where(F.col("net_sales").isNotNull()))
    ranked = top_n_per_group(per_pair, ["store_key"],
                             [F.col("net_sales").desc(), F.col("employee_key").asc()], n)
    return ranked.select("store_key", "rank", "employee_key", "lines", "net_sales")


EMPLOYEE_SALES_LEADERBOARD_SQL = """
SELECT store_key, CAST(rank AS INTEGER) AS rank, employee_key, lines, net_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY net_sales DESC, employee_key) AS rank
  FROM (SELECT store_key, employee_key, COUNT(*) AS lines,
               CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_sales
        FROM fact_sales WHERE employee_key IS NOT NULL GROUP BY 1, 2) x
  WHERE net_sales IS NOT NULL) y
WHERE rank <= 3
"""


# Returns by reason ---------------------------------------------------------------------------

def returns_by_reason_month(returns: DataFrame) -> DataFrame:
    """Returns, units and refunds per calendar month (yyyyMM) and stated reason."""
    day = day_of_key("date_key")
    return (returns.withColumn("_day", day).where(F.col("_day").isNotNull())
            .withColumn("month", (F.year("_day") * 100 + F.month("_day")).cast("int"))
            .groupBy("month", "return_reason")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.sum("quantity").cast("bigint").alias("units_returned"),
                 F.sum("refund_amount").cast(MONEY_TOTAL).alias("refund_total")))


RETURNS_BY_REASON_MONTH_SQL = f"""
WITH {DIM_DATE_SQL}
SELECT CAST(year(d.date) * 100 + month(d.date) AS INTEGER) AS month, r.return_reason,
       COUNT(*) AS returns, CAST(SUM(r.quantity) AS BIGINT) AS units_returned,
       CAST(SUM(r.refund_amount) AS DECIMAL(38,2)) AS refund_total
FROM fact_returns r JOIN dim_date d ON d.date_key = r.date_key
GROUP BY 1, 2
"""


# Orders --------------------------------------------------------------------------------------

#: The version of a sales line that counts is the greatest in these columns, taken in turn.
_LINE_VERSION = ["load_timestamp", "order_id", "date_key", "quantity", "net_amount"]


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order: line count, units, net value and sale day.

    Lines loaded twice count once: each ``sale_key`` keeps its row with the
    latest load time. Of rows with the same load time, the one with the greatest
    order, then day, quantity and value counts; only these columns are shuffled.
    """
    once = latest_per_key(sales.select("sale_key", *_LINE_VERSION), ["sale_key"], _LINE_VERSION)
    return (once.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("net_amount").cast(MONEY_TOTAL).alias("net_sales"),
                 F.min(calendar_day("date_key")).alias("sale_date")))


ORDER_SUMMARY_SQL = f"""
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_key
                   ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _LINE_VERSION)}) AS rn FROM fact_sales) x WHERE rn = 1)
SELECT order_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_sales,
       MIN({_sql_day('date_key')}) AS sale_date
FROM once GROUP BY order_id
"""


# Weekend and holiday sales ------------------------------------------------------------------

def weekend_holiday_sales(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, units and net sales per year, split by weekend and holiday days.

    Sales are summed per date key first (at most one row per calendar day per
    map task), so the calendar join sees days, not lines.
    """
    per_day = sales.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum("net_amount").alias("_net"))
    cal = dates.select("date_key", "year", "is_weekend", "is_holiday")
    return (per_day.join(F.broadcast(cal), "date_key")
            .groupBy("year", "is_weekend", "is_holiday")
            .agg(F.sum("_lines").cast("bigint").alias("lines"),
                 F.sum("_units").cast("bigint").alias("units_sold"),
                 F.sum("_net").cast(MONEY_TOTAL).alias("net_sales")))


WEEKEND_HOLIDAY_SALES_SQL = """
WITH dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year,
         isodow(d) >= 6 AS is_weekend, strftime(d, '%m-%d') IN ('01-01', '07-04', '12-25') AS is_holiday
  FROM range(DATE '2020-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d))
SELECT d.year, d.is_weekend, d.is_holiday, COUNT(*) AS lines,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY 1, 2, 3
"""


# Loyalty tier at the time of sale -----------------------------------------------------------

def sales_by_tier_at_sale(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Yearly orders, units and net sales by the tier recorded on the sale's customer version.

    A key repeated in the dimension takes its greatest tier, so sales never
    multiply; the lookup is one row per key.
    """
    tiers = customers.groupBy("customer_key").agg(F.max("loyalty_tier").alias("loyalty_tier"))
    lines = sales.select((F.col("date_key") / 10000).cast("int").alias("year"),
                         "customer_key", "order_id", "quantity", "net_amount")
    return (lines.join(tiers, "customer_key", "left")
            .groupBy("year", "loyalty_tier")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("net_amount").cast(MONEY_TOTAL).alias("net_sales")))


SALES_BY_TIER_AT_SALE_SQL = """
WITH t AS (SELECT customer_key, MAX(loyalty_tier) AS loyalty_tier FROM dim_customer GROUP BY 1)
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, t.loyalty_tier,
       COUNT(DISTINCT f.order_id) AS orders, CAST(SUM(f.quantity) AS BIGINT) AS units,
       CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f LEFT JOIN t ON t.customer_key = f.customer_key
GROUP BY 1, 2
"""


# Line checks -------------------------------------------------------------------------------

def amount_mismatches(sales: DataFrame) -> DataFrame:
    """Lines whose stored net amount is not gross minus discount, with the exact difference."""
    expected = F.col("gross_amount") - F.col("discount_amount")
    return (sales.where(F.col("gross_amount").isNotNull()
                        & F.col("discount_amount").isNotNull()
                        & F.col("net_amount").isNotNull()
                        & (F.col("net_amount") != expected))
            .select("sale_key", "order_id", "order_line_number", "gross_amount",
                    "discount_amount", "net_amount",
                    (F.col("net_amount") - expected).cast("decimal(16,2)").alias("difference")))


AMOUNT_MISMATCHES_SQL = """
SELECT sale_key, order_id, order_line_number, gross_amount, discount_amount, net_amount,
       CAST(net_amount - (gross_amount - discount_amount) AS DECIMAL(16,2)) AS difference
FROM fact_sales
WHERE gross_amount IS NOT NULL AND discount_amount IS NOT NULL AND net_amount IS NOT NULL
  AND net_amount <> gross_amount - discount_amount
"""


def late_sales_lines(sales: DataFrame, days: int = 7) -> DataFrame:
    """Lines loaded more than ``days`` days after the day they were sold."""
    lateness = F.datediff(F.to_date("load_timestamp"), F.col("date"))
    return (sales.select("sale_key", calendar_day("date_key").alias("date"), "load_timestamp")
            .where(F.col("date").isNotNull())
            .withColumn("lateness_days", lateness.cast("int"))
            .where(F.col("lateness_days") > days))


LATE_SALES_LINES_SQL = f"""
SELECT * FROM (
  SELECT sale_key, {_sql_day('date_key')} AS date, load_timestamp,
         CAST(CAST(load_timestamp AS DATE) - {_sql_day('date_key')} AS INTEGER) AS lateness_days
  FROM fact_sales) x
WHERE date IS NOT NULL AND lateness_days > 7
"""


# Enriched lines and returns -----------------------------------------------------------------

def enrich_sales(sales: DataFrame, dates: DataFrame, stores: DataFrame, products: DataFrame,
                 customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Sales lines with all five dimensions and the employee's home store.

    Inner joins to calendar, store and product as the daily sales view does;
    left joins to customer, employee and the employee's home store keep guest
    and online lines. Only the needed dimension columns are read.
    """
    d = dates.select("date_key", "date")
    s = stores.select("store_key", "store_id", "store_name", "store_type")
    p = products.select("product_key", "sku", "product_name", "category", "brand")
    c = customers.select("customer_key", "customer_id", "loyalty_tier")
    e = employees.select("employee_key", "employee_id", "job_role",
                         F.col("store_key").alias("_home_key"))
    h = stores.select(F.col("store_key").alias("_home_key"),
                      F.col("store_id").alias("home_store_id"))
    lines = sales.select("sale_key", "order_id", "order_line_number", "date_key", "store_key",
                         "product_key", "customer_key", "employee_key", "quantity",
                         "net_amount")
    return (lines.join(F.broadcast(d), "date_key")
            .join(s, "store_key")
            .join(p, "product_key")
            .join(c, "customer_key", "left")
            .join(e, "employee_key", "left")
            .join(h, "_home_key", "left")
            .select("sale_key", "order_id", "order_line_number", "date", "store_id",
                    "store_name", "store_type", "sku", "product_name", "category", "brand",
                    "customer_id", "loyalty_tier", "employee_id", "job_role", "home_store_id",
                    "quantity", "net_amount"))


ENRICH_SALES_SQL = f"""
WITH {DIM_DATE_SQL}
SELECT f.sale_key, f.order_id, f.order_line_number, d.date, s.store_id, s.store_name,
       s.store_type, p.sku, p.product_name, p.category, p.brand, c.customer_id,
       c.loyalty_tier, e.employee_id, e.job_role, h.store_id AS home_store_id,
       f.quantity, f.net_amount
FROM fact_sales f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_store s ON s.store_key = f.store_key
JOIN dim_product p ON p.product_key = f.product_key
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
LEFT JOIN dim_employee e ON e.employee_key = f.employee_key
LEFT JOIN dim_store h ON h.store_key = e.store_key
"""


def link_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Each return with its sale, days to return and over-return flag.

    A sale is the latest-loaded row of its ``sale_key``. The returned quantity
    per sale is summed once per key and joined back on the same key as the
    sale, so both joins share one partitioning.
    """
    sale = (latest_per_key(sales.select("sale_key", "load_timestamp", "date_key", "quantity"),
                           ["sale_key"], ["load_timestamp"])
            .where(F.col("sale_key").isNotNull())
            .select("sale_key", F.lit(True).alias("_found"),
                    F.col("date_key").alias("_sale_date_key"),
                    F.col("quantity").alias("_sold")))
    back = (returns.where(F.col("sale_key").isNotNull()).groupBy("sale_key")
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_returned")))
    j = (returns.select("return_key", "sale_key", "date_key")
         .join(sale, "sale_key", "left").join(back, "sale_key", "left"))
    linked = F.coalesce(F.col("_found"), F.lit(False))
    return_date = calendar_day("date_key")
    sale_date = F.when(linked, calendar_day("_sale_date_key"))
    return j.select(
        "return_key", "sale_key", linked.alias("linked"),
        return_date.alias("return_date"), sale_date.alias("sale_date"),
        F.datediff(return_date, sale_date).cast("int").alias("days_to_return"),
        F.when(linked & F.col("_sold").isNotNull(), F.col("_returned") > F.col("_sold"))
        .alias("over_returned"))


LINK_RETURNS_SQL = f"""
WITH sale AS (
  SELECT sale_key, date_key, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_key ORDER BY load_timestamp DESC NULLS LAST) rn
    FROM fact_sales) x WHERE rn = 1),
back AS (SELECT sale_key, SUM(COALESCE(quantity, 0)) AS q FROM fact_returns
         WHERE sale_key IS NOT NULL GROUP BY 1)
SELECT r.return_key, r.sale_key, s.sale_key IS NOT NULL AS linked,
       {_sql_day('r.date_key')} AS return_date,
       CASE WHEN s.sale_key IS NOT NULL THEN {_sql_day('s.date_key')} END AS sale_date,
       CAST({_sql_day('r.date_key')} - CASE WHEN s.sale_key IS NOT NULL
            THEN {_sql_day('s.date_key')} END AS INTEGER) AS days_to_return,
       CASE WHEN s.sale_key IS NOT NULL AND s.quantity IS NOT NULL THEN b.q > s.quantity END
         AS over_returned
FROM fact_returns r LEFT JOIN sale s ON s.sale_key = r.sale_key
LEFT JOIN back b ON b.sale_key = r.sale_key
"""


def employee_roster(employees: DataFrame, stores: DataFrame) -> DataFrame:
    """Employees with their home store's identifier and name."""
    s = stores.select("store_key", "store_id", "store_name")
    return (employees.join(s, "store_key", "left")
            .select("employee_key", "employee_id", "job_role", "is_active", "store_key",
                    "store_id", "store_name"))


EMPLOYEE_ROSTER_SQL = """
SELECT e.employee_key, e.employee_id, e.job_role, e.is_active, e.store_key, s.store_id,
       s.store_name
FROM dim_employee e LEFT JOIN dim_store s ON s.store_key = e.store_key
"""


# Regional rollup ----------------------------------------------------------------------------

def sales_rollup_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly lines, units and net sales by store, district, region and in total.

    Sales are summed per (year, store_key) first; the store join then scales
    those few rows by each distinct (store_key, region, district) tuple's row
    count, and one ROLLUP produces the four levels.
    """
    per_store = (sales.withColumn("_day", day_of_key("date_key"))
                 .where(F.col("_day").isNotNull())
                 .groupBy(F.year("_day").alias("year"), "store_key")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
                      F.sum("net_amount").alias("_net")))
    tuples = dimension_tuples(stores, "store_key", ["region", "district"], "_w")
    scaled_rows = per_store.join(tuples, "store_key").select(
        "year", "region", "district", "store_key",
        scaled(F.col("_lines"), F.col("_w"), False).alias("_lines"),
        scaled(F.col("_units"), F.col("_w"), False).alias("_units"),
        scaled(F.col("_net"), F.col("_w"), True).alias("_net"))
    rolled = (scaled_rows.rollup("year", "region", "district", "store_key")
              .agg(F.grouping_id().alias("_gid"),
                   F.sum("_lines").cast("bigint").alias("lines"),
                   F.sum("_units").cast("bigint").alias("units_sold"),
                   F.sum("_net").cast(MONEY_TOTAL).alias("net_sales")))
    level = (F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "district")
             .when(F.col("_gid") == 3, "region").when(F.col("_gid") == 7, "all"))
    return (rolled.withColumn("level", level).where(F.col("level").isNotNull())
            .select(F.col("year").cast("int"), "level", "region", "district", "store_key",
                    "lines", "units_sold", "net_sales"))


SALES_ROLLUP_BY_REGION_SQL = f"""
WITH {DIM_DATE_SQL},
l AS (SELECT CAST(year(d.date) AS INTEGER) AS year, s.region, s.district, s.store_key,
             f.quantity, f.net_amount
      FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
      JOIN dim_store s ON s.store_key = f.store_key)
SELECT year, 'store' AS level, region, district, store_key, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_sales
FROM l GROUP BY year, region, district, store_key
UNION ALL
SELECT year, 'district', region, district, NULL, COUNT(*), CAST(SUM(quantity) AS BIGINT),
       CAST(SUM(net_amount) AS DECIMAL(38,2)) FROM l GROUP BY year, region, district
UNION ALL
SELECT year, 'region', region, NULL, NULL, COUNT(*), CAST(SUM(quantity) AS BIGINT),
       CAST(SUM(net_amount) AS DECIMAL(38,2)) FROM l GROUP BY year, region
UNION ALL
SELECT year, 'all', NULL, NULL, NULL, COUNT(*), CAST(SUM(quantity) AS BIGINT),
       CAST(SUM(net_amount) AS DECIMAL(38,2)) FROM l GROUP BY year
"""


# Product pairs -------------------------------------------------------------------------------

def product_pairs_top(sales: DataFrame, n: int = 100, probe_products: int = 200) -> DataFrame:
    """The ``n`` product pairs that appear together in the most orders.

    Exact, with frequent-itemset pruning: a pair in ``c`` orders has both of
    its products in at least ``c`` orders. The pairs among the
    ``probe_products`` most-ordered products give a lower bound ``t`` on the
    n-th best pair count, so only products in at least ``t`` orders can form a
    winning pair, and only those are paired. When the probe finds fewer than
    ``n`` pairs, ``t`` is 1 and every product takes part. The self-join runs on
    distinct (order, product) rows, which are stored once for all steps; adaptive
    execution splits a hot order.
    """
    basket = sales.select("order_id", "product_key").distinct().checkpoint(eager=True)
    freq = basket.groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders"))
    probe = freq.orderBy(F.col("_orders").desc(), F.col("product_key")).limit(probe_products)
    probe_pairs = _pair_counts(basket.join(F.broadcast(probe.select("product_key")),
                                           "product_key"))
    nth = (probe_pairs.orderBy(F.col("orders").desc()).limit(n)
           .agg(F.count(F.lit(1)).alias("k"), F.min("orders").alias("t")).first())
    threshold = nth["t"] if nth["k"] >= n else 1
    frequent = freq.where(F.col("_orders") >= threshold).select("product_key")
    pairs = _pair_counts(basket.join(frequent, "product_key", "left_semi"))
    ranked = top_n(pairs, [F.col("orders").desc(), F.col("product_key_a"),
                           F.col("product_key_b")], n)
    return ranked.select("rank", "product_key_a", "product_key_b", "orders")


def _pair_counts(basket: DataFrame) -> DataFrame:
    a = basket.select("order_id", F.col("product_key").alias("product_key_a"))
    b = basket.select("order_id", F.col("product_key").alias("product_key_b"))
    return (a.join(b, "order_id")
            .where(F.col("product_key_a") < F.col("product_key_b"))
            .groupBy("product_key_a", "product_key_b")
            .agg(F.count(F.lit(1)).alias("orders")))


PRODUCT_PAIRS_TOP_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_key FROM fact_sales),
p AS (SELECT x.product_key AS product_key_a, y.product_key AS product_key_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key
      GROUP BY 1, 2)
SELECT CAST(rank AS INTEGER) AS rank, product_key_a, product_key_b, orders FROM (
  SELECT *, row_number() OVER (ORDER BY orders DESC, product_key_a, product_key_b) AS rank FROM p) z
WHERE rank <= 100
"""


# Cohorts ------------------------------------------------------------------------------------

def customer_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and how many of each buy in each later month.

    Lines become distinct (customer key, month) pairs before the key-to-ID
    mapping, so the join and the per-customer window see months, not lines.
    """
    ids = customers.select("customer_key", "customer_id").distinct()
    months = (sales.where(F.col("customer_key").isNotNull())
              .select("customer_key", F.trunc(day_of_key("date_key"), "month").alias("_month"))
              .where(F.col("_month").isNotNull()).distinct())
    active = months.join(ids, "customer_key").select("customer_id", "_month").distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("_cohort", first).withColumn(
        "months_since", F.months_between("_month", "_cohort").cast("int"))
    counts = with_cohort.groupBy("_cohort", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "_cohort", F.col("active_customers").alias("cohort_size"))
    return (counts.join(sizes, "_cohort")
            .select(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "months_since",
                    "active_customers", "cohort_size"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {DIM_DATE_SQL},
a AS (SELECT DISTINCT c.customer_id, date_trunc('month', d.date) AS m
      FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
      JOIN (SELECT DISTINCT customer_key, customer_id FROM dim_customer) c
        ON c.customer_key = f.customer_key),
c AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, z.cohort_size
FROM a JOIN c USING (customer_id) JOIN z ON z.cohort = c.cohort
GROUP BY c.cohort, a.m, z.cohort_size
"""


# Rolling and year-over-year -----------------------------------------------------------------

def rolling_store_sales_28d(sales: DataFrame, days: int = 28) -> DataFrame:
    """Per store and sale day: the day's net sales and the trailing ``days``-day sums.

    Lines are summed per (store, day) first; the range window then runs over
    at most one row per calendar day of each store.
    """
    per_day = (sales.withColumn("sale_date", day_of_key("date_key"))
               .where(F.col("sale_date").isNotNull())
               .groupBy("store_key", "sale_date")
               .agg(F.sum("net_amount").alias("_net"), F.sum("quantity").alias("_units")))
    w = (Window.partitionBy("store_key").orderBy(F.unix_date("sale_date"))
         .rangeBetween(-(days - 1), 0))
    return per_day.select(
        "store_key", "sale_date",
        F.col("_net").cast(MONEY_TOTAL).alias("day_net_sales"),
        F.sum("_net").over(w).cast(MONEY_TOTAL).alias("rolling_net_sales"),
        F.sum("_units").over(w).cast("bigint").alias("rolling_units"))


ROLLING_STORE_SALES_28D_SQL = f"""
WITH {DIM_DATE_SQL},
p AS (SELECT f.store_key, d.date AS sale_date, SUM(f.net_amount) AS net, SUM(f.quantity) AS units
      FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key GROUP BY 1, 2)
SELECT store_key, sale_date, CAST(net AS DECIMAL(38,2)) AS day_net_sales,
       CAST(SUM(net) OVER w AS DECIMAL(38,2)) AS rolling_net_sales,
       CAST(SUM(units) OVER w AS BIGINT) AS rolling_units
FROM p
WINDOW w AS (PARTITION BY store_key ORDER BY sale_date
             RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
"""


def sales_year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly net sales per store against the same month a year earlier, with growth."""
    monthly = (sales.withColumn("_day", day_of_key("date_key"))
               .where(F.col("_day").isNotNull())
               .groupBy("store_key", F.year("_day").alias("year"),
                        F.month("_day").alias("month"))
               .agg(F.sum("net_amount").cast(MONEY_TOTAL).alias("net_sales")))
    prior_year = Window.partitionBy("store_key", "month").orderBy("year").rangeBetween(-1, -1)
    prior = F.max("net_sales").over(prior_year)
    return (monthly.withColumn("prior_net_sales", prior)
            .select("store_key", F.col("year").cast("int"), F.col("month").cast("int"),
                    "net_sales", "prior_net_sales",
                    F.when(F.col("prior_net_sales") != 0,
                           F.col("net_sales").cast("double")
                           / F.col("prior_net_sales").cast("double") - 1)
                    .alias("growth")))


SALES_YEAR_OVER_YEAR_SQL = f"""
WITH {DIM_DATE_SQL},
m AS (SELECT f.store_key, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
             CAST(SUM(f.net_amount) AS DECIMAL(38,2)) AS net_sales
      FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key GROUP BY 1, 2, 3)
SELECT m.store_key, m.year, m.month, m.net_sales, p.net_sales AS prior_net_sales,
       CASE WHEN p.net_sales <> 0 THEN CAST(m.net_sales AS DOUBLE) / CAST(p.net_sales AS DOUBLE) - 1 END
         AS growth
FROM m LEFT JOIN m p ON p.store_key = m.store_key AND p.year = m.year - 1 AND p.month = m.month
"""


# Days of cover ------------------------------------------------------------------------------

def inventory_days_of_cover(inventory: DataFrame, sales: DataFrame, as_of: str,
                            days: int = 28) -> DataFrame:
    """Available units of each latest position and how many days they last.

    The selling rate is the units sold by the same product and store over the
    ``days`` days ending on ``as_of``, divided by ``days``. Sales are filtered
    to that window before they are summed per position, so the join sees one
    row per selling position.
    """
    positions = latest_positions(inventory, as_of)
    start = F.date_sub(F.lit(as_of).cast("date"), days - 1)
    recent = (sales.withColumn("_day", calendar_day("date_key"))
              .where(F.col("_day").between(start, F.lit(as_of).cast("date")))
              .groupBy("product_key", "store_key")
              .agg(F.sum("quantity").alias("_units")))
    available = (F.coalesce(F.col("on_hand_qty"), F.lit(0))
                 - F.coalesce(F.col("reserved_qty"), F.lit(0))).cast("bigint")
    rate = F.coalesce(F.col("_units"), F.lit(0)).cast("double") / float(days)
    out = (positions.join(recent, ["product_key", "store_key"], "left")
           .select("product_key", "store_key", "snapshot_date", available.alias("available"),
                   rate.alias("avg_daily_units")))
    return out.withColumn("days_of_cover",
                          F.when(F.col("avg_daily_units") > 0,
                                 F.col("available").cast("double") / F.col("avg_daily_units")))


INVENTORY_DAYS_OF_COVER_SQL = f"""
WITH {DIM_DATE_SQL},
ranked AS (
  SELECT i.*, d.date AS snapshot_date,
         row_number() OVER (PARTITION BY i.product_key, i.store_key
           ORDER BY d.date DESC, i.load_timestamp DESC NULLS LAST, i.on_hand_qty DESC NULLS LAST,
                    i.on_order_qty DESC NULLS LAST, i.reserved_qty DESC NULLS LAST,
                    i.reorder_point DESC NULLS LAST, i.inventory_value DESC NULLS LAST) AS rn
  FROM fact_inventory i JOIN dim_date d ON d.date_key = i.snapshot_date_key
  WHERE d.date <= DATE '2025-06-30'),
r AS (SELECT product_key, store_key, SUM(quantity) AS u FROM fact_sales
      WHERE {_sql_day('date_key')} BETWEEN DATE '2025-06-03' AND DATE '2025-06-30' GROUP BY 1, 2)
SELECT l.product_key, l.store_key, l.snapshot_date,
       CAST(COALESCE(l.on_hand_qty, 0) - COALESCE(l.reserved_qty, 0) AS BIGINT) AS available,
       CAST(COALESCE(r.u, 0) AS DOUBLE) / 28.0 AS avg_daily_units,
       CASE WHEN COALESCE(r.u, 0) > 0 THEN
         CAST(COALESCE(l.on_hand_qty, 0) - COALESCE(l.reserved_qty, 0) AS DOUBLE) / (CAST(r.u AS DOUBLE) / 28.0)
       END AS days_of_cover
FROM ranked l LEFT JOIN r ON r.product_key = l.product_key AND r.store_key = l.store_key
WHERE l.rn = 1
"""


# Jobs over a folder of stored tables --------------------------------------------------------

def run_monthly_sales_by_category(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_store", "dim_product")
    return monthly_sales_by_category(t["fact_sales"], t["dim_store"], t["dim_product"])


def run_return_rates_by_product(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "fact_returns", "dim_product")
    return return_rates_by_product(t["fact_sales"], t["fact_returns"], t["dim_product"])


def run_customer_lifetime_value(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "fact_returns", "dim_customer")
    return customer_lifetime_value(t["fact_sales"], t["fact_returns"], t["dim_customer"])


def run_top_products_by_store(spark, folder: str) -> DataFrame:
    return top_products_by_store(scan_table(spark, folder, "fact_sales"))


def run_employee_sales_leaderboard(spark, folder: str) -> DataFrame:
    return employee_sales_leaderboard(scan_table(spark, folder, "fact_sales"))


def run_returns_by_reason_month(spark, folder: str) -> DataFrame:
    return returns_by_reason_month(scan_table(spark, folder, "fact_returns"))


def run_order_summary(spark, folder: str) -> DataFrame:
    return order_summary(scan_table(spark, folder, "fact_sales"))


def run_weekend_holiday_sales(spark, folder: str) -> DataFrame:
    return weekend_holiday_sales(scan_table(spark, folder, "fact_sales"), build_dim_date(spark))


def run_sales_by_tier_at_sale(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_customer")
    return sales_by_tier_at_sale(t["fact_sales"], t["dim_customer"])


def run_amount_mismatches(spark, folder: str) -> DataFrame:
    return amount_mismatches(scan_table(spark, folder, "fact_sales"))


def run_late_sales_lines(spark, folder: str) -> DataFrame:
    return late_sales_lines(scan_table(spark, folder, "fact_sales"))


def run_enrich_sales(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_store", "dim_product", "dim_customer",
                    "dim_employee")
    return enrich_sales(t["fact_sales"], build_dim_date(spark), t["dim_store"],
                        t["dim_product"], t["dim_customer"], t["dim_employee"])


def run_link_returns(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_returns", "fact_sales")
    return link_returns(t["fact_returns"], t["fact_sales"])


def run_employee_roster(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "dim_employee", "dim_store")
    return employee_roster(t["dim_employee"], t["dim_store"])


def run_sales_rollup_by_region(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_store")
    return sales_rollup_by_region(t["fact_sales"], t["dim_store"])


def run_product_pairs_top(spark, folder: str) -> DataFrame:
    work_root(spark)
    return product_pairs_top(scan_table(spark, folder, "fact_sales"))


def run_customer_cohort_retention(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "fact_sales", "dim_customer")
    return customer_cohort_retention(t["fact_sales"], t["dim_customer"])


def run_rolling_store_sales_28d(spark, folder: str) -> DataFrame:
    return rolling_store_sales_28d(scan_table(spark, folder, "fact_sales"))


def run_sales_year_over_year(spark, folder: str) -> DataFrame:
    return sales_year_over_year(scan_table(spark, folder, "fact_sales"))


def run_inventory_days_of_cover(spark, folder: str, as_of: str = "2025-06-30") -> DataFrame:
    t = scan_tables(spark, folder, "fact_inventory", "fact_sales")
    return inventory_days_of_cover(t["fact_inventory"], t["fact_sales"], as_of)
