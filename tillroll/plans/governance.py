"""Quality checks, duplicate and orphan keys, masking and version checks of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of_key
from tillroll.operators import history, privacy, quality
from tillroll.operators.quality import Check, count_rows, count_where, is_zero
from tillroll.sources.tables import scan_table, scan_tables

#: Payment methods the sales fact accepts.
PAYMENT_METHODS = ("CARD", "CASH", "WALLET", "GIFT_CARD")

#: Hours after the newest load before the sales fact counts as stale.
FRESHNESS_HOURS = 48


def sales_checks(now: str) -> list[Check]:
    """The checks of the sales fact, evaluated at ``now``."""
    checks = [Check("row_count", count_rows(), lambda v: v > 0)]
    for c in ("sale_key", "order_id", "date_key", "product_key", "store_key", "quantity",
              "net_amount"):
        checks.append(Check(f"not_null:{c}", count_where(F.col(c).isNull()), is_zero))
    checks += [
        Check("range:quantity",
              count_where((F.col("quantity") < 0) | (F.col("quantity") > 1000)), is_zero),
        Check("valid_date:date_key", count_where(day_of_key("date_key").isNull()), is_zero),
        Check("accepted:payment_method",
              count_where(F.col("payment_method").isNotNull()
                          & ~F.col("payment_method").isin(*PAYMENT_METHODS)), is_zero),
    ]
    newest = F.unix_micros(F.max("load_timestamp").cast("timestamp"))
    now_micros = F.unix_micros(F.lit(now).cast("timestamp"))
    hours = F.floor((now_micros - newest) / F.lit(3_600_000_000))
    checks.append(Check("freshness:load_timestamp", hours, lambda v: v <= FRESHNESS_HOURS))
    return checks


def quality_metrics_sales(sales: DataFrame, now: str) -> DataFrame:
    """One row per check of the sales fact: check, value and passed."""
    return quality.quality_metrics(sales, sales_checks(now))


QUALITY_METRICS_SALES_SQL = """
WITH s AS (SELECT * FROM fact_sales),
v AS (
  SELECT 'row_count' AS "check", COUNT(*) AS value FROM s
  UNION ALL SELECT 'not_null:sale_key', COUNT(*) FILTER (WHERE sale_key IS NULL) FROM s
  UNION ALL SELECT 'not_null:order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM s
  UNION ALL SELECT 'not_null:date_key', COUNT(*) FILTER (WHERE date_key IS NULL) FROM s
  UNION ALL SELECT 'not_null:product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM s
  UNION ALL SELECT 'not_null:store_key', COUNT(*) FILTER (WHERE store_key IS NULL) FROM s
  UNION ALL SELECT 'not_null:quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM s
  UNION ALL SELECT 'not_null:net_amount', COUNT(*) FILTER (WHERE net_amount IS NULL) FROM s
  UNION ALL SELECT 'range:quantity', COUNT(*) FILTER (WHERE quantity < 0 OR quantity > 1000) FROM s
  UNION ALL SELECT 'valid_date:date_key', COUNT(*) FILTER (WHERE NOT COALESCE(
      date_key BETWEEN 20200101 AND 20271231
      AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL, FALSE)) FROM s
  UNION ALL SELECT 'accepted:payment_method', COUNT(*) FILTER (WHERE payment_method IS NOT NULL
      AND payment_method NOT IN ('CARD', 'CASH', 'WALLET', 'GIFT_CARD')) FROM s
  UNION ALL SELECT 'freshness:load_timestamp',
      CAST(floor(epoch_us(TIMESTAMP '2026-02-01 00:00:00' - MAX(load_timestamp)) / 3600000000.0)
           AS BIGINT) FROM s)
SELECT "check", CAST(value AS BIGINT) AS value,
       COALESCE(CASE WHEN "check" = 'row_count' THEN value > 0
                     WHEN "check" = 'freshness:load_timestamp' THEN value <= 48
                     ELSE value = 0 END, FALSE) AS passed
FROM v
"""

#: The grain of each table: the key columns that should identify one row.
GRAINS = [
    ("fact_sales", ["sale_key"]),
    ("fact_sales", ["order_id", "order_line_number"]),
    ("fact_inventory", ["snapshot_date_key", "product_key", "store_key"]),
    ("fact_returns", ["return_key"]),
    ("dim_store", ["store_key"]),
    ("dim_product", ["product_key"]),
    ("dim_customer", ["customer_key"]),
    ("dim_employee", ["employee_key"]),
]


def duplicate_grain_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once at each table's grain."""
    parts = [quality.duplicate_keys(tables[name], name, grain) for name, grain in GRAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_GRAIN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{",".join(g)}' AS grain,
       concat_ws('|', {", ".join(f"COALESCE(CAST({c} AS VARCHAR), 'NULL')" for c in g)}) AS key_value,
       COUNT(*) AS occurrences
FROM {name} GROUP BY {", ".join(g)} HAVING COUNT(*) > 1
""" for name, g in GRAINS)

#: Relationships of the star schema as (child table, column, parent table, parent column).
RELATIONSHIPS = [
    ("fact_sales", "date_key", "dim_date", None),
    ("fact_inventory", "snapshot_date_key", "dim_date", None),
    ("fact_returns", "date_key", "dim_date", None),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_returns", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_inventory", "product_key", "dim_product", "product_key"),
    ("fact_returns", "product_key", "dim_product", "product_key"),
    ("fact_sales", "store_key", "dim_store", "store_key"),
    ("fact_inventory", "store_key", "dim_store", "store_key"),
    ("fact_returns", "store_key", "dim_store", "store_key"),
    ("dim_employee", "store_key", "dim_store", "store_key"),
    ("fact_sales", "employee_key", "dim_employee", "employee_key"),
    ("fact_returns", "sale_key", "fact_sales", "sale_key"),
]


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relationship, child rows and distinct values whose reference has no parent."""
    return quality.orphan_counts(tables, [
        quality.Relationship(*r, has_parent=None if r[3] else lambda key: day_of_key(key).isNotNull())
        for r in RELATIONSHIPS])


def _orphan_sql(child: str, column: str, parent: str, parent_column: str | None) -> str:
    if parent_column is None:
        has_parent = (f"c.{column} BETWEEN 20200101 AND 20271231 AND "
                      f"try_strptime(CAST(c.{column} AS VARCHAR), '%Y%m%d') IS NOT NULL")
    else:
        has_parent = f"c.{column} IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)"
    return (f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
            f"COUNT(*) AS orphan_rows, COUNT(DISTINCT c.{column}) AS orphan_keys "
            f"FROM {child} c WHERE c.{column} IS NOT NULL AND NOT ({has_parent})")


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in RELATIONSHIPS)


def mask_customer_pii(customers: DataFrame, role: str = "ANALYST",
                      salt: str = "") -> DataFrame:
    """The customer dimension as ``role`` may see it."""
    return privacy.mask_pii(customers, privacy.CUSTOMER_PII, privacy.customer_policy(salt), role)


MASK_CUSTOMER_PII_SQL = """
SELECT customer_key, customer_id,
       CASE WHEN first_name IS NOT NULL THEN substring(first_name, 1, 1) || '***' END AS first_name,
       CASE WHEN last_name IS NOT NULL THEN substring(last_name, 1, 1) || '***' END AS last_name,
       CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') > 0
            THEN '***@' || split_part(email, '@', -1) ELSE '***' END AS email,
       CASE WHEN phone IS NOT NULL THEN '***' || right(phone, 4) END AS phone,
       segment, loyalty_tier, CAST(NULL AS VARCHAR) AS address_line_1,
       CAST(NULL AS VARCHAR) AS address_line_2, city, state, postal_code, country, signup_date,
       effective_from, effective_to, is_current
FROM dim_customer
"""


def version_conflicts(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Business keys with other than one current version or with overlapping versions."""
    return (history.version_conflicts(products, "dim_product", "sku")
            .unionByName(history.version_conflicts(customers, "dim_customer", "customer_id")))


def _conflict_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, k AS business_key, CAST(cur AS BIGINT) AS current_versions,
       CAST(COALESCE(ov, 0) AS BIGINT) AS overlaps
FROM (SELECT {key} AS k, COUNT(*) FILTER (WHERE is_current) AS cur FROM {table} GROUP BY 1) a
LEFT JOIN (
  SELECT x.{key} AS k2, COUNT(*) AS ov
  FROM (SELECT *, row_number() OVER () AS rid FROM {table}
        WHERE effective_from IS NOT NULL
          AND (effective_to IS NULL OR effective_to > effective_from)) x
  JOIN (SELECT *, row_number() OVER () AS rid FROM {table}
        WHERE effective_from IS NOT NULL
          AND (effective_to IS NULL OR effective_to > effective_from)) y
    ON x.{key} = y.{key} AND x.rid < y.rid
   AND x.effective_from < COALESCE(y.effective_to, TIMESTAMP '9999-12-31')
   AND y.effective_from < COALESCE(x.effective_to, TIMESTAMP '9999-12-31')
  GROUP BY 1) b ON a.k = b.k2
WHERE cur <> 1 OR COALESCE(ov, 0) > 0"""


VERSION_CONFLICTS_SQL = (_conflict_sql("dim_product", "sku") + "\nUNION ALL\n"
                         + _conflict_sql("dim_customer", "customer_id"))


# Jobs over a folder of stored tables --------------------------------------------------------

STAR_TABLES = ("fact_sales", "fact_inventory", "fact_returns", "dim_store", "dim_product",
               "dim_customer", "dim_employee")


def run_quality_metrics_sales(spark, folder: str, now: str = "2026-02-01 00:00:00") -> DataFrame:
    return quality_metrics_sales(scan_table(spark, folder, "fact_sales"), now)


def run_duplicate_grain_keys(spark, folder: str) -> DataFrame:
    return duplicate_grain_keys(scan_tables(spark, folder, *STAR_TABLES))


def run_orphan_keys(spark, folder: str) -> DataFrame:
    return orphan_keys(scan_tables(spark, folder, *STAR_TABLES))


def run_mask_customer_pii(spark, folder: str) -> DataFrame:
    return mask_customer_pii(scan_table(spark, folder, "dim_customer"))


def run_version_conflicts(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "dim_product", "dim_customer")
    return version_conflicts(t["dim_product"], t["dim_customer"])
