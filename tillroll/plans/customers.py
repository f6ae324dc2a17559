"""Customer and product history: build, merge, key, look up and repair versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll import schemas
from tillroll.operators import history
from tillroll.operators.conform import (CUSTOMER_FEED, LANDED_PRODUCTS, clean_text, conform,
                                        to_timestamp_ntz)
from tillroll.session import work_root
from tillroll.sources import sinks
from tillroll.sources.tables import scan_table, scan_tables

#: Customer attributes whose change starts a new version, in table order.
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "phone", "segment", "loyalty_tier",
                    "address_line_1", "address_line_2", "city", "state", "postal_code",
                    "country", "signup_date"]

#: Product attributes whose change starts a new version, in table order.
PRODUCT_TRACKED = ["product_name", "category", "subcategory", "brand", "model_number",
                   "unit_cost", "list_price", "is_active", "launch_date"]


def build_customer_history(feed: DataFrame) -> DataFrame:
    """Versioned customer history from the change feed (load order plays no part)."""
    return history.scd2_history(feed, "customer_id", "changed_at", "seq", CUSTOMER_TRACKED,
                                "customer_key")


def merge_customer_history(dim: DataFrame, batch: DataFrame,
                           start_after: int | None = None,
                           past_changes: DataFrame | None = None) -> DataFrame:
    """The customer dimension after a batch of changes, rebuilding only touched customers."""
    return history.scd2_merge(dim, batch, "customer_id", "changed_at", "seq", CUSTOMER_TRACKED,
                              "customer_key", start_after, past_changes)


#: The stored customer dimension is partitioned by a hash bucket of customer_id, so a merge
#: reads and rewrites only the buckets its batch touches.
CUSTOMER_BUCKETS = 64
BUCKET = "customer_bucket"
_STORED_BY_BUCKET = StructType(schemas.DIM_CUSTOMER.fields + [StructField(BUCKET, IntegerType())])


def customer_bucket(column: str = "customer_id", buckets: int = CUSTOMER_BUCKETS):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def store_customer_dimension(dim: DataFrame, path: str) -> None:
    """Write ``dim`` as the stored customer dimension at ``path``, partitioned by bucket."""
    sinks.write_table(dim.withColumn(BUCKET, customer_bucket()), path, [BUCKET])


def merge_stored_customer_history(spark: SparkSession, path: str, batch: DataFrame,
                                  past_changes: DataFrame | None = None) -> DataFrame:
    """Apply ``batch`` to the stored dimension at ``path``, rewriting only touched buckets.

    Only the touched buckets are read (partition pruning on the bucket
    column) and overwritten; new keys start above the maximum of the whole
    table. ``past_changes``, if given, has the bucket column too and is pruned
    alike. Returns the whole dimension as stored afterwards.
    """
    sinks.finish_partitions(spark, path)
    stored = spark.read.schema(_STORED_BY_BUCKET).parquet(path)
    touched = batch.select(customer_bucket().alias(BUCKET)).distinct().checkpoint(eager=True)
    values = [r[0] for r in touched.collect()]
    in_scope = stored.where(F.col(BUCKET).isin(values)).drop(BUCKET)
    past = past_changes.where(F.col(BUCKET).isin(values)) if past_changes is not None else None
    merged = merge_customer_history(in_scope, batch, history.max_key(stored, "customer_key"), past)
    sinks.write_partitions(spark, merged.withColumn(BUCKET, customer_bucket()), path, BUCKET,
                           touched)
    return sinks.read_table(spark, path, schemas.DIM_CUSTOMER)


def assign_customer_keys(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """New customer IDs of the feed with unique, repeatable keys above the current maximum."""
    new_ids = (feed.select("customer_id").distinct()
               .join(dim.select("customer_id"), "customer_id", "left_anti"))
    return history.assign_keys(new_ids, ["customer_id"], "customer_key",
                               history.max_key(dim, "customer_key"))


def customers_as_of(dim: DataFrame, at: str) -> DataFrame:
    """Customer versions in force at ``at``."""
    return history.valid_rows(dim, at)


CUSTOMERS_AS_OF_SQL = """
SELECT * FROM dim_customer
WHERE effective_from <= TIMESTAMP '2025-06-30 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2025-06-30 00:00:00' < effective_to)
"""


def resolve_customer_keys(landed: DataFrame, dim: DataFrame) -> DataFrame:
    """For each landed sale with a customer and a valid time, the customer version at sale."""
    sales = (landed.select("source_file", "record_no",
                           clean_text(F.col("customer_id")).alias("customer_id"),
                           to_timestamp_ntz(clean_text(F.col("sold_at"))).alias("sold_at"))
             .where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull()))
    return history.scd2_lookup(sales, "customer_id", "sold_at", ["source_file", "record_no"],
                               dim, "customer_id", "customer_key", "customer_key")


RESOLVE_CUSTOMER_KEYS_SQL = """
WITH s AS (
  SELECT source_file, record_no, NULLIF(trim(customer_id), '') AS customer_id,
         try_strptime(NULLIF(trim(sold_at), ''), '%Y-%m-%d %H:%M:%S') AS sold_at
  FROM landed_sales)
SELECT s.source_file, s.record_no, s.customer_id, s.sold_at, MAX(c.customer_key) AS customer_key
FROM s LEFT JOIN dim_customer c
  ON c.customer_id = s.customer_id AND c.effective_from <= s.sold_at
 AND (c.effective_to IS NULL OR s.sold_at < c.effective_to)
WHERE s.customer_id IS NOT NULL AND s.sold_at IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def repair_product_history(products: DataFrame) -> DataFrame:
    """Consistent product version intervals per SKU from the product dimension's rows."""
    return history.repair_intervals(products.distinct(), "sku", "product_key", PRODUCT_TRACKED)


REPAIR_PRODUCT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM dim_product WHERE effective_from IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku, effective_from
                       ORDER BY product_key DESC) AS rn FROM r) x WHERE rn = 1),
c AS (SELECT *, lag(struct_pack(product_name, category, subcategory, brand, model_number,
                  unit_cost, list_price, is_active, launch_date))
                  OVER (PARTITION BY sku ORDER BY effective_from) AS prev FROM s),
k AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(product_name,
        category, subcategory, brand, model_number, unit_cost, list_price, is_active, launch_date))
SELECT product_key, sku, product_name, category, subcategory, brand, model_number, unit_cost,
       list_price, is_active, launch_date, effective_from,
       lead(effective_from) OVER (PARTITION BY sku ORDER BY effective_from) AS effective_to,
       lead(effective_from) OVER (PARTITION BY sku ORDER BY effective_from) IS NULL AS is_current
FROM k
"""


def conform_customer_feed(feed: DataFrame) -> DataFrame:
    """Every customer change record trimmed and marked accepted or rejected with reasons."""
    columns = ["customer_id", "changed_at", "seq", "loaded_at", *CUSTOMER_TRACKED, "accepted", "reasons"]
    return conform(feed, CUSTOMER_FEED, ["changed_at", "seq", "loaded_at", "signup_date"]).select(*columns)


CONFORM_CUSTOMER_FEED_SQL = """
WITH t AS (
  SELECT changed_at, seq, loaded_at, signup_date,
         NULLIF(regexp_replace(COLUMNS(lambda c: c NOT IN ('changed_at', 'seq', 'loaded_at', 'signup_date')),
                               '^\\s+|\\s+$', '', 'g'), '')
  FROM customer_feed),
r AS (
  SELECT *, list_filter([
      CASE WHEN customer_id IS NULL THEN 'null:customer_id'
           WHEN length(customer_id) > 50 THEN 'length:customer_id' END,
      CASE WHEN length(first_name) > 100 THEN 'length:first_name' END,
      CASE WHEN length(last_name) > 100 THEN 'length:last_name' END,
      CASE WHEN length(email) > 255 THEN 'length:email' END,
      CASE WHEN length(phone) > 50 THEN 'length:phone' END,
      CASE WHEN length(segment) > 50 THEN 'length:segment' END,
      CASE WHEN length(loyalty_tier) > 20 THEN 'length:loyalty_tier' END,
      CASE WHEN length(address_line_1) > 255 THEN 'length:address_line_1' END,
      CASE WHEN length(address_line_2) > 255 THEN 'length:address_line_2' END,
      CASE WHEN length(city) > 100 THEN 'length:city' END,
      CASE WHEN length(state) > 50 THEN 'length:state' END,
      CASE WHEN length(postal_code) > 20 THEN 'length:postal_code' END,
      CASE WHEN length(country) > 50 THEN 'length:country' END], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT customer_id, changed_at, seq, loaded_at, first_name, last_name, email, phone, segment,
       loyalty_tier, address_line_1, address_line_2, city, state, postal_code, country, signup_date,
       len(reasons) = 0 AS accepted, reasons
FROM r
"""


def build_dim_product(landed: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versioned product dimension, quarantined records) from landed product records.

    Each record is a product's full state from ``changed_at`` on; of several at one time the
    greatest record number counts. Versions that ``products`` holds already keep their keys.
    """
    checked = conform(landed, LANDED_PRODUCTS, ["record_no", "source_file", "loaded_at", "changed_at"])
    states = history.latest_states(checked.where("accepted").select("sku", "changed_at", "record_no", *PRODUCT_TRACKED),
                                   "sku", "changed_at", "record_no")
    versions = history.collapse_states(states, "sku", "changed_at", PRODUCT_TRACKED)
    keyed = history.reuse_keys(versions, products, "sku", "product_key", history.max_key(products, "product_key"))
    return keyed.select(*schemas.DIM_PRODUCT.fieldNames()), checked.where(~F.col("accepted"))


# Jobs over a folder of stored tables --------------------------------------------------------

def run_conform_customer_feed(spark, folder: str) -> DataFrame:
    """Store the rejected records apart and return every record with its verdict."""
    checked = conform_customer_feed(scan_table(spark, folder, "customer_feed"))
    sinks.write_table(checked.where(~F.col("accepted")),
                      sinks.new_table(work_root(spark), "customer_feed_quarantine"))
    return checked


def run_build_dim_product(spark, folder: str) -> DataFrame:
    """Store the product dimension and the quarantined records; return the dimension."""
    t = scan_tables(spark, folder, "landed_products", "dim_product")
    built, rejected = build_dim_product(t["landed_products"], t["dim_product"])
    target = sinks.new_table(work_root(spark), "dim_product")
    sinks.write_table(built, target)
    sinks.write_table(rejected, f"{target}_quarantine")
    return sinks.read_table(spark, target, schemas.DIM_PRODUCT)


def run_build_customer_history(spark, folder: str) -> DataFrame:
    return build_customer_history(scan_table(spark, folder, "customer_feed"))


def run_merge_customer_history(spark, folder: str) -> DataFrame:
    path = sinks.new_table(work_root(spark), "dim_customer")
    store_customer_dimension(scan_table(spark, folder, "dim_customer"), path)
    return merge_stored_customer_history(spark, path, scan_table(spark, folder, "customer_feed"))


def run_assign_customer_keys(spark, folder: str) -> DataFrame:
    return assign_customer_keys(scan_table(spark, folder, "customer_feed"),
                                scan_table(spark, folder, "dim_customer"))


def run_customers_as_of(spark, folder: str, at: str = "2025-06-30 00:00:00") -> DataFrame:
    return customers_as_of(scan_table(spark, folder, "dim_customer"), at)


def run_resolve_customer_keys(spark, folder: str) -> DataFrame:
    t = scan_tables(spark, folder, "landed_sales", "dim_customer")
    return resolve_customer_keys(t["landed_sales"], t["dim_customer"])


def run_repair_product_history(spark, folder: str) -> DataFrame:
    return repair_product_history(scan_table(spark, folder, "dim_product"))
