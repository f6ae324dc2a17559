"""Batch loads of landed sales and returns into the fact tables.

A landed batch is conformed, deduplicated to the last version of each order
line, and resolved to surrogate keys: product and customer by the version
valid at the moment of sale, store and employee by their identifiers. Lines
without a product or store go to quarantine with a reason. Existing order
lines keep their sale key, new ones get keys above the fact table's maximum,
so loading the same batch twice gives the same rows.

Order lines are matched NULL-safely on (order_id, order_line_number): a NULL
line number only matches a NULL line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll import schemas
from tillroll.functions.calendar import key_of_day
from tillroll.functions.json_text import json_object
from tillroll.operators import history
from tillroll.operators.conform import clean_text, to_money
from tillroll.operators.latest import latest_per_key
from tillroll.operators.matching import split_by_keys
from tillroll.plans import landing
from tillroll.session import work_root
from tillroll.sources import sinks
from tillroll.sources.tables import scan_table, scan_tables

LINE = ["order_id", "order_line_number"]
SALES_COLUMNS = schemas.FACT_SALES.fieldNames()


def _line_match(left: DataFrame, right: DataFrame):
    return ((left["order_id"] == right["_oid"])
            & left["order_line_number"].eqNullSafe(right["_oln"]))


def _lines(df: DataFrame) -> DataFrame:
    return df.select(F.col("order_id").alias("_oid"), F.col("order_line_number").alias("_oln"))


#: Order lines that every executor may hold; an order ID has at most 50 characters.
BROADCAST_LINES = 500_000


def facts_of_lines(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """The fact rows of the order lines in ``lines`` (a stored DataFrame).

    A batch has few lines against the fact table, so they are sent to every executor and drop
    all other facts before anything is shuffled. Of a very large batch, bits that stand for its
    lines are sent, and drop nearly all other facts.
    """
    wanted = _lines(lines)
    if lines.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted.distinct())
    else:
        facts, _ = split_by_keys(facts, wanted, LINE)
    return facts.join(wanted, _line_match(facts, wanted), "left_semi")


def greatest_key_by(dim: DataFrame, business_key: str, surrogate: str, out: str) -> DataFrame:
    """One row per business key with its greatest surrogate key."""
    return dim.groupBy(F.col(business_key).alias(f"_{out}_bk")).agg(
        F.max(surrogate).alias(out))


def resolve_sales(batch: DataFrame, products: DataFrame, customers: DataFrame,
                  stores: DataFrame, employees: DataFrame) -> DataFrame:
    """Batch lines with product, customer, store and employee keys (NULL where none)."""
    with_product = history.scd2_lookup(batch, "sku", "sold_at", LINE, products, "sku",
                                       "product_key", "product_key")
    with_customer = history.scd2_lookup(with_product, "customer_id", "sold_at", LINE, customers,
                                        "customer_id", "customer_key", "customer_key")
    s = greatest_key_by(stores, "store_id", "store_key", "store_key")
    e = greatest_key_by(employees, "employee_id", "employee_key", "employee_key")
    return (with_customer
            .join(s, with_customer["store_id"] == s["_store_key_bk"], "left")
            .join(e, with_customer["employee_id"] == e["_employee_key_bk"], "left")
            .drop("_store_key_bk", "_employee_key_bk"))


def load_sales_batch(deduped: DataFrame, facts: DataFrame, products: DataFrame,
                     customers: DataFrame, stores: DataFrame, employees: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """(fact rows, quarantine) for the inserts and corrections of a deduplicated batch.

    The resolved batch is checkpointed: the keys, the quarantine and the rows all read it.
    """
    batch = deduped.where(F.col("op") != "D")
    resolved = resolve_sales(batch, products, customers, stores, employees).checkpoint(eager=True)
    ok = F.col("product_key").isNotNull() & F.col("store_key").isNotNull()
    reason = F.concat_ws(",", F.when(F.col("product_key").isNull(), F.lit("unresolved:sku")),
                         F.when(F.col("store_key").isNull(), F.lit("unresolved:store_id")))
    quarantine = resolved.where(~ok).withColumn("reason", reason)
    good = resolved.where(ok)
    existing = (facts_of_lines(facts, good)
                .groupBy(F.col("order_id").alias("_oid"), F.col("order_line_number").alias("_oln"))
                .agg(F.max("sale_key").alias("_existing_key")))
    keyed = good.join(existing, _line_match(good, existing), "left").drop("_oid", "_oln")
    old = keyed.where(F.col("_existing_key").isNotNull()).withColumnRenamed(
        "_existing_key", "sale_key")
    new = history.assign_keys(keyed.where(F.col("_existing_key").isNull()).drop("_existing_key"),
                              LINE, "sale_key", history.max_key(facts, "sale_key"))
    rows = old.unionByName(new.select(*old.columns))
    out = rows.select(
        "sale_key", "order_id", "order_line_number", key_of_day("sold_at").alias("date_key"),
        "customer_key", "product_key", "store_key", "employee_key", "quantity", "unit_price",
        "discount_amount", "tax_amount", "gross_amount", "net_amount", "payment_method",
        F.col("loaded_at").alias("load_timestamp"))
    return out, quarantine


def cancelled_lines(deduped: DataFrame) -> DataFrame:
    """Order lines whose latest landed record cancels them."""
    return _lines(deduped.where(F.col("op") == "D"))


#: The sales fact that upserts and deletes work on is stored by month of sale.
MONTH = "sale_month"
_STORED_BY_MONTH = StructType(schemas.FACT_SALES.fields + [StructField(MONTH, IntegerType())])


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn(MONTH, F.expr("CAST(date_key DIV 100 AS INT)"))


def store_by_month(spark: SparkSession, facts: DataFrame) -> str:
    """Write ``facts`` as a new table partitioned by month of sale; returns its path."""
    path = sinks.new_table(work_root(spark), "fact_sales")
    sinks.write_table(_with_month(facts), path, [MONTH])
    return path


#: Months with more files than this on average have them merged when they are rewritten.
FILES_PER_MONTH = 32


def replace_order_lines(spark: SparkSession, path: str, lines: DataFrame,
                        rows: DataFrame | None = None) -> DataFrame:
    """Remove every stored row of ``lines``, add ``rows``, and return the stored fact table.

    Only months that hold such a row, or get one, are read in full and rewritten. All repeats
    of a removed line go. The months are collected: there are as many as the calendar has.
    Stored rows that stay are read and written month by month, without a shuffle. Only those that
    a very large batch may remove are shuffled to be compared with its lines.
    """
    sinks.finish_partitions(spark, path)
    stored = spark.read.schema(_STORED_BY_MONTH).parquet(path)
    gone = lines.distinct().checkpoint(eager=True)
    compared, others = stored, None
    if gone.count() <= BROADCAST_LINES:
        gone = F.broadcast(gone)
    else:
        compared, others = split_by_keys(stored, gone, LINE)
    touched = compared.join(gone, _line_match(compared, gone), "left_semi").select(MONTH)
    added = _with_month(rows.select(*SALES_COLUMNS)) if rows is not None else None
    if added is not None:
        touched = touched.unionByName(added.select(MONTH))
    touched = touched.distinct().checkpoint(eager=True)
    months = [r[0] for r in touched.collect()]
    in_scope = F.col(MONTH).isin(months)
    scope = compared.where(in_scope)
    kept = scope.join(gone, _line_match(scope, gone), "left_anti")
    moved = [] if added is None else [added]
    if others is None:
        settled = kept
    else:
        settled = others.where(in_scope)
        moved.append(kept)
    if len(stored.where(in_scope).inputFiles()) > FILES_PER_MONTH * len(months):
        moved.append(settled)
        settled = None
    rows = reduce(DataFrame.unionByName, moved) if moved else None
    sinks.write_partitions(spark, rows, path, MONTH, touched, settled)
    return sinks.read_table(spark, path, schemas.FACT_SALES)


def upsert_sales(spark: SparkSession, path: str, deduped: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge a batch into the fact table at ``path``: its lines replaced, cancelled ones removed.

    ``loaded`` holds the batch's fact rows (from :func:`load_sales_batch`).
    """
    return replace_order_lines(spark, path, cancelled_lines(deduped).unionByName(_lines(loaded)), loaded)


DELETE_CANCELLED_SALES_SQL = f"""
WITH d AS ({landing.DEDUPE_LANDED_SALES_SQL}),
cancelled AS (SELECT DISTINCT order_id, order_line_number FROM d WHERE op = 'D')
SELECT f.* FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM cancelled c
                  WHERE c.order_id = f.order_id
                    AND c.order_line_number IS NOT DISTINCT FROM f.order_line_number)
"""


def new_order_lines(facts: DataFrame, deduped: DataFrame, loaded: DataFrame) -> DataFrame:
    """The batch's fact rows of order lines that are landed as new (op I) and not yet stored."""
    inserts = _lines(deduped.where(F.col("op") == "I"))
    stored = _lines(facts)
    new = (loaded.join(inserts, _line_match(loaded, inserts), "left_semi")
           .join(stored, _line_match(loaded, stored), "left_anti"))
    return new.select(*SALES_COLUMNS)


RETURN_COLUMNS = ["return_id", "return_key", "sale_key", "date_key", "product_key",
                  "customer_key", "store_key", "quantity", "refund_amount", "return_reason",
                  "condition", "load_timestamp"]


def load_returns_batch(landed: DataFrame, facts: DataFrame, products: DataFrame,
                       customers: DataFrame, stores: DataFrame, start_after: int = 0
                       ) -> tuple[DataFrame, DataFrame]:
    """(return fact rows, quarantine): one row per return, matched to its sale.

    The sale is the greatest sale key of the same order line; unmatched
    returns take the current product version of their SKU, and returns still
    without a product are quarantined.
    """
    text = [f.name for f in landed.schema.fields if f.dataType.simpleString() == "string"]
    r = latest_per_key(landed.withColumns({c: clean_text(F.col(c)) for c in text}), ["return_id"],
                       ["loaded_at", "source_file"]).checkpoint(eager=True)
    j = resolve_returns(r, facts, products, customers, stores)
    quarantine = j.where(F.col("product_key").isNull()).select(
        *r.columns, F.lit("unresolved:product").alias("reason"))
    good = history.assign_keys(j.where(F.col("product_key").isNotNull()), ["return_id"],
                               "return_key", start_after)
    rows = good.select(
        "return_id", "return_key", "sale_key", key_of_day("return_date").alias("date_key"),
        "product_key", "customer_key", "store_key", "quantity", "refund_amount",
        "return_reason", "condition", F.col("loaded_at").alias("load_timestamp"))
    return rows, quarantine


def resolve_returns(r: DataFrame, facts: DataFrame, products: DataFrame, customers: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """``r`` (a stored DataFrame) with sale, product, customer and store keys, NULL where none is found.

    A line loaded repeatedly counts as its greatest sale key, with the product of that key's last load.
    """
    returned = r.where(F.col("order_id").isNotNull() & F.col("order_line_number").isNotNull())
    sale_of_line = (facts_of_lines(facts, returned)
                    .groupBy(F.col("order_id").alias("_oid"), F.col("order_line_number").alias("_oln"))
                    .agg(F.max(F.struct("sale_key", "load_timestamp", "product_key")).alias("_sale"))
                    .select("_oid", "_oln", "_sale.sale_key", F.col("_sale.product_key").alias("_sale_product")))
    current_product = greatest_key_by(products.where(F.col("is_current")), "sku",
                                      "product_key", "_sku_product")
    current_customer = greatest_key_by(customers.where(F.col("is_current")), "customer_id",
                                       "customer_key", "customer_key")
    store = greatest_key_by(stores, "store_id", "store_key", "store_key")
    return (r.join(sale_of_line, (r["order_id"] == sale_of_line["_oid"])
                   & (r["order_line_number"] == sale_of_line["_oln"]), "left")
            .join(current_product, F.col("sku") == F.col("__sku_product_bk"), "left")
            .join(current_customer, F.col("customer_id") == F.col("_customer_key_bk"), "left")
            .join(store, F.col("store_id") == F.col("_store_key_bk"), "left")
            .withColumn("product_key", F.coalesce("_sale_product", "_sku_product")))


ITEM_TEXT = ["order_line_number", "sku", "quantity", "refund_amount", "return_reason", "condition"]
SLIP_TEXT = ["slip_id", "op", "order_id", "return_date", "store_id", "customer_id"]


def parse_slips(slips: DataFrame) -> DataFrame:
    """Each slip's header fields as trimmed text, its ``items``, and the ``reason`` to reject it (or NULL)."""
    body = json_object(F.col("body"))
    items = F.try_variant_get("_body", "$.items", "array<variant>")
    fields = {c: clean_text(F.try_variant_get("_body", f"$.{c}", "string")) for c in SLIP_TEXT}
    whole = slips.withColumn("_body", body)
    day = F.when(F.col("return_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                 F.try_to_date("return_date", "yyyy-MM-dd"))
    bad_items = F.try_variant_get("_body", "$.items", "variant").isNotNull() & F.col("items").isNull() & (
        F.schema_of_variant(F.try_variant_get("_body", "$.items", "variant")) != "VOID")
    reason = (F.when(F.col("_body").isNull(), "malformed:body").when(bad_items, "malformed:items")
              .when(F.col("slip_id").isNull(), "null:slip_id")
              .when(~F.coalesce(F.col("op").isin("I", "U", "D"), F.lit(False)), "cast:op")
              .when(day.isNull(), "cast:return_date"))
    return (whole.withColumns(fields).withColumn("items", items).withColumn("reason", reason)
            .withColumn("return_date", day).drop("_body"))


def load_return_slips(slips: DataFrame, facts: DataFrame, products: DataFrame, customers: DataFrame,
                      stores: DataFrame, start_after: int = 0) -> tuple[DataFrame, DataFrame]:
    """(return fact rows, quarantine) from JSON return slips.

    The last slip per ``slip_id`` counts; a cancelled one gives no rows, any other one row per
    item. Malformed slips, and items with a bad amount or without a product, are quarantined.
    """
    parsed = parse_slips(slips)
    last = latest_per_key(parsed.where("reason IS NULL").drop("reason", "body", "items"), ["slip_id"],
                          ["loaded_at", "record_no"])
    kept = parsed.join(last.where("op != 'D'").select("record_no", "source_file", "slip_id"),
                       ["record_no", "source_file", "slip_id"], "left_semi")
    item = kept.select("*", F.posexplode("items").alias("_pos", "_item")).withColumns(
        {c: clean_text(F.try_variant_get("_item", f"$.{c}", "string")) for c in ITEM_TEXT})
    formed, refund = to_money(F.col("refund_amount"), 12)
    whole = F.when(F.col("quantity").rlike(r"^[+-]?[0-9]+$"), F.col("quantity").try_cast("bigint"))
    typed = item.select(
        "record_no", "source_file", "loaded_at", "slip_id", (F.col("_pos") + 1).alias("item_no"),
        "order_id", "return_date", "store_id", "customer_id", "sku", "return_reason", "condition",
        F.col("order_line_number").try_cast("bigint").alias("order_line_number"),
        whole.alias("quantity"), refund.alias("refund_amount"),
        F.when(F.col("quantity").isNotNull() & whole.isNull(), "cast:quantity")
        .when(F.col("refund_amount").isNotNull() & refund.isNull(), "cast:refund_amount").alias("_bad")
    ).checkpoint(eager=True)
    resolved = (resolve_returns(typed, facts, products, customers, stores)
                .withColumn("reason", F.coalesce("_bad", F.when(F.col("product_key").isNull(), "unresolved:product")))
                .checkpoint(eager=True))
    good = history.assign_keys(resolved.where("reason IS NULL"), ["slip_id", "item_no"], "return_key", start_after)
    rows = good.select(
        "slip_id", "item_no", "return_key", "sale_key", key_of_day("return_date").alias("date_key"),
        "product_key", "customer_key", "store_key", "quantity", "refund_amount", "return_reason",
        "condition", F.col("loaded_at").alias("load_timestamp"))
    origin = ["record_no", "source_file", "loaded_at", "slip_id"]
    quarantine = (parsed.where("reason IS NOT NULL").select(*origin, F.lit(None).cast("int").alias("item_no"), "reason")
                  .unionByName(resolved.where("reason IS NOT NULL").select(*origin, "item_no", "reason")))
    return rows, quarantine


# Jobs over a folder of stored tables --------------------------------------------------------

_DIMS = ("dim_product", "dim_customer", "dim_store", "dim_employee")


def _batch(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    work_root(spark)
    t = scan_tables(spark, folder, "fact_sales", *_DIMS)
    deduped = landing.run_dedupe_landed_sales(spark, folder).checkpoint(eager=True)
    loaded, _ = load_sales_batch(deduped, t["fact_sales"], t["dim_product"], t["dim_customer"],
                                 t["dim_store"], t["dim_employee"])
    return t, deduped, loaded.checkpoint(eager=True)


def store_sales_batch(spark: SparkSession, loaded: DataFrame, path: str) -> DataFrame:
    """Write batch fact rows into the stored fact table at ``path``, partitioned by date_key.

    Only the date partitions the batch touches are rewritten: those of its
    rows and those that held earlier images of its sale keys. A partition's
    other rows are kept, so loading the same batch again gives the same table.
    Returns the stored table.
    """
    rows = loaded.select(*SALES_COLUMNS).checkpoint(eager=True)
    if not sinks.path_exists(spark, path):
        sinks.write_table(rows, path, ["date_key"])
        return sinks.read_table(spark, path, schemas.FACT_SALES)
    sinks.finish_partitions(spark, path)
    stored = sinks.read_table(spark, path, schemas.FACT_SALES)
    moved = stored.join(rows.select("sale_key"), "sale_key", "left_semi").select("date_key")
    touched = rows.select("date_key").unionByName(moved).distinct().checkpoint(eager=True)
    kept = (stored.join(touched, "date_key", "left_semi")
            .join(rows.select("sale_key"), "sale_key", "left_anti"))
    sinks.write_partitions(spark, kept.unionByName(rows), path, "date_key", touched)
    return sinks.read_table(spark, path, schemas.FACT_SALES)


def sales_quarantine(conformed: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Rejected landed records and unresolvable lines, each with its reasons as text."""
    rejected = landing.rejected_rows(conformed).select(
        "source_file", "record_no", "loaded_at", F.array_join("reasons", ",").alias("reason"))
    return rejected.unionByName(
        unresolved.select("source_file", "record_no", "loaded_at", "reason"))


def run_load_sales_batch(spark, folder: str) -> DataFrame:
    root = work_root(spark)
    t = scan_tables(spark, folder, "fact_sales", *_DIMS)
    conformed = landing.conform_landed_sales(scan_table(spark, folder, "landed_sales"))
    deduped = landing.dedupe_landed_sales(conformed)
    loaded, unresolved = load_sales_batch(deduped, t["fact_sales"], t["dim_product"],
                                          t["dim_customer"], t["dim_store"], t["dim_employee"])
    sinks.write_table(sales_quarantine(conformed, unresolved), sinks.new_table(root, "quarantine"))
    return store_sales_batch(spark, loaded, sinks.new_table(root, "fact_sales"))


def run_upsert_fact_sales(spark, folder: str) -> DataFrame:
    t, deduped, loaded = _batch(spark, folder)
    return upsert_sales(spark, store_by_month(spark, t["fact_sales"]), deduped, loaded)


def run_delete_cancelled_sales(spark, folder: str) -> DataFrame:
    path = store_by_month(spark, scan_table(spark, folder, "fact_sales"))
    return replace_order_lines(spark, path, cancelled_lines(landing.run_dedupe_landed_sales(spark, folder)))


def run_append_sales_batch(spark, folder: str) -> DataFrame:
    t, deduped, loaded = _batch(spark, folder)
    path = sinks.new_table(work_root(spark), "fact_sales")
    sinks.write_table(t["fact_sales"], path)
    stored = sinks.read_table(spark, path, schemas.FACT_SALES)
    sinks.insert_rows(new_order_lines(stored, deduped, loaded).checkpoint(eager=True), path)
    return sinks.read_table(spark, path, schemas.FACT_SALES)


def append_returns(spark: SparkSession, rows: DataFrame, quarantine: DataFrame, path: str,
                   ids: list[str]) -> DataFrame:
    """Append return rows to the fact table at ``path`` and rejected records to ``<path>_quarantine``.

    ``ids`` name the landed record of a row. Records loaded before are not added again.
    Returns the rows as stored.
    """
    sinks.append_missing(spark, quarantine, f"{path}_quarantine",
                         [c for c in ("source_file", "record_no", *ids) if c in quarantine.columns], quarantine.schema)
    return sinks.append_missing(spark, rows, path, ids, schemas.STORED_RETURNS)


def run_load_returns_batch(spark, folder: str) -> DataFrame:
    return _run_returns(spark, folder, "landed_returns", load_returns_batch, ["return_id"])


def run_load_return_slips(spark, folder: str) -> DataFrame:
    return _run_returns(spark, folder, "return_slips", load_return_slips, ["slip_id", "item_no"])


def _run_returns(spark, folder: str, source: str, load, ids: list[str]) -> DataFrame:
    path = sinks.new_table(work_root(spark), "fact_returns")
    t = scan_tables(spark, folder, source, "fact_sales", "fact_returns", "dim_product", "dim_customer", "dim_store")
    sinks.write_table(t["fact_returns"], path)
    rows, quarantine = load(t[source], t["fact_sales"], t["dim_product"], t["dim_customer"], t["dim_store"],
                            history.max_key(t["fact_returns"], "return_key"))
    return append_returns(spark, rows, quarantine, path, ids)
