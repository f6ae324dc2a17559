"""Streaming jobs: file streams with checkpoints and idempotent table sinks.

Every job reads a folder of landed files as a stream (each file once; the
checkpoint records which files were taken) and runs until the available files
are processed (``availableNow``), so a scheduler can start it repeatedly and
each run resumes where the previous one stopped.

Sinks write absolute results, never deltas: a micro-batch that is replayed
after a failure rewrites the same rows. Tables are partitioned so a batch
rewrites only the partitions it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tillroll import schemas
from tillroll.operators import access, feeds
from tillroll.operators.conform import LANDED_SALES, conform
from tillroll.plans import customers, maintenance
from tillroll.sources import sinks


#: Parquet bytes that one micro-batch takes. A batch rewrites every partition that it touches, so
#: its fixed cost is paid per volume, not per file: many small files go into one batch.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """New Parquet files of ``path`` as a stream of micro-batches of up to ``BATCH_BYTES``, or one larger file."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(path))


def drain(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None]) -> None:
    """Run ``batch`` over every available micro-batch, recording progress in ``checkpoint``."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
            .trigger(availableNow=True).start())
    query.awaitTermination()


# Access audit counts -------------------------------------------------------------------------

AUDIT_COUNTS = schemas._schema(
    "day date, role string, layer string, permitted bigint, denied bigint")
AUDIT_STORED = schemas._schema(
    "day date, role string, layer string, permitted bigint, denied bigint, month date")
AUDIT_EVENTS = schemas._schema(
    "event_id bigint, day date, role string, layer string, permitted boolean, month date, batch_id int")


def stream_access_audit(spark: SparkSession, source: str, checkpoint: str, target: str,
                        grants: DataFrame) -> DataFrame:
    """Permitted and denied requests per day, role and layer, kept current as the log streams.

    The judged events are stored by month beside the counts, and copies of an event carry the
    same time. So a batch reads the stored events of its own days only: it drops those it has
    seen and counts these days anew. The stream itself keeps no state, and late events always
    count.
    """
    schema = spark.read.parquet(source).schema
    events_path = f"{target}_events"
    sinks.finish_partitions(spark, target)

    def write(batch: DataFrame, epoch: int) -> None:
        day = F.to_date("ts")
        judged = (access.access_audit(batch, grants).dropDuplicates(["event_id"])
                  .select("event_id", day.alias("day"), "role", "layer", "permitted",
                          F.trunc(day, "month").alias("month")).checkpoint(eager=True))
        # At most one value per calendar day; as literals they prune the files read.
        days = [r[0] for r in judged.select("day").distinct().collect()]
        months = sorted({d.replace(day=1) for d in days})
        touched = F.col("month").isin(months)
        new = judged
        if sinks.path_exists(spark, events_path):
            past = (spark.read.schema(AUDIT_EVENTS).parquet(events_path)
                    .where(touched & F.col("day").isin(days) & (F.col("batch_id") < epoch)).drop("batch_id"))
            new = judged.join(past, "event_id", "left_anti")
            seen = past.unionByName(new)
        else:
            seen = new
        sinks.write_batch(new, events_path, epoch, ["month"])
        counts = (seen.groupBy("day", "role", "layer", "month")
                  .agg(F.count_if("permitted").alias("permitted"), F.count_if(~F.col("permitted")).alias("denied")))
        if sinks.path_exists(spark, target):
            counts = counts.unionByName(spark.read.schema(AUDIT_STORED).parquet(target)
                                        .where(touched & ~F.col("day").isin(days)))
        sinks.write_partitions(spark, counts, target, "month", judged.select("month"))

    drain(file_stream(spark, source, schema), checkpoint, write)
    return sinks.read_table(spark, target, AUDIT_COUNTS)


# Allowlist ------------------------------------------------------------------------------------

ALLOWLIST = schemas._schema("feed string, cidr string, snapshot_id bigint, fetched_at timestamp_ntz")


def stream_refresh_allowlist(spark: SparkSession, source: str, checkpoint: str,
                             target: str) -> DataFrame:
    """The per-feed allowlist, updated as fetched documents arrive (in any order)."""
    schema = spark.read.parquet(source).schema

    def write(batch: DataFrame, epoch: int) -> None:
        current = (sinks.read_table(spark, target, ALLOWLIST)
                   if sinks.table_ready(spark, target, ALLOWLIST) else None)
        allowlist, _ = feeds.refresh_allowlist(batch, current)
        sinks.replace_table(allowlist, target)

    drain(file_stream(spark, source, schema), checkpoint, write)
    return sinks.read_table(spark, target, ALLOWLIST)


# Customer history -----------------------------------------------------------------------------

def stream_customer_history(spark: SparkSession, source: str, checkpoint: str,
                            target: str) -> DataFrame:
    """The versioned customer dimension, merged batch by batch from the change feed.

    Each batch rebuilds only the customers it touches (late changes restate
    their customer's versions) and rewrites only their hash buckets; surviving
    versions keep their keys. All changes are kept by bucket beside the
    dimension, because a late change can bring back a state that the versions
    had absorbed.
    """
    schema = spark.read.parquet(source).schema
    changes_path = f"{target}_changes"
    stored = StructType([*schema.fields, StructField(customers.BUCKET, IntegerType()),
                         StructField("batch_id", IntegerType())])
    if not sinks.path_exists(spark, target):
        customers.store_customer_dimension(spark.createDataFrame([], schemas.DIM_CUSTOMER), target)

    def write(batch: DataFrame, epoch: int) -> None:
        past = (spark.read.schema(stored).parquet(changes_path).where(F.col("batch_id") < epoch)
                if sinks.path_exists(spark, changes_path) else None)
        sinks.write_batch(batch.withColumn(customers.BUCKET, customers.customer_bucket()), changes_path,
                          epoch, [customers.BUCKET])
        customers.merge_stored_customer_history(spark, target, batch, past)

    drain(file_stream(spark, source, schema), checkpoint, write)
    return sinks.read_table(spark, target, schemas.DIM_CUSTOMER)


# Landed sales ingest --------------------------------------------------------------------------

LANDED_COLUMNS = ["source_file", "record_no", "loaded_at", *LANDED_SALES.order]
VALUE_COLUMNS = list(LANDED_SALES.order)
LOAD_DAY = "load_day"


def mark_redelivered(records: DataFrame, delay: dt.timedelta) -> DataFrame:
    """Add ``_again``: whether a record with equal values was loaded earlier, at most ``delay`` before."""
    moment = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    # Order lines come first, as they tell most records apart when rows are sorted.
    values = sorted(VALUE_COLUMNS, key=lambda c: c not in ("order_id", "order_line_number"))
    before = (Window.partitionBy(*values).orderBy(moment)
              .rangeBetween(-(delay // dt.timedelta(microseconds=1)), -1))
    return records.withColumn("_again", F.col("loaded_at").isNotNull() & (F.count(F.lit(1)).over(before) > 0))


def stream_ingest_sales(spark: SparkSession, source: str, checkpoint: str, target: str,
                        quarantine: str, delay_hours: int = 2) -> DataFrame:
    """Accepted landed records, redeliveries within ``delay_hours`` of an earlier one dropped.

    A record is a redelivery when an accepted record loaded earlier, at most
    ``delay_hours`` before it, has equal values (NULL equal to NULL). Each
    batch checks its rows against its own accepted rows and the stored ones of
    the days within the delay: the kept rows of ``target`` and the redeliveries
    stored beside it. All are written by load day and batch id, so a replayed
    batch overwrites its own output.
    """
    schema = spark.read.parquet(source).schema
    landed = conform(spark.createDataFrame([], schema), LANDED_SALES,
                     ["source_file", "record_no", "loaded_at"]).select(*LANDED_COLUMNS).schema
    stored = StructType([*landed.fields, StructField(LOAD_DAY, DateType()),
                         StructField("batch_id", IntegerType())])
    repeats = f"{target}_redelivered"
    delay = dt.timedelta(hours=delay_hours)

    def write(batch: DataFrame, epoch: int) -> None:
        checked = conform(batch, LANDED_SALES, ["source_file", "record_no", "loaded_at"]).checkpoint(eager=True)
        sinks.write_batch(checked.where(~F.col("accepted")), quarantine, epoch)
        accepted = checked.where("accepted").select(*LANDED_COLUMNS)
        first, last = accepted.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        records = accepted.withColumn("_new", F.lit(True))
        for path in (target, repeats):
            if first is not None and sinks.path_exists(spark, path):
                since = F.lit(str(first - delay)).cast("timestamp_ntz")
                past = spark.read.schema(stored).parquet(path).where(
                    F.col(LOAD_DAY).between((first - delay).date(), last.date())
                    & (F.col("loaded_at") >= since) & (F.col("batch_id") < epoch))
                records = records.unionByName(past.select(*LANDED_COLUMNS, F.lit(False).alias("_new")))
        judged = (mark_redelivered(records, delay).where("_new").drop("_new")
                  .withColumn(LOAD_DAY, F.to_date("loaded_at")).checkpoint(eager=True))
        for again, path in ((False, target), (True, repeats)):
            sinks.write_batch(judged.where(F.col("_again") == again).drop("_again"), path, epoch, [LOAD_DAY])

    drain(file_stream(spark, source, schema), checkpoint, write)
    return spark.read.schema(stored).parquet(target).select(*LANDED_COLUMNS)


# Daily sales refresh --------------------------------------------------------------------------

#: The sales facts kept by the daily sales stream are partitioned by sale month: a batch of
#: changes rewrites the months it touches, a few dozen partitions rather than every day.
SALE_MONTH = "sale_month"


def sale_month(date_key: str = "date_key"):
    return F.floor(F.col(date_key) / 100).cast("int")


def store_sales_facts(facts: DataFrame, path: str) -> None:
    """Write the sales facts that ``stream_refresh_daily_sales`` keeps, by sale month."""
    sinks.write_table(facts.withColumn(SALE_MONTH, sale_month()), path, [SALE_MONTH])


def facts_left(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored facts that ``changes`` neither delete (equal in all columns) nor replace (by an insert of their key).

    The changes are gathered by key first, so the facts are matched once, on a narrow key.
    """
    image = F.struct(*stored.columns)
    by_key = changes.groupBy(F.col("sale_key").alias("_key")).agg(
        F.collect_set(F.when(F.col("action") == "DELETE", image)).alias("_deleted"),
        (F.bool_or(F.col("action") == "INSERT") & F.col("sale_key").isNotNull()).alias("_replaced"))
    gone = F.col("_replaced") | F.array_contains("_deleted", image)
    return (stored.join(by_key, stored["sale_key"].eqNullSafe(by_key["_key"]), "left")
            .where(~F.coalesce(gone, F.lit(False))).select(*stored.columns))


def stream_refresh_daily_sales(spark: SparkSession, source: str, checkpoint: str,
                               facts_path: str, target: str, dates: DataFrame,
                               stores: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the stored daily sales current from a stream of sales row changes.

    ``facts_path`` holds the sales facts as written by ``store_sales_facts``.
    Per batch, the stored facts of the touched months are rewritten: DELETE
    images are removed, INSERT images replace any row of their key. Then the
    touched days of daily sales are rebuilt from the stored facts. Both steps
    are idempotent, and an update's two images may arrive in either order or
    in different batches. Old dates are restated, never dropped as late.
    """
    schema = spark.read.parquet(source).schema
    cols = schemas.FACT_SALES.fieldNames()
    sinks.finish_partitions(spark, facts_path)

    def write(batch: DataFrame, epoch: int) -> None:
        changes = batch.checkpoint(eager=True)
        keys = changes.select(sale_month().alias(SALE_MONTH)).distinct()
        # At most one value per calendar month; as literals they prune the partitions read.
        months = F.col(SALE_MONTH).isin([r[0] for r in keys.collect()])
        stored = spark.read.parquet(facts_path).where(months).select(*cols)
        inserts = changes.where(F.col("action") == "INSERT").select(*cols)
        facts = facts_left(stored, changes).unionByName(inserts.dropDuplicates(["sale_key"]))
        sinks.write_partitions(spark, facts.withColumn(SALE_MONTH, sale_month()), facts_path,
                               SALE_MONTH, keys)
        current = spark.read.parquet(facts_path).where(months).select(*cols)
        maintenance.refresh_daily_sales(spark, target, current, changes, dates, stores, products)

    drain(file_stream(spark, source, schema), checkpoint, write)
    return maintenance.read_daily_sales(spark, target)
