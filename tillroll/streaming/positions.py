"""Stock positions kept current while counts, sales and returns arrive as streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.calendar import calendar_day, key_of_day
from tillroll.sources import sinks
from tillroll.streaming.jobs import drain, file_stream

PLACE = ["product_key", "store_key"]
POSITIONS = schemas._schema(
    "product_key bigint, store_key bigint, count_date date, counted_qty bigint, units_sold bigint, "
    "units_returned bigint, on_hand_now bigint")
_STORED = schemas._schema(
    "product_key bigint, store_key bigint, count_date date, counted_at timestamp_ntz, counted_qty bigint, "
    "units_sold bigint, units_returned bigint, batch_id int")
_LINES = schemas._schema(
    "kind string, key bigint, load_timestamp timestamp_ntz, date_key int, product_key bigint, store_key bigint, "
    "quantity bigint, was_date_key int, was_product_key bigint, was_store_key bigint, was_quantity bigint, "
    "key_range bigint, batch_id int")

#: Of the lines that share a key, the one that is greatest in these columns, taken in turn, counts.
MOVE = ["date_key", *PLACE, "quantity"]
LINE_ORDER = ["load_timestamp", *MOVE]
#: Sales and returns are stored by ranges of this many keys. Keys are given in order of arrival,
#: so a batch and the lines that it corrects lie in few ranges.
KEYS_PER_RANGE = 10_000_000
#: Up to this many places are sent to every executor, so that the lines they are matched with stay out of a shuffle.
SMALL_PLACES = 1_000_000


def _arrivals(spark: SparkSession, counts: str, sales: str, returns: str) -> DataFrame:
    """The three folders as one stream of rows with a ``kind``; rows that can't count are left out."""
    sources = [("count", counts, schemas.FACT_INVENTORY, F.lit(None).cast("bigint"), "snapshot_date_key", "on_hand_qty"),
               ("sale", sales, schemas.FACT_SALES, F.col("sale_key"), "date_key", "quantity"),
               ("return", returns, schemas.FACT_RETURNS, F.col("return_key"), "date_key", "quantity")]
    rows = reduce(DataFrame.unionByName, [
        file_stream(spark, path, schema).select(
            F.lit(kind).alias("kind"), key.alias("key"), "load_timestamp", F.col(day).alias("date_key"), *PLACE,
            F.col(units).alias("quantity")) for kind, path, schema, key, day, units in sources])
    return rows.where(calendar_day("date_key").isNotNull() & ((F.col("kind") != "count") | F.col("quantity").isNotNull()))


def _corrected_lines(spark: SparkSession, rows: DataFrame, path: str, epoch: int) -> DataFrame:
    """Lines that this batch makes valid, each with the place, day and quantity that it replaces (NULL if new)."""
    key_range = F.floor(F.coalesce("key", F.lit(0)) / KEYS_PER_RANGE)
    new = rows.where("kind != 'count'")
    seen = new.withColumn("stored", F.lit(False))
    if sinks.path_exists(spark, path):
        # One value per ten million keys; as literals they prune the files read.
        ranges = [r[0] for r in new.select(key_range).distinct().collect()]
        past = (spark.read.schema(_LINES).parquet(path)
                .where(F.col("key_range").isin(ranges) & (F.col("batch_id") < epoch)))
        seen = seen.unionByName(past.select(*new.columns, F.lit(True).alias("stored")))
    line = F.struct(*LINE_ORDER)
    # Neighbouring keys go to one task: it finds the valid line of each and writes few files.
    return (seen.repartitionByRange("key").groupBy("key", "kind")
            .agg(F.max(F.when(F.col("stored"), line)).alias("before"), F.max(line).alias("after"))
            .where("before IS NULL OR before != after")
            .select("kind", "key", "after.*", *[F.col(f"before.{c}").alias(f"was_{c}") for c in MOVE],
                    key_range.alias("key_range")))


def _moves(lines: DataFrame) -> DataFrame:
    """Units that stored lines add on their day and place; those of a line they replace are taken back."""
    came = lines.select("kind", *MOVE)
    gone = lines.where("was_date_key IS NOT NULL").select(
        "kind", *[F.col(f"was_{c}").alias(c) for c in MOVE]).withColumn("quantity", -F.col("quantity"))
    return came.unionByName(gone)


def stream_stock_positions(spark: SparkSession, counts: str, sales: str, returns: str, checkpoint: str,
                           target: str) -> DataFrame:
    """Stock per product and store: the last count, less units sold and plus units returned since.

    ``counts``, ``sales`` and ``returns`` are folders of arriving files with the columns of the
    inventory, sales and returns facts. The result does not depend on the order of arrival: a
    late line counts on its own day, and a line that is loaded again replaces its earlier version,
    even if it moves to another day, product or store. Rows without a real day and counts
    without a quantity are ignored; a missing quantity sold or returned is 0. Lines without a product or
    store belong to no position.

    Beside ``target`` lie the lines by range of keys and batch, each with what it replaced. A batch reads
    the lines that it may correct and adds its own units to the positions. Units of earlier batches are
    read only for places with a later count than before, and only those after the earliest such count.
    A replayed batch overwrites its own lines, and is skipped once its positions are stored.
    """
    lines_path = f"{target}_lines"

    def write(batch: DataFrame, epoch: int) -> None:
        try:
            store(batch.persist(), epoch)
        finally:
            batch.unpersist()

    def store(rows: DataFrame, epoch: int) -> None:
        held = spark.createDataFrame([], _STORED)
        if sinks.table_ready(spark, target, _STORED):
            held = sinks.read_table(spark, target, _STORED)
            if not held.where(F.col("batch_id") >= epoch).isEmpty():
                return
        sinks.write_batch(_corrected_lines(spark, rows, lines_path, epoch), lines_path, epoch, ["key_range"], settled=True)

        count = ["count_date", "counted_at", "counted_qty"]
        new = rows.where("kind = 'count'").select(
            *PLACE, calendar_day("date_key").alias("count_date"), F.col("load_timestamp").alias("counted_at"),
            F.col("quantity").alias("counted_qty"))
        last = (held.drop("batch_id").withColumn("held_date", F.col("count_date"))
                .unionByName(new, allowMissingColumns=True).groupBy(*PLACE)
                .agg(F.max(F.struct(*count)).alias("last"), F.max("held_date").alias("held_date"),
                     F.max("units_sold").alias("sold"), F.max("units_returned").alias("returned"))
                .select(*PLACE, "last.*", "sold", "returned", key_of_day("last.count_date").alias("count_key"),
                        (F.col("held_date").isNull() | (F.col("held_date") < F.col("last.count_date"))).alias("recount"))
                .checkpoint(eager=True))

        places = last.select(*PLACE, "count_key", "recount")
        n_places, since = places.agg(F.count("*"), F.min(F.when(F.col("recount"), F.col("count_key")))).first()
        if n_places <= SMALL_PLACES:
            places = F.broadcast(places)
        lines = spark.read.schema(_LINES).parquet(lines_path)
        units = _moves(lines.where(F.col("batch_id") == epoch)).withColumn("earlier", F.lit(False))
        if since is not None:
            past = _moves(lines.where(F.col("batch_id") < epoch)).where(F.col("date_key") > since)
            units = units.unionByName(past.withColumn("earlier", F.lit(True)))
        after_count = (units.join(places, PLACE).where("date_key > count_key AND (recount OR NOT earlier)").groupBy(*PLACE)
                       .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("quantity"))).alias(name)
                              for kind, name in (("sale", "more_sold"), ("return", "more_returned"))]))

        def total(before: str, more: str):
            return F.when(F.col("recount"), 0).otherwise(F.col(before)) + F.coalesce(more, F.lit(0))

        positions = last.join(after_count, PLACE, "left").select(
            *PLACE, *count, total("sold", "more_sold").alias("units_sold"),
            total("returned", "more_returned").alias("units_returned"), F.lit(epoch).alias("batch_id"))
        sinks.replace_table(positions, target)

    drain(_arrivals(spark, counts, sales, returns), checkpoint, write)
    on_hand = F.col("counted_qty") - F.col("units_sold") + F.col("units_returned")
    return sinks.read_table(spark, target, _STORED).withColumn("on_hand_now", on_hand).select(*POSITIONS.fieldNames())
