"""IP range feeds: extract, clean and summarise range lists from fetched documents.

A feed document is JSON whose ``actions`` array lists CIDR strings. Every
step is a column expression over the snapshot table (``try_parse_json``, array
filters, ``array_distinct``, ``array_sort``), so any number of landed
documents is processed in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.json_text import json_object
from tillroll.operators.latest import latest_per_key


def _array(payload: Column, field: str) -> Column:
    """The array ``field`` of a payload that is one complete JSON object, otherwise NULL."""
    return F.try_variant_get(json_object(payload), f"$.{field}", "array<variant>")


def feed_entries(payload: Column, field: str = "actions") -> Column:
    """String elements of the payload's top-level ``field`` array; empty when absent or broken."""
    strings = F.filter(_array(payload, field), lambda x: F.schema_of_variant(x) == "STRING")
    return F.coalesce(F.transform(strings, lambda x: F.variant_get(x, "$", "string")),
                      F.array().cast("array<string>"))


def ipv4_ranges(entries: Column) -> Column:
    """Distinct entries without ``:``, sorted by code point; kept as stored otherwise."""
    kept = F.filter(entries, lambda x: ~x.contains(":"))
    return F.array_sort(F.array_distinct(kept))


def feed_ranges(snapshots: DataFrame) -> DataFrame:
    """Each fetched document's IPv4 range list (any HTTP status)."""
    return snapshots.select("snapshot_id", "feed", "fetched_at",
                            ipv4_ranges(feed_entries(F.col("payload"))).alias("ranges"))


def quoted_list(ranges: Column) -> Column:
    """``'a', 'b'``: each range in single quotes, joined by a comma and a blank."""
    return F.array_join(F.transform(ranges, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")


def feed_summary(snapshots: DataFrame) -> DataFrame:
    """Per document: the number of IPv4 ranges and their quoted, comma-separated list."""
    r = feed_ranges(snapshots)
    return r.select("snapshot_id", "feed", F.size("ranges").cast("bigint").alias("range_count"),
                    quoted_list(F.col("ranges")).alias("value_list"))


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """Per document: ``ok`` with its range count, or ``error`` with the reason."""
    entries = feed_entries(F.col("payload"))
    ranges = ipv4_ranges(entries)
    reason = (F.when(F.col("http_status") != 200,
                     F.concat(F.lit("http status "), F.col("http_status").cast("string")))
              .when(F.col("payload").isNull(), "empty payload")
              .when(_array(F.col("payload"), "actions").isNull(), "no actions array")
              .when(F.size(entries) == 0, "empty actions")
              .when(F.size(ranges) == 0, "no ipv4 ranges"))
    return snapshots.select(
        "snapshot_id", "feed", "fetched_at",
        F.when(reason.isNull(), "ok").otherwise("error").alias("status"),
        F.size(ranges).cast("bigint").alias("range_count"), reason.alias("reason"))


def good_snapshots(snapshots: DataFrame) -> DataFrame:
    """Documents fetched with status 200 that hold at least one IPv4 range."""
    return (feed_ranges(snapshots.where(F.col("http_status") == 200))
            .where(F.size("ranges") > 0))


def latest_good_lists(snapshots: DataFrame) -> DataFrame:
    """Per feed, the range list of its newest good document (ties to the larger id)."""
    return latest_per_key(good_snapshots(snapshots), ["feed"], ["fetched_at", "snapshot_id"])


def allowlist_rows(lists: DataFrame) -> DataFrame:
    """One row per (feed, cidr) of per-feed range lists."""
    return lists.select("feed", F.explode("ranges").alias("cidr"), "snapshot_id", "fetched_at")


def refresh_allowlist(snapshots: DataFrame, current: DataFrame | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """(allowlist, status) after applying landed documents to ``current``.

    A feed's list is replaced only by a good document newer (by fetch time,
    then id) than the one its current list came from; bad or older documents
    never remove a list. Applying the same documents again changes nothing.
    """
    candidates = latest_good_lists(snapshots)
    if current is not None:
        kept = (current.groupBy("feed", "snapshot_id", "fetched_at")
                .agg(F.array_sort(F.collect_set("cidr")).alias("ranges")))
        candidates = latest_per_key(candidates.select(*kept.columns).unionByName(kept),
                                    ["feed"], ["fetched_at", "snapshot_id"])
    return allowlist_rows(candidates), snapshot_status(snapshots)


def range_changes(snapshots: DataFrame) -> DataFrame:
    """Ranges added to or removed from each feed between consecutive good documents."""
    good = good_snapshots(snapshots)
    w = Window.partitionBy("feed").orderBy("fetched_at", "snapshot_id")
    paired = good.withColumn("_prev", F.lag("ranges").over(w)).where(F.col("_prev").isNotNull())
    added = paired.select("feed", "snapshot_id", "fetched_at", F.lit("ADDED").alias("change"),
                          F.explode(F.array_except("ranges", "_prev")).alias("cidr"))
    removed = paired.select("feed", "snapshot_id", "fetched_at", F.lit("REMOVED").alias("change"),
                            F.explode(F.array_except("_prev", "ranges")).alias("cidr"))
    return added.unionByName(removed)
