"""Benchmark decontamination: documents that repeat passages of benchmark items.

A document is contaminated if it holds ten consecutive words of an item. The search is a
set join on shingles of three words. A window can only occur where its rarest shingle
occurs, so only that one is joined with all documents; candidates that leave no room for the
whole window are dropped. The documents that remain are verified shingle by shingle along the item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.llm.common import small, staged
from tillroll.sources.tables import scan_table

#: Consecutive words that make a window, and words per shingle.
WINDOW_WORDS, SHINGLE_WORDS = 10, 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters, with A to Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, _BETWEEN), "")


def shingles_of(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.when(F.size(words) >= size, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))).otherwise(
        F.array().cast("array<bigint>"))


def item_shingles(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """Shingles of the items: item_id, place, shingle, its size and the width of the item's windows."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    items = items.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(window)))
    sizes = [items.where(F.col("width") >= size if size == shingle else F.col("width") == size)
             .select("item_id", "width", F.lit(size).alias("size"), F.xxhash64("words").alias("version"),
                     F.posexplode(shingles_of(F.col("words"), size)).alias("place", "shingle"))
             for size in range(1, shingle + 1)]
    out = sizes[0]
    for more in sizes[1:]:
        out = out.union(more)
    return out


def occurrences(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where the shingles of ``wanted`` (size, shingle) occur: doc_id, n_words, at, size, shingle.

    ``wanted`` is a stored table of few sizes.
    """
    hits = [words.select("doc_id", F.size("words").alias("n_words"),
                         F.posexplode(shingles_of(F.col("words"), size)).alias("at", "shingle"))
            .join(small(wanted.where(F.col("size") == size)), "shingle")
            for size in sorted(r["size"] for r in wanted.select("size").distinct().collect())]
    return reduce(DataFrame.unionByName, hits)


def shingle_counts(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each shingle of ``wanted`` that occurs does so in all documents: size, shingle, seen."""
    counts = [words.select(F.explode(shingles_of(F.col("words"), size)).alias("shingle"))
              .join(small(wanted.where(F.col("size") == size)), "shingle")
              .groupBy("size", "shingle").agg(F.count("*").alias("seen"))
              for size in sorted(r["size"] for r in wanted.select("size").distinct().collect())]
    return reduce(DataFrame.unionByName, counts)


def rarest_shingles(items: DataFrame, seen: DataFrame) -> DataFrame:
    """The shingle of every window of the items that ``seen`` (size, shingle, seen) counts least."""
    need = F.col("width") - F.col("size") + 1
    last = F.max("place").over(Window.partitionBy("item_id", "version")) - need + 1
    return (items.join(seen, ["size", "shingle"], "left").withColumn("last", last)
            .withColumn("start", F.explode(F.sequence(F.greatest(F.col("place") - need + 1, F.lit(0)),
                                                      F.least("place", "last"))))
            .groupBy("item_id", "version", "start", "size", "width")
            .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)), F.xxhash64("shingle"), "place", "shingle")).alias("least"))
            .select("item_id", "version", "start", "size", "width", "least.place", "least.shingle"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Words per document that lie in occurrences of benchmark windows, and the items they come from.

    An item of fewer than ``window`` words is one window. Documents or items with null or
    empty text have no words and match nothing. Items that share an id count as one item.
    """
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    counts = words.select("doc_id", F.size("words").cast("bigint").alias("n_words"))
    items = staged(item_shingles(benchmark, window, shingle), "items")
    shingles = staged(items.select("size", "shingle").distinct(), "shingles")
    if shingles.isEmpty():
        return _result(counts, None)

    rare = staged(rarest_shingles(items, shingle_counts(words, shingles)), "rare")
    prefixes = staged(rare.select("size", "shingle").distinct(), "prefixes")

    aligned = F.col("at") - F.col("place")
    candidates = staged(occurrences(words, prefixes).join(small(rare), ["size", "shingle"])
                        .where((aligned + F.col("start") >= 0)
                               & (aligned + F.col("start") + F.col("width") <= F.col("n_words")))
                        .select("doc_id", "item_id", "version", aligned.alias("shift")).distinct(), "candidates")
    likely = small(staged(candidates.select("doc_id").distinct(), "likely"))
    hits = occurrences(words.join(likely, "doc_id", "left_semi"), shingles)

    # Consecutive shingles of the item at the same shift form runs; a long enough run holds windows.
    along = Window.partitionBy("doc_id", "item_id", "version", "shift").orderBy("place")
    runs = (candidates.join(small(items), ["item_id", "version"])
            .withColumn("at", F.col("shift") + F.col("place"))
            .join(hits.select("doc_id", "at", "size", "shingle").distinct(), ["doc_id", "at", "size", "shingle"])
            .withColumn("run", F.col("place") - F.row_number().over(along))
            .groupBy("doc_id", "item_id", "version", "shift", "run", "width", "size")
            .agg(F.min("at").alias("first"), (F.max("at") + F.col("size")).alias("end"))
            .where(F.col("end") - F.col("first") >= F.col("width")))
    return _result(counts, staged(runs.select("doc_id", "item_id", "first", "end"), "runs"))


def _result(counts: DataFrame, runs: DataFrame | None) -> DataFrame:
    if runs is None:
        found = counts.select("doc_id", F.lit(0).cast("bigint").alias("n_hit"),
                              F.array().cast("array<string>").alias("items")).limit(0)
    else:
        before = Window.partitionBy("doc_id").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
        covered = F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0)))
        found = (runs.groupBy("doc_id", "first").agg(F.max("end").alias("end"))
                 .withColumn("new", F.greatest(F.col("end") - covered, F.lit(0)))
                 .groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
                 .join(runs.groupBy("doc_id").agg(
                     F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")), "doc_id"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_contamination(scan_table(spark, folder, "documents"), scan_table(spark, folder, "benchmark"))
