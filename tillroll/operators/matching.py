"""Tell rows without a partner before a join, so that the others alone are shuffled to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per key, so that about one row in sixteen without a partner is still joined; at most ``MOST_BITS`` in all.
BITS_PER_KEY = 16
MOST_BITS = 2**32


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a partner in ``keys``, and those that surely have none.

    The columns of ``keys`` (a stored DataFrame) stand for ``on`` in turn; NULL can match NULL. Every key
    sets one bit by its hash, and every executor gets the bits: about two bytes per key, not the keys.
    """
    bits = min(MOST_BITS, 1 << max(9, (BITS_PER_KEY * keys.count()).bit_length()))

    def bit(columns: list[Column]) -> Column:
        return F.xxhash64(*columns).bitwiseAND(F.lit(bits - 1))

    word = F.shiftright("_bit", 6).bitwiseAND(F.lit(7)).cast("int")
    place = F.col("_bit").bitwiseAND(F.lit(63)).cast("int")
    mask = F.expr("shiftleft(1L, CAST(_bit & 63 AS INT))")
    kinds = [F.col(k).cast(rows.schema[c].dataType) for k, c in zip(keys.columns, on, strict=True)]
    # Bits are shuffled one by one: sums of eight words per task would be larger.
    blocks = (keys.select(bit(kinds).alias("_bit")).withColumn("_block", F.shiftright("_bit", 9)).repartition("_block")
              .groupBy("_block").agg(F.array(*[F.coalesce(F.bit_or(F.when(word == i, mask)), F.lit(0).cast("bigint"))
                                               for i in range(8)]).alias("_words")))
    marked = (rows.withColumn("_bit", bit([F.col(c) for c in on]))
              .join(F.broadcast(blocks), F.shiftright("_bit", 9) == F.col("_block"), "left")
              .withColumn("_maybe", F.coalesce(F.getbit(F.get("_words", word), place) == 1, F.lit(False))))
    return marked.where("_maybe").select(*rows.columns), marked.where("NOT _maybe").select(*rows.columns)
