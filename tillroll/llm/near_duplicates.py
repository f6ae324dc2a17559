"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and runs in steps that each shrink the next one:

1. Documents with equal shingle sets count as one from here on.
2. Each set is represented by its lowest hashes (its head). Similar sets share a known
   number of them, so only these are counted and compared.
3. Adaptive prefixes: a document is looked up by the rarest shingles of its head. One more
   looked-up shingle means that a partner must share one more, so each document takes the
   length whose estimated number of candidates is least.
4. Documents that share a looked-up shingle are compared by parity signatures, which bound
   the difference of two sets from below, and by prefix overlap; what is left is verified on
   the whole sets.
5. Only groups are asked for, so pairs inside a group that is already connected need no
   verification. Two rounds link each document to its nearest candidate only; the last one
   verifies every pair that still lies in different groups.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.common import connected_components, map_documents, small, staged
from tillroll.sources.tables import scan_table

#: Sets up to this size are their own head; larger ones give twice the share that may differ.
LEAST_HEAD = 128
#: Longest extension of a prefix, and documents compared at a time.
MOST_MATCHES, BLOCK = 4, 2048
SIGNATURE_BITS = 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64)) for k in range(64)]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), len(found))], np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    mixed = ids[:n] * _FACTORS[0]
    for k in range(1, words):
        mixed += ids[k:n + k] * _FACTORS[k]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[7]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any similar set at least."""
    return -(-percent * n // 100)


def head_size(n, percent: int):
    """Hashes in the head of a set of ``n``."""
    return np.minimum(n, np.maximum(LEAST_HEAD, -(-2 * (100 - percent) * n // 100)))


@functools.lru_cache(maxsize=None)
def head_overlap(n: int, percent: int) -> int:
    """Hashes that the heads of a set of ``n`` and of any similar set share at least."""
    sizes = np.arange(least_overlap(n, percent), 100 * n // percent + 1)
    return int((head_size(sizes, percent) - sizes + -(-percent * sizes // 100)).min())


def signature(hashes: np.ndarray) -> bytes:
    """Parities of the number of hashes per cell: two sets differ in at least as many hashes as bits."""
    return np.packbits(np.bincount((hashes >> np.uint64(20)) % np.uint64(SIGNATURE_BITS),
                                   minlength=SIGNATURE_BITS).astype(np.uint8) & 1).tobytes()


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    done = [0]

    def row(doc_id, text):
        hashes = shingle_set(text, words)
        n = len(hashes)
        done[0] += 1
        yield (TaskContext.get().partitionId() << 40 | done[0], doc_id, zlib.crc32((text or "").encode()), n,
               xxhash.xxh3_128_digest(hashes.tobytes()) if n else None,
               head_overlap(n, percent) if n else 0, signature(hashes),
               hashes[:int(head_size(n, percent))].view(np.int64))

    return map_documents(docs, [("row", pa.int64()), ("doc_id", pa.int64()), ("checksum", pa.int64()),
                                ("n_shingles", pa.int64()), ("print", pa.binary()), ("needed", pa.int64()), ("signature", pa.binary()),
                                ("head", pa.list_(pa.int64()))], row)


def _prefixes(sets: DataFrame) -> DataFrame:
    """Looked-up shingles per set, and how many of them a partner must share (``matches``)."""
    tokens = sets.select("row", F.explode("head").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("seen")).where("seen > 1")
    listed = (tokens.join(shared, "token").groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("seen", "token"))).alias("shared")))
    rows = listed.join(sets.select("row", "n_shingles", "needed", "signature", F.size("head").alias("n_head")),
                       "row")
    # Shingles that no other set has come first in the order and find nobody.
    alone = F.col("n_head") - F.size("shared")

    def option(matches):
        taken = F.slice("shared", F.lit(1), F.greatest(
            F.col("n_head") - F.col("needed") + matches - alone, F.lit(0)).cast("int"))
        cost = F.aggregate(taken, F.lit(0).cast("bigint"), lambda s, t: s + t["seen"]) / matches
        return F.when(F.col("needed") >= matches, F.struct(
            cost.alias("cost"), F.lit(matches).alias("matches"), taken["token"].alias("prefix")))

    # One match must be possible at all; then the cheapest length is taken.
    rows = rows.where(F.col("n_head") - F.col("needed") + 1 > alone)
    best = F.least(*[option(m) for m in range(1, MOST_MATCHES + 1)])
    return (rows.withColumn("best", best)
            .select("row", "n_shingles", "signature", "best.matches", "best.prefix"))


def _compare(sizes, groups, signatures, percent, every):
    """Index pairs of rows in different groups that may be similar: all, or each row's nearest earlier one."""
    for low in range(1, len(sizes), 256):
        rows = np.arange(low, min(low + 256, len(sizes)))
        bits = np.bitwise_count(signatures[rows, None] ^ signatures[None, :rows[-1]]).sum(axis=2, dtype=np.int64)
        a, b = sizes[rows, None], sizes[None, :rows[-1]]
        possible = ((100 + percent) * bits <= (100 - percent) * (a + b)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
        possible &= (groups[rows, None] != groups[None, :rows[-1]]) & (np.arange(rows[-1]) < rows[:, None])
        if every:
            i, j = np.nonzero(possible)
        else:
            j = np.where(possible, bits / (a + b), 2.0).argmin(axis=1)
            i = np.flatnonzero(possible[np.arange(len(rows)), j])
            j = j[i]
        yield rows[i], j


def _candidates(prefixes: DataFrame, groups: DataFrame, percent: int, turn: int, every: bool) -> DataFrame:
    """Pairs a > b of documents in different groups that share a looked-up shingle and may be similar."""
    members = (prefixes.join(groups, prefixes.row == groups.node, "left")
               .select("row", "n_shingles", "signature", F.coalesce("component", "row").alias("group"),
                       F.explode("prefix").alias("token")))
    open_tokens = (members.groupBy("token").agg(F.min("group").alias("g0"), F.max("group").alias("g1"),
                                                F.count("*").alias("n"))
                   .where("g0 != g1").select("token", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    # A frequent shingle's documents are dealt into blocks; the last turn compares all blocks.
    block = F.pmod(F.xxhash64("row", F.lit(turn)), "blocks")
    cells = members.join(open_tokens, "token").withColumn("low", block)
    if every:
        cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        cells = (cells.withColumn("high", F.greatest("low", "other")).withColumn("low", F.least("low", "other")))
    else:
        cells = cells.withColumn("high", F.col("low"))
    names = ["token", "low", "high", "row", "n_shingles", "group", "signature"]

    def pairs(batches):
        kept = None
        for batch in batches:
            table = pa.table(batch) if kept is None else pa.concat_tables([kept, pa.table(batch)])
            starts = boundaries(table)
            kept = table.slice(starts[-1])
            yield from compared(table.slice(0, starts[-1]), starts)
        if kept is not None:
            yield from compared(kept, np.array([0, kept.num_rows]))

    def boundaries(table):
        keys = np.stack([table.column(c).to_numpy() for c in names[:3]])
        return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])

    def compared(table, starts):
        if not table.num_rows:
            return
        ids, sizes, own = (table.column(c).to_numpy() for c in names[3:6])
        bits = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
        found = [(ids[s:e][i], ids[s:e][j]) for s, e in zip(starts, starts[1:]) if e - s > 1
                 for i, j in _compare(sizes[s:e], own[s:e], bits[s:e], percent, every)]
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return (cells.select(names).repartition("token", "low", "high").sortWithinPartitions(*names[:4])
            .mapInArrow(pairs, "a bigint, b bigint").distinct())


def _verified(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    short = prefixes.select("row", "matches", "prefix")
    a, b = (short.select(F.col("row").alias(x), F.col("matches").alias(f"m{x}"), F.col("prefix").alias(f"p{x}"))
            for x in "ab")
    likely = (pairs.join(a, "a").join(b, "b")
              .where(F.size(F.array_intersect("pa", "pb")) >= F.least("ma", "mb")).select("a", "b"))

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x, y = (sets.select(F.col("row").alias(k), F.col("hashes").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return likely.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` in a hundred; component_id is the smallest id that
    links lead to. Texts of fewer words are one shingle. Null and empty texts have none and
    stand alone. Rows that share an id are compared by their own texts, one by one.
    """
    described = staged(_described(docs, words, percent), "described")
    classes = staged(described.where("print is not null").groupBy("print")
                     .agg(F.min(F.struct("doc_id", "row")).alias("first"))
                     .select("print", F.col("first.doc_id").alias("first"), "first.row"), "classes")
    sets = described.join(small(classes.select("row")), "row", "left_semi")
    prefixes = staged(_prefixes(sets), "prefixes")
    # A row's place in the table may change when it is read again, so its text is found by id and checksum.
    wanted = small(staged(sets.join(small(prefixes.select("row")), "row", "left_semi")
                          .select("row", F.col("doc_id").alias("id"), "checksum", "print"), "wanted"))

    def whole_set(row, found):
        hashes = shingle_set(found["text"], words).tobytes()
        if xxhash.xxh3_128_digest(hashes) == found["print"]:
            yield row, hashes

    full = staged(map_documents(
        docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (
            F.crc32(F.col("text").cast("binary")) == F.col("checksum")))
        .select(F.col("row").alias("doc_id"), F.struct("print", "text").alias("text")),
        [("row", pa.int64()), ("hashes", pa.binary())], whole_set), "sets")
    if full.count() > wanted.count():  # repeated rows
        full = staged(full.dropDuplicates(["row"]), "sets")

    links = groups = None
    for turn, every in enumerate((False, False, True)):
        known = groups if groups is not None else prefixes.select(
            F.col("row").alias("node"), F.col("row").alias("component")).limit(0)
        found = staged(_verified(_candidates(prefixes, known, percent, turn, every), prefixes, full, percent), "links")
        links = found if links is None else links.union(found)
        groups = staged(connected_components(links), "groups")

    linked = classes.join(groups, F.col("row") == F.col("node")).select("print", "first", "component")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    named = staged(linked.join(lowest, "component").select("print", "lowest"), "named")
    members = (described.select("doc_id", "n_shingles", "print").join(classes.select("print", "first"), "print", "left")
               .join(small(named), "print", "left"))
    return members.select("doc_id", "n_shingles", F.coalesce("lowest", "first", "doc_id").alias("component_id"))


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents by four-word shingles and a similarity of 0.85."""
    return near_duplicate_groups(scan_table(spark, folder, "documents"), words=4, percent=85)
