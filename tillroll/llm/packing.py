"""Packing of tokenized documents into training sequences of bounded length.

Only the number of pieces of each length matters for a packing, so the plan is made on
that histogram: it has as many entries as a sequence has tokens, however large the corpus.
First come the fixed sets of Martello and Toth's reduction: a set that takes the longest
piece left and provably dominates every other set with it is final. What then remains is
packed by best fit, longest first. The plan maps the n-th piece of each length to its place.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.common import map_documents, staged, tokenizer_folder
from tillroll.sources.tables import scan_table

#: Words whose ids a worker remembers.
REMEMBERED = 500_000
#: Pieces of one length are numbered in at least this many groups, which keeps frequent lengths apart.
GROUPS = 4096
_RANK_BITS = 48

_tokenizers: dict[str, "WordIds"] = {}


class WordIds(dict):
    """Token ids, as little-endian bytes, by word between blanks.

    The vocabulary drops white space, so a text's ids are its words' ids in order. Words of
    plain Latin letters and ASCII go straight to the merge table; all others pass the
    tokenizer's own normalization.
    """

    _plain = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch
    _parts = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        self.byte_letters = {b: b for b in printable} | {b: 256 + n for n, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        if self._plain(word) and "<|" not in word:
            ids = [t.id for part in self._parts(word.lower())
                   for t in self.merge(part if part.isascii() else
                                       part.encode().decode("latin-1").translate(self.byte_letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized_pieces(docs: DataFrame, path: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    Each document ends in one token 0, so a null or empty text is one piece of one token.
    """
    def rows(doc_id, text):
        if path not in _tokenizers:
            _tokenizers[path] = WordIds(path)
        ids = _tokenizers[path].encode(text or "") + bytes(4)
        for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[low:low + 4 * capacity]
            yield doc_id, piece, low // 4, len(part) // 4, zlib.crc32(part)

    return map_documents(docs, [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                ("length", pa.int64()), ("ids_crc32", pa.int64())], rows)


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Take sets that dominate all others out of ``counts``: (lengths of a set, how many of it).

    With the longest piece j and the longest k that fits beside it, {j, k} is final if it
    fills the sequence, if no two others fit beside j, or if at most two fit and no such
    pair is longer than k. A piece beside which nothing fits is final alone.
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for j in sorted(counts, reverse=True):
            while counts.get(j, 0):
                counts[j] -= 1
                room = capacity - j
                fits = sorted(x for x, n in counts.items() if n and x <= room)
                counts[j] += 1
                if not fits:
                    fixed.append(([j], counts.pop(j)))
                    changed = True
                    break
                k = fits[-1]
                least = [x for x in fits[:3] for _ in range(min(3, counts[x] - (x == j)))][:3]
                pair_fits = len(least) > 1 and sum(least[:2]) <= room
                three_fit = len(least) > 2 and sum(least) <= room
                if k < room and pair_fits and (three_fit or _longest_pair(fits, counts, j, room) > k):
                    break
                n = counts[j] // 2 if j == k else min(counts[j], counts[k])
                fixed.append(([j, k], n))
                changed = True
                for x in (j, k):
                    counts[x] -= n
        for x in [x for x, n in counts.items() if not n]:
            del counts[x]
    return fixed


def _longest_pair(fits: list[int], counts: dict[int, int], j: int, room: int) -> int:
    low, high, best = 0, len(fits) - 1, 0
    while low <= high:
        total = fits[low] + fits[high]
        if total > room:
            high -= 1
        else:
            if low < high or counts[fits[low]] - (fits[low] == j) > 1:
                best = max(best, total)
            low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Pack the rest, longest first, each piece where the least room is left; equal sequences together."""
    open_rooms: list[int] = []
    by_room: dict[int, list[tuple[list[int], int]]] = {}

    def put(lengths: list[int], room: int, n: int) -> None:
        if n:
            if room not in by_room:
                insort(open_rooms, room)
                by_room[room] = []
            by_room[room].append((lengths, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_rooms, length)
            room = open_rooms[at] if at < len(open_rooms) else capacity
            if at < len(open_rooms):
                lengths, n = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], open_rooms[at]
            else:
                lengths, n = [], -(-left // (capacity // length))
            each = room // length
            full = min(n, left // each)
            put(lengths + [length] * each, room - each * length, full)
            left -= full * each
            if full < n and left:
                put(lengths + [length] * left, room - left * length, 1)
                full, left = full + 1, 0
            if lengths:
                put(lengths, room, n - full)
    return [group for groups in by_room.values() for group in groups]


def plan_packing(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Places by length and rank: arrays key (length and first rank), sequence and offset."""
    counts = dict(counts)
    groups = reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)
    used: dict[int, int] = {}
    keys, sequences, offsets, sequence = [], [], [], 0
    for lengths, n in groups:
        offset = 0
        for length in lengths:
            keys.append(length << _RANK_BITS | used.get(length, 0))
            sequences.append(sequence)
            offsets.append(offset)
            used[length] = used.get(length, 0) + n
            offset += length
        sequence += n
    order = np.argsort(np.array(keys, dtype=np.int64))
    return {name: np.array(values, dtype=np.int64)[order]
            for name, values in (("key", keys), ("sequence", sequences), ("offset", offsets))}


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (``rank``), in groups so that no length is one task's work."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(GROUPS, pieces.count() // 100_000)))
    pieces = pieces.withColumn("_group", group)
    sizes = pieces.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("_place", F.row_number().over(inside) - 1).join(first, ["length", "_group"])
            .withColumn("rank", F.col("_first") + F.col("_place")).drop("_group", "_first", "_place"))


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with the sequence and offset where they lie.

    Sequences hold at most ``capacity`` tokens and have no gaps. Only documents longer
    than that are cut. Repeated rows are packed each for itself.
    """
    pieces = staged(tokenized_pieces(docs, path, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches):
        keys, sequences, offsets = (plan.value[k] for k in ("key", "sequence", "offset"))
        for batch in batches:
            key = (batch.column("length").to_numpy() << _RANK_BITS) | batch.column("rank").to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequences[at] + key - keys[at]),
                 pa.array(offsets[at])], names=[*columns, "sequence_id", "offset"])

    return ranked(pieces).select(*columns, "rank").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
               "sequence_id bigint, offset bigint")


def run_pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(scan_table(spark, folder, "documents"),
                          f"{tokenizer_folder(tokenizers)}/word_bpe_49k.json")
