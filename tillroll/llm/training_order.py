"""Tokenized sequences stored in training order.

A keyed Feistel network permutes the sequence numbers, so every sequence gets its global
slot by arithmetic alone: nothing is sorted by random numbers, and the same key gives the
same order again. Cycle-walking keeps the slots dense for any number of sequences. Ranges
of slots become shards in which all sequences have the same length in bytes; a reader that
stopped at a slot finds it again by a multiplication. On the way to its shard a sequence
travels packed, at about half its size.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.llm.common import SLICE, shared_folder, small, staged, tokenizer_folder
from tillroll.sources.tables import scan_table

#: Tokens per sequence, sequences per shard, and the key of the order.
SEQUENCE_TOKENS, SHARD_SEQUENCES, KEY = 1024, 4096, 20240229
ROUNDS = 6
#: Documents, and characters of each, that tell which ids are common. They affect the packed size only.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 500, 10_000
#: Ends a document and fills the last sequence of a task; free in the rank file.
END = 50_256
#: The split of the byte-level vocabulary: endings, words, numbers, symbols, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_encoders: dict = {}


def _encoder(path: str):
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encoders[path]


def feistel_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 .. total-1 applied to ``numbers``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def mixed(x, turn):
        x = x + np.uint64((key + turn * 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) & mask

    def permuted(x):
        left, right = x >> half, x & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ mixed(right, turn)
        return left << half | right

    slots = permuted(numbers.astype(np.uint64))
    while (outside := slots >= np.uint64(total)).any():
        slots[outside] = permuted(slots[outside])
    return slots.astype(np.int64)


def slot_of(number: Column, total: int, key: int) -> Column:
    """Slot of each sequence number."""
    @pandas_udf("bigint")
    def slots(numbers):
        import pandas as pd
        return pd.Series(feistel_slots(numbers.to_numpy(), total, key))

    return slots(number)


def common_ids(docs: DataFrame, path: str) -> np.ndarray:
    """All 16-bit ids, those that are most common in a sample of the documents first."""
    counts, encode = np.zeros(2**16, np.int64), _encoder(path)
    for (text,) in docs.select(F.left("text", F.lit(SAMPLE_CHARS))).limit(SAMPLE_DOCUMENTS).collect():
        counts += np.bincount(encode.encode_ordinary(text or ""), minlength=2**16)
    return np.argsort(-counts, kind="stable").astype(np.uint16)


def pack_ids(ids: np.ndarray, places: np.ndarray) -> bytes:
    """Compress 16-bit ids, given each id's place among the common ids.

    Common ids have small places, so the high bytes, stored first, are mostly zero.
    """
    return pa.compress(places[ids].astype("<u2").view(np.uint8).reshape(-1, 2).T[::-1].tobytes(), "zstd", asbytes=True)


def unpack_ids(packed: bytes, length: int, ids: np.ndarray) -> bytes:
    """The little-endian 16-bit ids of a packed sequence of ``length`` tokens; ``ids`` as of :func:`common_ids`."""
    halves = np.frombuffer(pa.decompress(packed, 2 * length, "zstd", asbytes=True), np.uint8).reshape(2, length)
    return ids[halves[0].astype(np.uint16) << 8 | halves[1]].astype("<u2").tobytes()


def token_sequences(docs: DataFrame, path: str, length: int, common: np.ndarray) -> DataFrame:
    """Texts as one stream of 16-bit ids per task, cut into sequences of ``length`` tokens.

    Columns: part and place (the task and the position in it), doc_ids (documents with
    tokens in the sequence) and tokens, packed. Null and empty texts give an end token only.
    """
    places = np.argsort(common).astype(np.uint16)
    schema = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("tokens", pa.binary())])

    def cut(batches):
        part, place, stream, owners, encode = TaskContext.get().partitionId(), 0, array("H"), [], _encoder(path)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                some = batch.slice(low, SLICE)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    owners.append((len(stream), doc_id))
                    stream.extend(encode.encode_ordinary(text or ""))
                    stream.append(END)
                whole = len(stream) // length
                if whole:
                    yield rows(part, place, stream, owners, whole)
                    place += whole
                    rest = whole * length
                    owners = [(max(0, at - rest), i) for (at, i), (end, _) in
                              zip(owners, [*owners[1:], (len(stream), None)]) if end > rest]
                    stream = stream[rest:]
        if stream:
            stream.extend([END] * (length - len(stream)))
            yield rows(part, place, stream, owners, 1)

    def rows(part, place, stream, owners, n):
        data, doc_ids = np.array(stream[:n * length], np.uint16).reshape(n, length), [[] for _ in range(n)]
        for (at, i), (end, _) in zip(owners, [*owners[1:], (len(stream), None)]):
            for k in range(at // length, min(n, -(-end // length))):
                doc_ids[k].append(i)
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()),
             pa.array(doc_ids, pa.list_(pa.int64())),
             pa.array([pack_ids(ids, places) for ids in data], pa.binary())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, "part int, place bigint, doc_ids array<bigint>, tokens binary")


def ordered_sequences(docs: DataFrame, path: str, length: int, per_shard: int, key: int,
                      common: np.ndarray) -> DataFrame:
    """Sequences by slot, each shard's in one partition: shard, slot, doc_ids, packed tokens."""
    sequences = staged(token_sequences(docs, path, length, common), "sequences")
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = staged(sizes.select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "parts")
    total = first.agg(F.sum("n")).first()[0] or 0
    slots = (sequences.join(small(first), "part")
             .select(slot_of(F.col("first") + F.col("place"), total, key).alias("slot"), "doc_ids", "tokens")
             .withColumn("shard", F.floor(F.col("slot") / per_shard)))
    return (slots.repartitionByRange("shard").sortWithinPartitions("slot")
            .select("shard", "slot", "doc_ids", "tokens"))


def _shards(batches, length, common):
    """Join ordered sequences to shards: shard, first slot, documents per sequence, unpacked sequences."""
    shard, slot, owners, data = None, 0, [], []
    for batch in batches:
        for s, t, i, d in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "doc_ids", "tokens"))):
            if s != shard:
                if data:
                    yield shard, slot, owners, data
                shard, slot, owners, data = s, t, [], []
            owners.append(i)
            data.append(unpack_ids(d, length, common))
    if data:
        yield shard, slot, owners, data


def training_shards(docs: DataFrame, path: str, length: int = SEQUENCE_TOKENS,
                    per_shard: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """Shards in training order: shard, first_slot, n_sequences, stride, doc_ids, data.

    Sequence s lies in shard s // per_shard from byte (s - first_slot) * stride on, as
    16-bit little-endian ids; ``doc_ids`` lists the documents of each sequence in turn.
    An empty table gives no shard.
    """
    common = common_ids(docs, path)

    def pack(batches):
        for shard, slot, owners, data in _shards(batches, length, common):
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([slot]), pa.array([len(data)]), pa.array([2 * length]),
                 pa.array([owners], pa.list_(pa.list_(pa.int64()))), pa.array([b"".join(data)], pa.binary())],
                names=["shard", "first_slot", "n_sequences", "stride", "doc_ids", "data"])

    return ordered_sequences(docs, path, length, per_shard, key, common).mapInArrow(
        pack, "shard bigint, first_slot bigint, n_sequences bigint, stride bigint, "
              "doc_ids array<array<bigint>>, data binary")


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder named as Spark names it, with or without a scheme."""
    scheme, found, rest = folder.partition("://")
    if not found and not folder.startswith("file:"):
        return FileSystem.from_uri(os.path.abspath(folder))
    return FileSystem.from_uri(f"s3://{rest}" if scheme in ("s3a", "s3n") else folder)


def write_shard_files(docs: DataFrame, path: str, folder: str, length: int = SEQUENCE_TOKENS,
                      per_shard: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """Write the shards as plain binary files into ``folder``: file, first_slot, n_sequences, stride, doc_ids.

    ``folder`` is shared by all executors. A trainer reads the files by name from first to
    last, or seeks to (slot - first_slot) * stride. A file gets its name once it is complete,
    so a task that is run again leaves no half-written shard. An empty table gives no file.
    """
    common = common_ids(docs, path)

    def write(batches):
        files, root = open_folder(folder)
        files.create_dir(root)
        for shard, slot, owners, data in _shards(batches, length, common):
            name = f"shard-{shard:09d}.bin"
            unfinished = f"{root}/{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                for sequence in data:
                    out.write(sequence)
            files.move(unfinished, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "first_slot": [slot], "n_sequences": [len(data)],
                                              "stride": [2 * length], "doc_ids": [owners]})

    return staged(ordered_sequences(docs, path, length, per_shard, key, common).mapInArrow(
        write, "file string, first_slot bigint, n_sequences bigint, stride bigint, doc_ids array<array<bigint>>"),
                  "shard-files")


def read_from(shards: DataFrame, slot: int, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Resume reading at ``slot``: its shard's and all later shards' bytes from there on, in order."""
    skipped = F.greatest(F.lit(slot) - F.col("first_slot"), F.lit(0))
    start = (skipped * F.col("stride") + 1).cast("int")
    rest = F.expr("octet_length(data)")
    return (shards.where(F.col("shard") >= slot // per_shard)
            .select("shard", (F.col("first_slot") + skipped).alias("slot"),
                    F.substring("data", start, rest).alias("data")).orderBy("shard"))


def run_training_shards(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as shard files of 4,096 sequences of 1,024 tokens in training order.

    The files go to a new folder under ``spark.checkpoint.dir``; the result lists them with
    their full paths.
    """
    shards = f"{shared_folder(spark)}/training-shards-{uuid.uuid4().hex}"
    files = write_shard_files(scan_table(spark, folder, "documents"),
                              f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.tiktoken", shards)
    return files.withColumn("file", F.concat(F.lit(f"{shards}/"), "file"))
