"""Vectors compressed to short codes, in exact whole-number arithmetic.

Each vector is cut into parts, and each part is replaced by the number of the nearest entry in
its codebook. Distances come from matrix products: the whole numbers are split into limbs so
small that every float64 product sum stays below 2^53 and is exact, and the limbs' products are
recombined as 64-bit integers. The codes therefore depend neither on the machine nor on how
the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.common import staged
from tillroll.sources.tables import scan_table

#: Parts per vector, entries per codebook, rounds of refinement, and whole steps per unit.
PARTS, ENTRIES, ROUNDS, STEPS = 8, 16, 6, 4096
#: Whole components lie below this, so a part's squared distances fit in 64 bits.
COMPONENT_LIMIT = 2**28
#: Vectors that a task compares at a time.
BLOCK = 4096


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` for int64 arrays, by float64 products of limbs.

    A limb has so many bits that a sum of products over the shared axis stays below 2^53.
    Limbs that are zero throughout, as those of small numbers are, cost nothing.
    """
    bits = (53 - max(left.shape[-1] - 1, 1).bit_length()) // 2

    def limbs(numbers):
        place = 0
        while np.abs(numbers).max(initial=0) >> bits:
            yield place, (numbers & ((1 << bits) - 1)).astype(np.float64)
            numbers, place = numbers >> bits, place + bits
        yield place, numbers.astype(np.float64)

    total = np.zeros(np.broadcast_shapes(left.shape[:-2], right.shape[:-2]) + (left.shape[-2], right.shape[-1]), np.int64)
    right_limbs = list(limbs(right))
    for i, a in limbs(left):
        for j, b in right_limbs:
            total += np.matmul(a, b).astype(np.int64) << (i + j)
    return total


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of ``parts`` (part, vector, component) in ``books`` (part, entry, component).

    Of equally near entries the first is taken.
    """
    distances = ((parts**2).sum(2)[:, :, None] + (books**2).sum(2)[:, None, :]
                 - 2 * exact_products(parts, books.transpose(0, 2, 1)))
    codes = distances.argmin(2)
    return codes, np.take_along_axis(distances, codes[:, :, None], 2)[:, :, 0]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors of finite numbers as whole components floor(STEPS * x): vec_id, label, whole.

    Vectors that are null, empty or hold a null or non-finite component are dropped.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("whole")))


def _blocks(batches):
    """Batches of at most BLOCK vectors with their parts as an array (part, vector, component)."""
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            some = batch.slice(low, BLOCK)
            whole = some.column("whole").flatten().to_numpy().reshape(some.num_rows, PARTS, -1)
            yield some, whole.transpose(1, 0, 2)


def refine(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; unused entries stay.

    Tasks add up their parts per entry; only those sums, one row per entry, leave them.
    """
    def sums(batches):
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, parts in _blocks(batches):
            codes, _ = nearest(parts, books)
            for part in range(PARTS):
                counts[part] += np.bincount(codes[part], minlength=books.shape[1])
                np.add.at(totals[part], codes[part], parts[part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "n": pa.array(counts[part, entry]), "total": pa.array(list(totals[part, entry]), pa.list_(pa.int64()))})

    found = (whole.select("whole").mapInArrow(sums, "part int, entry int, n bigint, total array<bigint>")
             .select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
             .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    refined = books.copy()
    for row in found.collect():
        refined[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return refined


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors: vec_id, code, error, label_error, codebooks_sha256.

    ``code`` has two hex digits per part, ``error`` is the squared distance between the vector
    and its code's entries, ``label_error`` the error of all vectors with the same label (null
    labels together), and ``codebooks_sha256`` identifies the codebooks. The codebooks start
    from the vectors with the smallest ids, fewer than 16 if there are no more.

    Null vectors and those with a null or non-finite component are dropped, as are vectors of
    another length than the first one's. A length that does not divide into 8 parts, or a
    component of 65,536 or more, is an error. Repeated rows are coded each. Other columns are
    ignored; an empty table gives no row.
    """
    whole = staged(whole_vectors(vectors), "whole-vectors")
    first = [row["whole"] for row in whole.orderBy("vec_id", "whole").limit(ENTRIES).collect()]
    length = len(first[0]) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components do not divide into {PARTS} equal parts")
    whole = whole.where(F.size("whole") == length)
    highest = whole.agg(F.max(F.greatest(F.array_max("whole"), -F.array_min("whole")))).first()[0] or 0
    if highest >= COMPONENT_LIMIT:
        raise ValueError(f"components must be smaller than {COMPONENT_LIMIT // STEPS}")

    seeds = [v for v in first if len(v) == length]
    books = np.array(seeds, np.int64).reshape(len(seeds), PARTS, length // PARTS).transpose(1, 0, 2)
    for _ in range(ROUNDS if seeds else 0):
        books = refine(whole, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches):
        for some, parts in _blocks(batches):
            codes, errors = nearest(parts, books)
            yield pa.RecordBatch.from_arrays(
                [some.column("vec_id"), some.column("label"),
                 pa.array([bytes(c).hex() for c in codes.T.astype(np.uint8)]), pa.array(errors.sum(0))],
                names=["vec_id", "label", "code", "error"])

    label = whole.schema["label"].dataType.simpleString()
    coded = staged(whole.select("vec_id", "label", "whole")
                   .mapInArrow(encode, f"vec_id bigint, label {label}, code string, error bigint"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def run_compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all stored embeddings."""
    return compress_vectors(scan_table(spark, folder, "embeddings"))
