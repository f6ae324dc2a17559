"""Vector codes against a version in plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tillroll.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string, whole int, code int"


def brute_force(rows):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 8
    cut = [[v[size * k:size * k + size] for k in range(8)] for _, v, _ in kept]
    books = [[parts[k] for parts in cut[:16]] for k in range(8)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for k in range(8):
            members = {}
            for parts in cut:
                members.setdefault(nearest(parts[k], books[k])[1], []).append(parts[k])
            for e, found in members.items():
                books[k][e] = [sum(c) // len(found) for c in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for (i, _, label), parts in zip(kept, cut):
        found = [nearest(part, book) for part, book in zip(parts, books)]
        coded.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label))
    total = {}
    for _, _, error, label in coded:
        total[label] = total.get(label, 0) + error
    return sorted((i, code, error, total[label], digest) for i, code, error, label in coded)


def compressed(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in vector_codes.compress_vectors(df.repartition(5)).collect())


def vectors(seed, n, length=16, scale=1.0):
    pick = random.Random(seed)
    return [(i, [float(np.float32(pick.gauss(0, scale))) for _ in range(length)], pick.choice([1, 2, None])) for i in range(n)]


def test_against_plain_integers(spark):
    odd = [(-5, None, 1), (-4, [], 1), (-3, [None] + [0.5] * 15, 1), (-2, [math.nan] * 16, 2), (-1, [math.inf] + [0.0] * 15, None)]
    same = vectors(3, 1)[0][1]
    rows = vectors(3, 300) + odd + [(1000 + k, same, None) for k in range(40)]
    assert compressed(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("n, scale", [(1, 1.0), (5, 1.0), (60, 15_000.0)])
def test_few_and_large_vectors(spark, n, scale):
    rows = vectors(5, n, 24, scale)
    assert compressed(spark, rows) == brute_force(rows)


def test_products_are_exact():
    pick = np.random.default_rng(1)
    for top in (3, 2**20, 2**28):
        for inner in (1, 8, 33):
            a, b = pick.integers(-top, top, (2, 50, inner)), pick.integers(-top, top, (2, inner, 7))
            assert (vector_codes.exact_products(a, b) == a @ b).all()


def test_vectors_that_have_no_code(spark):
    assert compressed(spark, []) == []
    assert compressed(spark, [(1, None, 1)]) == []
    assert [r[0] for r in compressed(spark, [(1, [0.5] * 8, 1), (2, [0.5] * 16, 1), (3, [0.1] * 8, 1)])] == [1, 3]
    with pytest.raises(ValueError, match="8 equal parts"):
        compressed(spark, [(1, [0.5] * 9, 1)])
    with pytest.raises(ValueError, match="smaller than 65536"):
        compressed(spark, [(1, [1e9] * 8, 1)])
