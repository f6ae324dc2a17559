"""Source divergence against a brute-force version over all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tillroll.llm import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, value int, rank string, term string, n int"


def shares(counts, terms):
    total = sum(counts[t] for t in terms) + len(terms)
    return {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in terms}


def brute_force(docs):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    rows = set()
    for lang, found in spread.items():
        terms = [t for t, n in found.items() if n >= source_divergence.LEAST_DOCUMENTS]
        groups = {s: c for (i, s), c in counts.items() if i == lang}
        p = {s: shares(c, terms) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()), terms)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in groups if o != s]
            top = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in terms if groups[s][t] and p[s][t] > q[t]]
            rows |= {(lang, s, "pair", o, -v, k) for k, (v, o) in enumerate(sorted(pairs), 1)}
            rows |= {(lang, s, "term", t.decode(), -v, k)
                     for k, (v, t) in enumerate(sorted(top)[:source_divergence.TOP_TERMS], 1)}
    return rows


def audited(spark, docs):
    df = spark.createDataFrame([(k, *d, 1, "x", "y", 2) for k, d in enumerate(docs)], SCHEMA)
    rows = [tuple(r) for r in source_divergence.audit_sources(df.repartition(5)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_against_brute_force(spark):
    pick = random.Random(8)
    words = [a + b for a in ("al", "Be", "ça", "DÉ", "x", "größe", "ﬀ", "🙂") for b in ("", "ta", "NE", "ra", "ñ", "lo")]
    words += [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    docs = [(" ".join(pick.choices(words[pick.randint(0, 60):], k=pick.randint(0, 90))) + pick.choice([".", "7x", "\x00y"]),
             pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "c", "ü", None])) for _ in range(150)]
    docs += [(None, "en", "silent"), ("", "fr", "a"), (" \n", "fr", "b"), ("rare words", "fr", "c"), ("one", "it", "only")]
    docs += [("same Same sAme", "en", "a")] * 3 + [("word " * 30_000, "de", "c")]
    assert audited(spark, docs) == brute_force(docs)


def test_partial_counts_and_blocks_add_up(spark, monkeypatch):
    docs = [(" ".join(f"t{'abcdefghij'[k % 10]}{'klmnopqrst'[j % 10]}" for j in range(k % 13)), "en", f"s{k % 4}") for k in range(90)]
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 3)
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 5)
    assert audited(spark, docs) == brute_force(docs)


def test_runs_stand_for_all_their_terms():
    columns = np.random.default_rng(0).integers(1, 4, (60, 3))
    columns = columns[np.lexsort(columns.T[::-1])] * 1000
    lengths = np.arange(1, 61)
    sums = source_divergence.compare_columns(columns, lengths)
    for a in range(3):
        for b in range(3):
            p, q = columns[:, a].repeat(lengths), columns[:, b].repeat(lengths)
            assert sums[a, b] == ((p - q) ** 2 // q).sum()


def test_empty_table(spark):
    assert audited(spark, []) == set()
