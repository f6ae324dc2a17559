"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature has a lookup table of scores by bin, learned by shallow trees that are boosted
on one feature after the other, in turn. Pairs of features that explain what is left get
tables of their own. A document's score is the sum of its bins' entries, so each decision
can be read off the tables.

All labelled documents are learned from. They are dealt into blocks that one task can fit; the
blocks share their bins, and the model is the average of the blocks' tables.
"""

from __future__ import annotations

import pickle
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.llm.common import map_documents, staged
from tillroll.sources.tables import scan_table

FEATURES = ("log_words", "word_length", "symbols", "capitals", "digits", "shouts", "separators", "stops",
            "repeated_lines", "repeated_triples", "distinct_words", "line_words", "sentence_words", "commas",
            "odd_characters")
#: Labelled rows that one task fits, on average.
BLOCK_ROWS = 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, RATE = 150, 0.1
#: Documents that score less are rejected.
LEAST_SCORE = 0.3


def features_of(text: str) -> list[float]:
    """Shares and lengths that describe how a text is written, in the order of :data:`FEATURES`."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, size = max(len(words), 1), max(len(text), 1)
    triples = list(zip(words, words[1:], words[2:]))
    ends = sum(map(text.count, ".!?"))
    plain = text if text.isascii() else "".join(c for c in text if c.isalpha())
    return [np.log1p(len(words)), sum(map(len, words)) / n, sum(map(text.count, "#*$%&<>{}[]\\^~_=@")) / n,
            sum(map(str.isupper, words)) / n, sum(map(text.count, "0123456789")) / size, text.count("!") / n,
            (text.count("|") + text.count("»") + text.count("•")) / n, ends / n,
            1 - len(set(lines)) / max(len(lines), 1), 1 - len(set(triples)) / max(len(triples), 1),
            len(set(words)) / n, n / max(len(lines), 1), n / max(ends, 1), text.count(",") / n,
            1 - len(plain) / size if plain is not text else 0.0]


def held_out(doc_id: int) -> bool:
    """Whether a row is kept from fitting, by the checksum of its id."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features; log-odds that add up."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], side="right")]
        for a, b, edges_a, edges_b, table in self.pairs:
            total += table[np.searchsorted(edges_a, x[:, a], side="right"),
                           np.searchsorted(edges_b, x[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def cuts_of(x: np.ndarray, bins: int) -> np.ndarray:
    """Where to cut each feature (a row each) into bins; equal cuts are kept, so that cuts can be averaged."""
    cuts = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    # Cuts by rows and by distinct values: many features are 0 in nearly all texts.
    return np.array([np.concatenate([np.quantile(v, cuts), np.quantile(np.unique(v), cuts)]) for v in x.T])


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step values per bin of a tree with up to four leaves, from each bin's gradient and weight sums."""
    def split(low, high):
        g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
        gain = (g * _leaf(g, w) + (g[-1] - g) * _leaf(g[-1] - g, w[-1] - w))[:-1]
        return low + 1 + int(np.argmax(gain)) if len(gain) else high

    middle = split(0, len(gradient))
    cuts = sorted({0, split(0, middle), middle, *([split(middle, len(gradient))] if middle < len(gradient) else []),
                   len(gradient)})
    step = np.empty(len(gradient))
    for low, high in zip(cuts, cuts[1:]):
        step[low:high] = _leaf(gradient[low:high].sum(), weight[low:high].sum())
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's grid into four leaves: its gain and the step values."""
    best = (-1.0, np.zeros_like(gradient))
    for i in range(1, gradient.shape[0]):
        for j in range(1, gradient.shape[1]):
            step, gain = np.empty_like(gradient), 0.0
            for rows in (slice(0, i), slice(i, None)):
                for columns in (slice(0, j), slice(j, None)):
                    g, w = gradient[rows, columns].sum(), weight[rows, columns].sum()
                    step[rows, columns] = _leaf(g, w)
                    gain += g * _leaf(g, w)
            if gain > best[0]:
                best = (gain, step)
    return best


def fit(x: np.ndarray, y: np.ndarray, cuts: np.ndarray, pair_cuts: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and labels 0 or 1; without both labels, every score is their share."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    total = np.full(len(y), model.base)

    def sums(cells, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    model.edges = [np.unique(c) for c in cuts]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    cells = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.edges)]
    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            step = RATE * _shallow_tree(*sums(cells[k], len(table)))
            table += step
            total += step[cells[k]]

    edges = [np.unique(c) for c in pair_cuts]
    coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)]

    def grid(a, b):
        shape = (len(edges[a]) + 1, len(edges[b]) + 1)
        return [s.reshape(shape) for s in sums(coarse[a] * shape[1] + coarse[b], shape[0] * shape[1])]

    gains = sorted(((_quadrants(*grid(a, b))[0], a, b) for a in range(x.shape[1]) for b in range(a)), reverse=True)
    model.pairs = [(a, b, edges[a], edges[b], np.zeros((len(edges[a]) + 1, len(edges[b]) + 1)))
                   for _, a, b in gains[:PAIRS]]
    for _ in range(ROUNDS // 5):
        for a, b, _, _, table in model.pairs:
            step = RATE * _quadrants(*grid(a, b))[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def average(models: list[AdditiveModel]) -> AdditiveModel:
    """The model whose log-odds are the mean of those of ``models``, which share their bins."""
    out, n, pairs = AdditiveModel(sum(m.base for m in models) / max(len(models), 1)), len(models), {}
    for model in models:
        if model.tables and not out.tables:
            out.edges, out.tables = model.edges, [np.zeros(len(t)) for t in model.tables]
        for total, table in zip(out.tables, model.tables):
            total += table / n
        for a, b, edges_a, edges_b, table in model.pairs:
            pairs.setdefault((a, b), (a, b, edges_a, edges_b, np.zeros_like(table)))[-1][:] += table / n
    out.pairs = list(pairs.values())
    return out


def learn(known: DataFrame, block_rows: int = BLOCK_ROWS) -> AdditiveModel:
    """The model of all rows of ``known`` (doc_id, features, quality), a stored table."""
    order = ["place", "doc_id", "quality"]
    blocks = max(1, -(-known.count() // block_rows))
    dealt = (known.withColumn("place", F.xxhash64("doc_id")).withColumn("block", F.pmod("place", F.lit(blocks)))
             .groupBy("block"))

    def arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_values(order)
        return np.stack(rows["features"].to_list()), rows["quality"].to_numpy(dtype=float)

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x, _ = arrays(rows)
        return pd.DataFrame({"block": key, "found": [pickle.dumps([cuts_of(x, BINS), cuts_of(x, PAIR_BINS)])]})

    def found(function) -> list:
        rows = dealt.applyInPandas(function, "block bigint, found binary").collect()
        return [pickle.loads(r["found"]) for r in sorted(rows, key=lambda r: r["block"])]

    # A block gives a few thousand numbers, whatever its texts.
    cuts = [sum(c) / len(c) for c in zip(*found(cut))]

    def fit_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": key, "found": [pickle.dumps(fit(*arrays(rows), *cuts))]})

    return average(found(fit_block)) if cuts else AdditiveModel()


def score_quality(docs: DataFrame, labels: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on).

    Only the text makes the features. Labelled rows whose id's checksum is a multiple of 5
    are held out from fitting; null labels and labels of unknown documents are left out. Null
    texts count as empty and get a score like any other.
    """
    described = staged(map_documents(
        docs, [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("features", pa.list_(pa.float64()))],
        lambda doc_id, text: [(doc_id, held_out(doc_id), features_of(text or ""))]), "features")
    known = staged(labels.select("doc_id", "quality").where("quality is not null").distinct()
                   .join(described.where(~F.col("held_out")), "doc_id").select("doc_id", "features", "quality"), "known")
    model = docs.sparkSession.sparkContext.broadcast(learn(known, block_rows))

    @pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(np.stack(features.to_list())))

    return (described.select("doc_id", "held_out", score("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_quality(scan_table(spark, folder, "documents"), scan_table(spark, folder, "labels"))
