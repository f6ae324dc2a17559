"""How far the vocabulary of each source departs from that of the other sources of its language.

A group is the text of one source in one language. Each group's term counts are a column over
the vocabulary of its language. The vocabulary is reordered so that equal counts lie together,
each column becomes runs, and two groups are compared run by run: where neither column changes,
one term's divergence times the run's length stands for all terms of the run. All arithmetic is
in whole numbers, so results do not depend on how the work is split.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.llm.common import SLICE, staged
from tillroll.sources.tables import scan_table

#: A term belongs to a language's vocabulary from this number of documents on.
LEAST_DOCUMENTS = 3
#: Terms listed per group; probabilities are in units of one part in SCALE.
TOP_TERMS, SCALE = 200, 1_000_000_000
#: Counted terms that a task holds before it hands them on, and cells of a block of columns.
HELD_TERMS, BLOCK_CELLS = 400_000, 4_000_000
#: Lower-cases A-Z and turns every other ASCII character into a blank.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts per lang, source and term: n occurrences in d documents.

    Terms are runs of ASCII letters and of all characters beyond ASCII, with A-Z in lower case.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("d", pa.int64())])

    def flush(counts, spread):
        for (lang, source), found in counts.items():
            terms, times = list(found), list(found.values())
            inside = spread[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()),
                 pa.array([inside[t] for t in terms], pa.int64())], schema=schema)

    def run(batches):
        counts, spread, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                lang, source, text = batch.slice(low, SLICE).columns
                for i, j, t in zip(lang.to_pylist(), source.to_pylist(), text.cast(pa.binary()).to_pylist()):
                    terms = t.translate(_TERM_BYTES).split()
                    total = counts[i, j]
                    held -= len(total)
                    total.update(terms)
                    held += len(total)
                    spread[i, j].update(set(terms))
                if held > HELD_TERMS:
                    yield from flush(counts, spread)
                    counts, spread, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from flush(counts, spread)

    return docs.mapInArrow(run, "lang string, source string, term string, n bigint, d bigint")


def share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * count / total) without overflow, for counts from 0 to ``total``."""
    scaled = count.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def compare_columns(columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Summed divergence of every column from every other one, as a matrix.

    ``columns`` has a row per stretch of the reordered vocabulary and a column per group;
    row r stands for ``lengths[r]`` terms. Only rows in which one of two columns begins a new run
    are computed; each counts for the terms up to the next such row.
    """
    width = columns.shape[1]
    begins = np.ones(columns.shape, bool)
    begins[1:] = columns[1:] != columns[:-1]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    sums = np.zeros((width, width), np.int64)
    for a in range(width):
        for b in range(a + 1, width):
            at = np.flatnonzero(begins[:, a] | begins[:, b])
            terms = np.diff(ends[np.append(at, len(lengths))])
            p, q = columns[at, a], columns[at, b]
            squared = (p - q) ** 2
            sums[a, b] = (squared // q * terms).sum()
            sums[b, a] = (squared // p * terms).sum()
    return sums


def _compare_blocks(batches):
    """Partial sums per lang and pair of column places, from rows ordered by lang and columns."""
    held, cells, current = [], 0, None

    def compared():
        lengths = np.array([n for _, n in held], np.int64)
        sums = compare_columns(np.stack([c for c, _ in held]), lengths)
        a, b = np.nonzero(sums)
        return pa.RecordBatch.from_pydict({"lang": pa.array([current] * len(a), pa.string()), "a": pa.array(a, pa.int32()),
                                           "b": pa.array(b, pa.int32()), "value": pa.array(sums[a, b], pa.int64())})

    for batch in batches:
        columns, n_terms = batch.column("columns"), batch.column("n_terms").to_pylist()
        values, offsets = columns.flatten().to_numpy(), columns.offsets.to_numpy() - columns.offsets[0].as_py()
        for k, lang in enumerate(batch.column("lang").to_pylist()):
            if held and (lang != current or cells > BLOCK_CELLS):
                yield compared()
                held, cells = [], 0
            current = lang
            held.append((values[offsets[k]:offsets[k + 1]], n_terms[k]))
            cells += len(held[-1][0])
    if held:
        yield compared()


def audit_sources(docs: DataFrame) -> DataFrame:
    """Divergence per group: lang, source, part, item, value, rank.

    Part ``pair`` holds every other source of the language with the summed divergence, part
    ``term`` the terms that the group uses more often than its language does, up to rank 200.
    Ranks go by value, the highest first, then by item. Null texts, languages and sources are
    read as ''. A group without terms is compared like any other; a language without a
    vocabulary gives 0 for each pair. Other columns are ignored; an empty table gives no row.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = (count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("d").alias("d")))
    # One row per kept term with its counts; sources that do not use it are absent.
    kept = staged(counts.groupBy("lang", "term")
                  .agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses"), F.sum("d").alias("d"))
                  .where(F.col("d") >= LEAST_DOCUMENTS).select("lang", "term", "uses"), "kept-terms")

    used = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("n"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = staged(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                    .join(vocabulary, "lang", "left")
                    .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"),
                            (F.coalesce("n", F.lit(0)) + F.coalesce("n_terms", F.lit(0))).alias("total")), "groups")

    # Every pair of a language's groups is part of the result, so its groups fit in one row.
    places = groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("places"),
        (F.sum("n") + F.max(F.col("total") - F.col("n"))).alias("lang_total"))
    stretches = (kept.groupBy("lang", "uses").agg(F.count("*").alias("n_terms")).join(places, "lang")
                 .withColumn("counts", F.map_from_entries("uses"))
                 .select("lang", F.transform("places", lambda g: share(
                     F.coalesce(F.element_at("counts", g["source"]), F.lit(0)) + 1, g["total"])).alias("columns"),
                         "n_terms"))
    sums = (stretches.repartitionByRange("lang", "columns").sortWithinPartitions("lang", "columns")
            .mapInArrow(_compare_blocks, "lang string, a int, b int, value bigint")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    placed = places.select("lang", F.posexplode("places").alias("place", "group")).select("lang", "place", "group.source")
    pairs = (placed.select("lang", "source", F.col("place").alias("a"))
             .join(placed.select("lang", F.col("source").alias("item"), F.col("place").alias("b")), "lang")
             .where("a != b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    in_lang = F.aggregate("uses", F.lit(0).cast("bigint"), lambda total, use: total + use["n"])
    terms = (kept.select("lang", "term", in_lang.alias("lang_n"), F.explode("uses").alias("use"))
             .select("lang", "use.source", F.col("term").alias("item"), "lang_n", F.col("use.n").alias("n"))
             .join(groups.select("lang", "source", "total"), ["lang", "source"])
             .join(places.select("lang", "lang_total"), "lang")
             .withColumn("p", share(F.col("n") + 1, F.col("total")))
             .withColumn("q", share(F.col("lang_n") + 1, F.col("lang_total"))).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), "item",
                     divergence(F.col("p"), F.col("q")).alias("value")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)


def run_audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of each language, and their distinctive terms, over all documents."""
    return audit_sources(scan_table(spark, folder, "documents"))
