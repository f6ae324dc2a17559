"""Secrets in texts, found through a trigram inverted index.

From the syntax tree of each rule's pattern a Boolean trigram query is derived: the
trigrams that any match must hold. The index stores, for every trigram that a rule asks
for, the documents that hold it. Each rule's postings are intersected, and only the
documents that are left are verified with the full pattern. Rules without mandatory
trigrams verify every document.
"""

from __future__ import annotations

import functools
import operator
import re._constants as ops
import re._parser as patterns
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.common import small, staged
from tillroll.sources.tables import scan_table


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if the given group of it has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Patterns are read by Java's and Python's regular expressions alike. The first three are
#: the basic kinds: assignments, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repo_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = 3
#: Alternatives of one stretch of literal text that are followed at most.
MOST_ALTERNATIVES = 24
#: Matches whose offsets are added up at a time; keeps long match lists from copying themselves.
BLOCK = 256
#: Trigrams whose postings one 64-bit number can hold.
WORD = 63


def _texts(node) -> set[str] | None:
    """All texts that a part of a pattern matches, or None if they are many or unbounded."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.SUBPATTERN:
        return _joined(value[3])
    if op is ops.BRANCH:
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(c).lower() for _, c in value}
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        inner = _joined(value[2])
        return None if inner is None else inner | {""}
    return None


def _joined(sequence) -> set[str] | None:
    texts = {""}
    for node in sequence:
        more = _texts(node)
        if more is None or len(texts) * len(more) > MOST_ALTERNATIVES:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Trigrams that any match of ``pattern`` holds: all of the clauses, each with one of its sets.

    Every stretch of literal text whose alternatives all have three characters or more
    gives a clause. Trigrams are in lower case. No clause: any text can match.
    """
    clauses, run = [], {""}
    for node in [*patterns.parse(pattern), None]:
        more = node and _texts(node)
        if more and len(run) * len(more) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) >= 3:
            sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in run}
            clauses.append({s for s in sets if not any(other < s for other in sets)})
        run = more if more else {""}
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Stored postings (trigram, doc_id) of the given lower-case trigrams in ``docs`` (doc_id, text).

    Rows lie by trigram within each file, so a lookup skips the parts of other trigrams.
    """
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), t) for t in trigrams]))
    return staged(folded.select(F.explode(held).alias("trigram"), "doc_id").sortWithinPartitions("trigram"), "postings")


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that may match: doc_id and, for the rule at place k, a Boolean column ``maybe<k>``.

    A document's postings are gathered as bits, one for each trigram, so that a set of
    trigrams is intersected by one comparison. Rules without a trigram query have no column.
    """
    queries = {k: query for k, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for ts in clause for t in ts})
    words = [trigrams[i:i + WORD] for i in range(0, len(trigrams), WORD)]
    held = postings.where(F.col("trigram").isin(trigrams)).groupBy("doc_id").agg(*[
        F.coalesce(F.bit_or(F.create_map(*[F.lit(x) for i, t in enumerate(word) for x in (t, 1 << i)])[F.col("trigram")]
                            .cast("bigint")), F.lit(0)).alias(f"held{w}") for w, word in enumerate(words)])

    def holds(wanted):
        masks = [sum(1 << i for i, t in enumerate(word) if t in wanted) for word in words]
        return functools.reduce(operator.and_, [F.col(f"held{w}").bitwiseAND(F.lit(mask)) == mask
                                                for w, mask in enumerate(masks) if mask])

    def matches(query):
        return functools.reduce(operator.and_, [
            functools.reduce(operator.or_, [holds(ts) for ts in sorted(clause, key=sorted)]) for clause in query])

    found = held.select("doc_id", *[matches(query).alias(f"maybe{k}") for k, query in queries.items()])
    return found.where(functools.reduce(operator.or_, [F.col(f"maybe{k}") for k in queries]))


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule as an array of (start, kind, end), in code points.

    The pieces between the matches and the matches themselves make up the text, so
    their lengths add up to the offsets.
    """
    pattern = F.lit(rule.pattern)
    parts = F.zip_with(
        F.zip_with(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                   lambda gap, match: F.struct(F.char_length(gap).cast("bigint").alias("gap"),
                                               F.char_length(match).cast("bigint").alias("len"))),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda p, value: F.struct(p["gap"].alias("gap"), p["len"].alias("len"),
                                  (F.char_length(value) >= rule.least).alias("holds")))
    parts = F.filter(parts, lambda p: p["len"].isNotNull())
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")

    def spans_of(block):
        before = F.aggregate(F.slice(parts, 1, block * BLOCK), F.lit(0).cast("bigint"),
                             lambda s, p: s + p["gap"] + p["len"])
        return F.aggregate(
            F.slice(parts, block * BLOCK + 1, F.lit(BLOCK)),
            F.struct(before.alias("at"), none.alias("found")),
            lambda s, p: F.struct(
                (s["at"] + p["gap"] + p["len"]).alias("at"),
                F.when(p["holds"], F.concat(s["found"], F.array(F.struct(
                    (s["at"] + p["gap"]).alias("start"), F.lit(order).alias("kind"),
                    (s["at"] + p["gap"] + p["len"]).alias("end"))))).otherwise(s["found"]).alias("found")),
            lambda s: s["found"])

    blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
    return F.when(text.rlike(rule.pattern), F.flatten(F.transform(blocks, spans_of))).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets per document: counts and a digest of the basic kinds, and all spans.

    Spans read ``kind:start:end`` by start, then in the order of the rules, joined by
    commas. A null or empty text has none. ``rules`` begins with the three basic kinds.
    """
    trigrams = sorted({t for r in rules for clause in trigram_query(r.pattern) for ts in clause for t in ts})
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    likely = small(staged(candidates(trigram_index(text, trigrams), rules), "candidates"))
    # Rows without an id can't be looked up and are verified by every rule.
    looked_up = text.join(likely, "doc_id", "left")
    found = looked_up.select("doc_id", *[
        F.when(F.coalesce(f"maybe{k}", F.col("doc_id").isNull()) if trigram_query(r.pattern) else F.lit(True),
               match_spans(F.col("text"), r, k)).otherwise(none).alias(f"r{k}")
        for k, r in enumerate(rules)])
    spans = found.select("doc_id", *[F.size(f"r{k}").cast("bigint").alias(f"n_{r.kind}")
                                     for k, r in enumerate(rules[:BASE_KINDS])],
                         F.array_sort(F.concat(*[f"r{k}" for k in range(len(rules))])).alias("spans"))
    kinds = F.array(*[F.lit(r.kind) for r in rules])

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = joined(F.filter("spans", lambda s: s["kind"] < BASE_KINDS))
    return spans.select("doc_id", *[f"n_{r.kind}" for r in rules[:BASE_KINDS]],
                        F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(scan_table(spark, folder, "documents"))
