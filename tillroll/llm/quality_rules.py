"""Quality rules that clean a document line by line before they judge it as a whole.

Lines without sentence punctuation, navigation bars, symbol noise and stock phrases go.
The text that is left must hold enough of the document's words and pass the rules for whole
documents itself: enough words, and few of them in repeated passages.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import map_documents
from tillroll.sources.tables import scan_table

#: A document is rejected if it keeps less than this share of its words.
LEAST_KEPT = 0.5
#: Lines with more symbols per word than this are noise.
MOST_SYMBOLS = 0.3
#: Lines in which more than this share of the words end in an exclamation mark are noise.
MOST_SHOUTS = 0.5
#: Short lines of which this share of the words are menu separators are navigation.
MOST_SEPARATORS = 0.2
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
SEPARATORS = frozenset((b"|", b">", b"/", b"-", "·".encode(), "»".encode(), "•".encode()))
#: Phrases of web page furniture, in lower case.
BOILERPLATE = re.compile(
    "all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|we use cookies"
    "|enable javascript|click here|sign up for|subscribe to|log ?in to|lorem ipsum|share this")
_SENTENCE_END = re.compile("[.!?:;…。！？]")


def line_fails(line: str, words: list[bytes]) -> bool:
    """Whether one line with at least one word breaks a punctuation, navigation or boilerplate rule."""
    n = len(words)
    if sum(map(line.count, SYMBOLS)) > MOST_SYMBOLS * n:
        return True
    if sum(w.endswith(b"!") for w in words) > max(1, MOST_SHOUTS * n):
        return True
    if n <= 30 and sum(w in SEPARATORS for w in words) > MOST_SEPARATORS * n:
        return True
    if n > 12 and not _SENTENCE_END.search(line):
        return True
    return n <= 40 and BOILERPLATE.search(line.lower()) is not None


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows that occur at least twice in the text, the first occurrence included."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    seen, total, covered = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def document_fails(n_words: int, n_repeat_words: int) -> bool:
    """Whether a text as a whole is too short or repeats itself too much."""
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


def measure(text: str) -> tuple:
    """Word and repeat counts, the basic verdict and the verdict on the cleaned text for one text."""
    lines = [(line, line.encode().split()) for line in text.split("\n")]
    words = [w for _, found in lines for w in found]
    n = len(words)
    full = [line for line, found in lines if found]
    repeats = repeated_words(words)
    failed, kept = document_fails(n, repeats), False
    if not failed:
        left = [w for line, found in lines if found and not line_fails(line, found) for w in found]
        kept = len(left) >= LEAST_KEPT * n and (
            len(left) == n or not document_fails(len(left), repeated_words(left)))
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(full) - len(set(full)), repeats, failed, kept)


def clean_text(text: str) -> str:
    """``text`` without the lines that break a rule; blank lines stay."""
    return "\n".join(line for line in text.split("\n")
                     if not (found := line.encode().split()) or not line_fails(line, found))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdicts per document; a null or empty text has no words and is rejected."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return map_documents(docs, [("doc_id", pa.int64()), *((n, pa.int64()) for n in names),
                                ("base_failed", pa.bool_()), ("kept", pa.bool_())],
                         lambda doc_id, text: [(doc_id, *measure(text or ""))])


def clean_documents(docs: DataFrame) -> DataFrame:
    """Cleaned texts of the documents that the rules keep: doc_id, text."""
    def row(doc_id, text):
        if measure(text or "")[-1]:
            yield doc_id, clean_text(text)

    return map_documents(docs, [("doc_id", pa.int64()), ("text", pa.string())], row)


def run_apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return apply_quality_rules(scan_table(spark, folder, "documents"))
