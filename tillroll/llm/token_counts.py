"""Token counts per document, with a shortcut for words that are one token.

A byte-level tokenizer splits a text into words and merges the bytes of each word.
Most words of a text are a single entry of the vocabulary. Which entries encode
alone as exactly one token is proved once, entry by entry, before the job starts;
in the texts those words are counted by a lookup, and only the rest is merged.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import map_documents, tokenizer_folder
from tillroll.sources.tables import scan_table

#: The split of the byte-level vocabulary: endings, words, numbers, symbols, white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words outside the vocabulary whose counts a worker remembers.
REMEMBERED = 400_000

_counters: dict[str, "TokenCounter"] = {}


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary entries that, encoded alone, give one token: their own."""
    from tokenizers import Tokenizer, decoders

    tokenizer, spell = Tokenizer.from_file(path), decoders.ByteLevel()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    entries = [(spell.decode([entry]), i) for entry, i in tokenizer.get_vocab().items()
               if entry not in special]
    found = tokenizer.encode_batch([text for text, _ in entries], add_special_tokens=False)
    return frozenset(text for (text, i), e in zip(entries, found)
                     if e.ids == [i] and WORDS.findall(text) == [text])


def unsettled_characters(path: str) -> str:
    """Characters up to U+FFFF that :data:`WORDS` and the tokenizer class differently.

    The two follow different versions of Unicode. Texts with such characters, or
    with any beyond U+FFFF, are left to the tokenizer whole.
    """
    from tokenizers import Tokenizer

    split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str

    def differ(characters: list[str]) -> list[str]:
        text = "".join(f"a{c}1 {c}," for c in characters)
        if [text[s:e] for _, (s, e) in split(text)] == WORDS.findall(text):
            return []
        half = len(characters) // 2
        return characters if not half else differ(characters[:half]) + differ(characters[half:])

    every = [chr(c) for c in range(0x80, 0x10000) if not 0xD800 <= c <= 0xDFFF]
    return "".join(c for lo in range(0, len(every), 1024) for c in differ(every[lo:lo + 1024]))


class TokenCounter(dict):
    """Token count by word; holds the whole tokens from the start and learns the others."""

    def __init__(self, path: str, whole: frozenset[str], unsettled: str):
        from tokenizers import Tokenizer

        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in json.load(open(path))["added_tokens"]]
        self.odd = re.compile(f"[{re.escape(unsettled)}\U00010000-\U0010ffff]").search
        self.split = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False))
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string inside it counts as one token."""
        if not text.isascii() and self.odd(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if not any(s in text for s in self.special):
            return sum(map(self.__getitem__, WORDS.findall(text)))
        parts = self.split.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(p))) for p in parts)


def count_tokens(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit``, per document.

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted
    each for itself.
    """
    proved = docs.sparkSession.sparkContext.broadcast((whole_tokens(path), unsettled_characters(path)))

    def row(doc_id, text):
        if path not in _counters:
            _counters[path] = TokenCounter(path, *proved.value)
        n = _counters[path].count(text or "")
        yield doc_id, len((text or "").encode()), n, n > limit

    return map_documents(docs, [("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                                ("n_tokens", pa.int64()), ("over_limit", pa.bool_())], row)


def run_count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents by the byte-level vocabulary of 50,257 entries."""
    return count_tokens(scan_table(spark, folder, "documents"),
                        f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.json")
