"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import hashlib
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import map_documents
from tillroll.sources.tables import scan_table

BASE_KINDS = ("email", "ip", "card", "phone")
#: Account numbers are reported only if their score, context included, reaches this.
LEAST_SCORE = 0.5
#: Characters before and after a span that are searched for context words.
REACH = 60
#: Words near a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "server", "host", "login"),
    "card": ("card", "visa", "payment", "credit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "llame", "appel", "anruf"),
    "iban": ("iban", "account", "bank", "transfer", "cuenta", "compte", "konto"),
}
_CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}
_LONGEST = max(len(w) for words in CONTEXT.values() for w in words)
#: Score of a confirmed span without context; a context word adds CONTEXT_SCORE.
SCORE = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.7}
CONTEXT_SCORE = 0.2
#: Characters of an account number, by country.
ACCOUNT_LENGTH = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
_REST = {n: re.compile(r"(?: ?[A-Z0-9]){%s}(?![A-Za-z0-9])" % (n - 4 if n else "11,30"))
         for n in {None, *ACCOUNT_LENGTH.values()}}


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail spans, found from each @ outwards so that long words cost no more than short ones."""
    spans, low, at = [], 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        low = domain.end() if domain else at + 1
        if domain:
            spans.append((start, low))
        at = text.find("@", low)
    return spans


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def accounts(text: str) -> list[tuple[int, int]]:
    """Spans of international account numbers.

    The country gives the length, so words and amounts that follow are not taken for a part
    of the number. With a country of unknown length it reaches as far as it can.
    """
    spans, low = [], 0
    for m in _ACCOUNT.finditer(text):
        rest = _REST[ACCOUNT_LENGTH.get(m[1])].match(text, m.end())
        if rest and m.start() >= low and mod97(text[m.start():rest.end()].replace(" ", "")):
            low = rest.end()
            spans.append((m.start(), low))
    return spans


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(found: str) -> bool:
    return 16 <= len(d := _digits(found)) <= 19 and luhn(d)


def _is_phone(found: str) -> bool:
    return 8 <= len(_digits(found)) <= 15


def _score(text: str, kind: str, start: int, end: int) -> float:
    """Score of a span; only whole words count as context, so "hotel" is no "tel"."""
    words = _CONTEXT[kind]
    after = words.search(text, end, end + REACH + _LONGEST + 1)
    near = after and after.start() < end + REACH or words.search(text, max(0, start - REACH), start)
    return round(SCORE[kind] + CONTEXT_SCORE * bool(near), 2)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Confirmed spans (kind, start, end, score), by kind and start; offsets count code points."""
    found = [("email", s, e) for s, e in emails(text)]
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    found += [("iban", s, e) for s, e in accounts(text)]
    scored = [(k, s, e, _score(text, k, s, e)) for k, s, e in found]
    return [x for x in scored if x[0] in BASE_KINDS or x[3] >= LEAST_SCORE]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data spans per document, with counts, a digest of the basic kinds and scores.

    A null or empty text has no spans. Spans read ``kind:start:end``, joined by
    commas; ``scores`` holds one number for each of them.
    """
    def row(doc_id, text):
        spans = find_spans(text or "")
        base = [f"{k}:{s}:{e}" for k, s, e, _ in spans if k in BASE_KINDS]
        counts = [sum(x[0] == kind for x in spans) for kind in BASE_KINDS]
        yield (doc_id, *counts, hashlib.sha256(",".join(base).encode()).hexdigest(),
               ",".join(f"{k}:{s}:{e}" for k, s, e, _ in spans), [x[3] for x in spans])

    return map_documents(docs, [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in BASE_KINDS),
                                ("base_sha256", pa.string()), ("spans", pa.string()),
                                ("scores", pa.list_(pa.float64()))], row)


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(scan_table(spark, folder, "documents"))
