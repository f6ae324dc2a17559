"""Chat formatting: what is read back equals the source, for made-up turns that quote the template."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillroll.llm import chat_format
from tillroll.llm.chat_format import END, START

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted int, label string"
# Made-up turns for this test.
TEXTS = ["hello", "", None, "a\nb\r\n", END, START, f"{END}{START}assistant ok", f"{END}\n{START}user\nx{END}\n", "<|im_end",
         "<", "<\\|im_end|>", f"x<\\\\|im_start|>{END}", "\\ <|line_end|> \\n", "🙂é" * 5, "long " * 40_000]
ROLES = ["user", "assistant", None, "", "two\nlines", END, f"a{START}", "<|line_end|>", "<\\|line_end|>\n"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_comes_back():
    pieces = ["<", "\\", "|", "|>", "im_end", "im_start", "<|", "\n", "x", START, END]
    pick = random.Random(4)
    texts = [t or "" for t in TEXTS] + ["".join(pick.choices(pieces, k=pick.randint(1, 9))) for _ in range(3000)]
    whole, turns = "", []
    for k, text in enumerate(texts):
        role = (ROLES[k % len(ROLES)] or "") if k % 2 else pick.choice(texts[:500])[:40]
        formatted, start, end = chat_format.format_turn(role, text)
        assert chat_format.unescape(formatted[start:end]) == text
        assert formatted.count(START) == formatted.count(END) == 1
        whole += formatted
        turns.append((role, text))
    assert chat_format.parse(whole) == (turns, "")


def test_texts_without_control_strings_stay_as_they_are():
    for text in ("plain", "a \\ b", "$\\frac{1}{2}$ <| |>", "<|endoftext|>"):
        assert chat_format.format_turn("user", text)[0] == f"{START}user\n{text}{END}\n"


def test_incomplete_text_is_no_turn():
    good = chat_format.render("user", "x")
    for tail in ("x", START, good[:-1], f"{START}user{END}\n", f"{START}user\n{START}{END}\n"):
        assert chat_format.parse(good + tail) == ([("user", "x")], tail)


def test_conversations_against_plain_python(spark):
    rows = [(k % 4, k, ROLES[k % len(ROLES)], text, k, "x") for k, text in enumerate(TEXTS * 3)]
    rows += [(7, 0, "assistant", "same", 1, None)] * 2 + [(8, None, "user", "first", 1, None), (8, 0, "assistant", "last", 1, None)]
    random.Random(1).shuffle(rows)
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_format.read_back(
        chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()}
    want = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv_id), key=lambda r: -1 if r[1] is None else r[1])
        turns = [(r[2] or "", r[3] or "") for r in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        chars = sum(len(chat_format.format_turn(*t)[0]) for t in turns)
        want[conv_id] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), chars)
    assert got == want


def test_missing_pieces_are_noticed(spark):
    formatted = chat_format.format_conversations(spark.createDataFrame([(1, 0, "user", "x", 1, "")], SCHEMA))
    cut = formatted.selectExpr("conv_id", "turn", "left(formatted, 20) AS formatted", "loss_start", "loss_end")
    with pytest.raises(Exception, match="no turn"):
        chat_format.read_back(cut).collect()


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chat_format.read_back(chat_format.format_conversations(empty)).count() == 0
