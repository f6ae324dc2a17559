"""Chat turns as training text that can be read back without loss.

The template wraps each turn in control strings. A text may hold those strings itself, so
every rendered turn is parsed again and compared with its source; a turn that does not come
back identical is rendered anew with its control strings escaped. Ordinary texts stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.common import SLICE

START, END = "<|im_start|>", "<|im_end|>"
#: Turns of this role are what a model learns to write.
LEARNED_ROLE = "assistant"
#: A control string with any number of escaping backslashes; in a role, a line end is one too.
_IN_TEXT = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_IN_ROLE = re.compile(r"<(\\*)\|(im_start|im_end|line_end)\|>")


def escape(text: str, forms: re.Pattern = _IN_TEXT) -> str:
    """Add one backslash to every control string, escaped or not."""
    return forms.sub(r"<\\\1|\2|>", text)


def unescape(text: str, forms: re.Pattern = _IN_TEXT) -> str:
    """Take one backslash from every escaped control string."""
    return forms.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>", text)


def render(role: str, text: str) -> str:
    """One turn in the template, from a role and a text that are already escaped."""
    return f"{START}{role}\n{text}{END}\n"


def parse(formatted: str) -> tuple[list[tuple[str, str]], str]:
    """Read turns from the front of ``formatted``: (role, text) pairs, and what is no complete turn.

    A turn holds no control string but its own two.
    """
    turns, at = [], 0
    while formatted.startswith(START, at):
        head = formatted.find("\n", at)
        end = formatted.find(END, at)
        if (not at <= head < end or not formatted.startswith("\n", end + len(END))
                or formatted.find(START, at + len(START), end) >= 0):
            break
        role = unescape(formatted[at + len(START):head].replace("<|line_end|>", "\n"), _IN_ROLE)
        turns.append((role, unescape(formatted[head + 1:end])))
        at = end + len(END) + 1
    return turns, formatted[at:]


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn and where its text begins and ends there.

    What does not survive the way back is escaped: first the text, then the role too.
    """
    in_role = escape(role, _IN_ROLE).replace("\n", "<|line_end|>")
    for shown_role, shown in ((role, text), (role, escape(text)), (in_role, text), (in_role, escape(text))):
        formatted = render(shown_role, shown)
        if parse(formatted) == ([(role, text)], ""):
            start = len(START) + len(shown_role) + 1
            return formatted, start, start + len(shown)
    raise ValueError(f"a turn of role {role!r} cannot be read back")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn in the template: conv_id, turn, formatted, loss_start, loss_end.

    A conversation's training text is its ``formatted`` pieces by turn, one after the other;
    turns of equal number follow in the order of ``formatted``, a null number comes first. The
    loss mask covers the characters from loss_start up to loss_end of a piece and is null for
    turns that are not the assistant's. Null roles and texts are empty; repeated rows stay.
    Other columns are ignored, and an empty table gives no row.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                ids, turns, roles, texts = batch.slice(low, SLICE).columns
                shown, starts, ends = [], [], []
                for role, text in zip(roles.to_pylist(), texts.to_pylist()):
                    formatted, start, end = format_turn(role or "", text or "")
                    learned = role == LEARNED_ROLE
                    shown.append(formatted)
                    starts.append(start if learned else None)
                    ends.append(end if learned else None)
                yield pa.RecordBatch.from_arrays(
                    [ids, turns, pa.array(shown, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                    schema=schema)

    return (conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
            .mapInArrow(run, "conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint"))


class _Reader:
    """Digests of one conversation, read piece by piece from its formatted text."""

    def __init__(self, conv_id):
        self.conv_id, self.rest, self.n_turns, self.loss_chars, self.chars = conv_id, "", 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        turns, self.rest = parse(self.rest + formatted)
        for role, text in turns:
            self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns += len(turns)
        self.chars += len(formatted)
        if start is not None:
            learned = unescape(formatted[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.conv_id} ends in text that is no turn")
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and describe what they hold, one row each.

    Columns: conv_id, n_turns, turns_sha256 (role, line end, text, line end per turn), loss_chars
    and loss_sha256 (the texts under the loss mask) and formatted_chars. The pieces of a
    conversation stream through one task in order, one at a time, however many there are.
    """
    fields = (("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
              ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()))

    def conversations(batches) -> Iterator[tuple]:
        reader = None
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE):
                columns = (c.to_pylist() for c in batch.slice(low, SLICE).columns)
                for conv_id, piece, start, end in zip(*columns):
                    if reader is None or reader.conv_id != conv_id:
                        if reader:
                            yield reader.row()
                        reader = _Reader(conv_id)
                    reader.add(piece, start, end)
        if reader:
            yield reader.row()

    def run(batches):
        rows = []
        for row in conversations(batches):
            rows.append(row)
            if len(rows) == 1024:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)],
                                          schema=pa.schema(fields))

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))
