"""Chat formatting: conversations as marked-up training text with a loss mask.

A template (see :mod:`spendlake.llm.template`) writes the turns between
control strings. A message can hold such strings itself, so they are escaped
there, in a way that can be undone: a control string is always a mark, and the
turns can be read back from the text exactly as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.template import Piece, compile_template

#: A turn: its role, then its text; the model is trained on what assistants say.
TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"
)
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN_END = "[/INST]</s>"

PIECES = "conv_id bigint, piece bigint, text string, trained boolean"


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash after its first
    character, and so does each that has backslashes there already."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            yield dict(zip(batch.schema.names, row))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _merged(pieces: Iterator[Piece]) -> Iterator[Piece]:
    """Pieces with text; neighbours outside the mask are joined, trained ones stay apart."""
    plain = ""
    for text, trained in pieces:
        if trained:
            if plain:
                yield plain, False
                plain = ""
            yield text, True
        else:
            plain += text
            if plain.endswith(_TURN_END):
                yield plain, False
                plain = ""
    if plain:
        yield plain, False


def _format_batches(batches: Iterator[pa.RecordBatch], template: str) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, {"escape": escape})

    def pieces() -> Iterator[tuple]:
        for conversation, turns in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            for number, (text, trained) in enumerate(_merged(render({"turns": turns}))):
                yield conversation, number, text, trained

    yield from _batches(pieces(), ["conv_id", "piece", "text", "trained"], [pa.int64(), pa.int64(), pa.string(), pa.bool_()])


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", template: str = TEMPLATE
) -> DataFrame:
    """The formatted conversations, as pieces (conv_id, piece, text, trained):
    a conversation's text is that of its pieces in order, and trained ones make
    up the loss mask. Pieces of a conversation come in order and in one
    partition.

    Turns are sorted by ``turn``, then role and text; repeated ones stay. NULL
    roles and texts are empty, and rows without a conversation id form one
    conversation. A conversation is read turn by turn and never held whole.
    Other columns are not read."""
    own = turns.select(
        F.col(f"`{conv_id}`").cast("bigint").alias("conv_id"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(partial(_format_batches, template=template), PIECES)


def read_turns(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a conversation in the default format, given in pieces."""
    held: list[str] = []
    for piece in pieces:
        held.append(piece)
        if piece.endswith(_TURN_END):
            turn = "".join(held).removeprefix("<s>").removesuffix(_TURN_END)
            role, _, text = turn.partition("[INST]")
            yield unescape(role), unescape(text)
            held = []


def _summary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summaries() -> Iterator[tuple]:
        for conversation, pieces in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            chars = {"all": 0, "loss": 0}

            def texts() -> Iterator[str]:
                for p in pieces:
                    chars["all"] += len(p["text"])
                    if p["trained"]:
                        said = unescape(p["text"])
                        chars["loss"] += len(said)
                        loss.update(said.encode("utf-8", "surrogatepass"))
                    yield p["text"]

            count = 0
            for role, text in read_turns(texts()):
                count += 1
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            yield conversation, count, turns.hexdigest(), chars["loss"], loss.hexdigest(), chars["all"]

    number = pa.int64()
    yield from _batches(
        summaries(),
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
        [number, number, pa.string(), number, pa.string(), number],
    )


def summarize_formatted(pieces: DataFrame) -> DataFrame:
    """What the pieces of :func:`format_conversations` hold when they are read
    back, for each conversation: its turns and their digest (role, line feed,
    text, line feed), length and digest of the text under the loss mask, and
    the length of the formatted text."""
    return pieces.mapInArrow(
        _summary_batches,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
