"""Repair of conversations whose turns got lost, repeated, emptied, cut off or mislabelled.

A sound conversation is a system turn, if any, and then user and assistant turns by
turns, an assistant's last. Its role initials form one of the strings "",
"ua", "uaua", ..., "sua", "suaua", ... The repair is the cheapest alignment of the
turns to any of these (Wagner and Fischer's edit distance, with the costs below).

One table serves all lengths, as it is filled from the end: a cell holds the
cost of aligning the turns from one on to the last letters of a string. A simple
repair, made first, gives a cost that the best one can't exceed, and only cells within
a band of that width are filled (Ukkonen). Every length that costs least is
traced back, and of their audits, the strings of edit initials, the least in ASCII order is taken.

Long conversations are aligned in blocks of turns. The best repair of each block is
kept for each role that it can begin after and end with, and these are put
together in order; what all of them share is settled and leaves memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits. A turn that is cut off costs as much as a new role unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLOCK_TURNS = 128

ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
WHITE = " \t\n\v\f\r"
_NEVER = 1 << 60

EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("step", pa.int64()),
        ("edit", pa.string()),
        ("fault", pa.string()),
        ("turn", pa.int64()),
        ("role_before", pa.string()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)
SUMMARY = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


class Turn(NamedTuple):
    """What the alignment needs of a turn: its role's initial, and its first fault if any."""

    initial: str
    fault: str | None = None

    @property
    def lost(self) -> bool:
        return self.fault in ("blank", "duplicate")

    def as_letter(self, letter: str) -> int:
        """The cost of having this turn where a role that begins with ``letter`` belongs."""
        if self.lost or (letter == "s" != self.initial):
            return _NEVER
        return REROLE * (self.initial != letter) + CUT_OFF * (self.fault == "truncated")


def _other(letter: str) -> str:
    return "a" if letter == "u" else "u"


def _letter(last: str, left: int) -> str:
    """The first of the last ``left`` letters of an alternating string that ends in ``last``."""
    return last if left % 2 else _other(last)


def _simple_cost(turns: list[Turn], first: str, last: str) -> int:
    """The cost of a repair that gives each sound turn the next role, and adds turns at the end where these are missing."""
    cost, letter = 0, first
    for turn in turns:
        if turn.lost:
            cost += DELETE
        else:
            cost += turn.as_letter(letter)
            letter = _other(letter)
    return cost + INSERT * (2 if letter != last else 1)


class _Table:
    """Costs of aligning the turns from each one on to the last letters of an alternating string that ends in ``last``."""

    def __init__(self, turns: list[Turn], last: str, most: int) -> None:
        self.turns, self.last = turns, last
        n = len(turns)
        fewer, more = most // DELETE, most // INSERT
        self.rows: list[dict[int, int]] = [{} for _ in range(n + 1)]
        self.rows[n] = {m: INSERT * m for m in range(more + 1)}
        for i in range(n - 1, -1, -1):
            below, row, turn = self.rows[i + 1], self.rows[i], turns[i]
            placed = {x: turn.as_letter(x) for x in "ua"}
            for m in range(max(0, n - i - fewer), n - i + more + 1):
                row[m] = min(
                    DELETE + below.get(m, _NEVER),
                    INSERT + row.get(m - 1, _NEVER),
                    placed[_letter(last, m)] + below.get(m - 1, _NEVER),
                )
        # The same with a system turn still to come before the letters.
        self.system: list[dict[int, int]] = [{} for _ in range(n + 1)]

    def add_system(self) -> None:
        for i in range(len(self.turns) - 1, -1, -1):
            keep, below = self.turns[i].as_letter("s"), self.system[i + 1]
            after = self.rows[i + 1]
            self.system[i] = {m: min(DELETE + below.get(m, _NEVER), keep + after.get(m, _NEVER)) for m in {*below, *after}}

    def audit(self, m: int, system: bool) -> str:
        """The initials of the cheapest edits that give ``m`` letters; of several such strings the least in ASCII order."""
        i, edits = 0, []
        while system:
            if DELETE + self.system[i + 1].get(m, _NEVER) == self.system[i][m]:
                edits.append("D")
            else:
                edits.append("K")
                system = False
            i += 1
        while i < len(self.turns) or m:
            cost = self.rows[i][m]
            below = self.rows[i + 1] if i < len(self.turns) else {}
            if DELETE + below.get(m, _NEVER) == cost:
                edits.append("D")
                i += 1
            elif m and INSERT + self.rows[i].get(m - 1, _NEVER) == cost:
                edits.append("I")
                m -= 1
            else:
                edits.append("K" if self.turns[i].initial == _letter(self.last, m) else "R")
                i, m = i + 1, m - 1
        return "".join(edits)


#: Where a repair stands: nothing yet, after a system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"
_WHOLE = (_START, _ASSISTANT)


def align(turns: list[Turn], before: str, after: Iterable[str]) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, audit) of a run of turns that follows a role with
    initial ``before`` (empty: nothing), for each role in ``after`` that it can end with."""
    found = {}
    deleted = DELETE * len(turns), "D" * len(turns)
    first = "a" if before == _USER else "u"
    for last in after:
        if last in (_START, _SYSTEM):
            best = [deleted] if last == before else []
            if before == _START and last == _SYSTEM:
                keeps = [(deleted[0] - DELETE + t.as_letter("s"), "D" * i + "K" + "D" * (len(turns) - i - 1)) for i, t in enumerate(turns)]
                best = [x for x in keeps if x[0] < _NEVER]
        else:
            table = _Table(turns, last, _simple_cost(turns, first, last))
            # Strings begin with the letter that is due; without letters the role before stays the last.
            fitting = [m for m in table.rows[0] if (_letter(last, m) == first if m else before == last)]
            ends = [(table.rows[0][m], m, False) for m in fitting]
            if before == _START:
                table.add_system()
                ends += [(cost, m, True) for m, cost in table.system[0].items() if m and _letter(last, m) == first]
            least = min((cost for cost, _, _ in ends), default=_NEVER)
            best = [(cost, table.audit(m, system)) for cost, m, system in ends if cost == least < _NEVER]
        if best:
            found[last] = min(best)
    return found


class _Path(NamedTuple):
    """A repair so far: its cost, its audit, and the edits of each block that isn't settled yet."""

    cost: int
    audit: str
    blocks: tuple[tuple[str, str], ...]


def _repaired(blocks: Iterable[list[dict]], seen: set[bytes]) -> Iterator[tuple[list[dict], str, str]]:
    """Blocks of a conversation's rows, each with the role before it and the initials of its edits."""
    paths, waiting = {_START: _Path(0, "", ())}, []
    blocks = iter(blocks)
    block = next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        turns = [_judged(row, seen) for row in block]
        waiting.append(block)
        made: dict[str, _Path] = {}
        for before, path in paths.items():
            for last, (cost, edits) in align(turns, before, _WHOLE if following is None else (_START, _SYSTEM, _USER, _ASSISTANT)).items():
                new = _Path(path.cost + cost, path.audit + edits, (*path.blocks, (before, edits)))
                made[last] = min(made.get(last, new), new)
        paths = made
        if following is None:
            paths = {"": min(paths.values())}
        while waiting and len({p.blocks[0] for p in paths.values()}) == 1:
            yield waiting.pop(0), *next(iter(paths.values())).blocks[0]
            paths = {last: p._replace(blocks=p.blocks[1:]) for last, p in paths.items()}
        # Costs and audits are only compared with each other, so what all share can go.
        shared = _shared(p.audit for p in paths.values())
        least = min(p.cost for p in paths.values())
        paths = {last: p._replace(cost=p.cost - least, audit=p.audit[shared:]) for last, p in paths.items()}
        block = following


def _shared(texts: Iterable[str]) -> int:
    """How many characters all of ``texts`` begin with."""
    low, high = min(ordered := list(texts)), max(ordered)
    return next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))


def _judged(row: dict, seen: set[bytes]) -> Turn:
    """The turn of a row, whose first fault is added to the row; ``seen`` holds digests of the turns before it."""
    said = row["text"].rstrip(WHITE)
    digest = hashlib.blake2b(f"{len(row['role'])}:{row['role']}{row['text']}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    fault = "blank" if not said else "duplicate" if digest in seen else "truncated" if said[-1] not in ".!?" else None
    seen.add(digest)
    row["fault"] = fault
    return Turn(row["role"][:1], fault)


def _edited(rows: list[dict], before: str, edits: str) -> Iterator[dict]:
    """The edits of one block, each with the role and text that it leaves."""
    left = iter(rows)
    for edit in edits:
        row = {"turn": None, "role": None, "text": "", "fault": None} if edit == "I" else next(left)
        role = row["role"] if edit == "K" else None if edit == "D" else ROLES["a" if before == "u" else "u"]
        before = role[:1] if role else before
        yield row | {"edit": edit, "role_before": row["role"], "role": role}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 1_000):
            yield from batch.slice(part, 1_000).to_pylist()


def _tables(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 1_000):
        yield pa.RecordBatch.from_pylist(list(part), schema)


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits() -> Iterator[dict]:
        for conv_id, turns in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            blocks = iter(lambda: list(islice(turns, BLOCK_TURNS)), [])
            step = 0
            for block in _repaired(blocks, set()):
                for edit in _edited(*block):
                    yield edit | {"conv_id": conv_id, "step": step}
                    step += 1

    yield from _tables(edits(), EDITS)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in schema)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation: conv_id, step, edit (K keep, R new role, D
    delete, I insert), fault, turn, role_before, role and text. The repaired
    conversation is the rows without D, by step. Edits of a conversation come in order and in one partition.

    The first fault of a turn counts: ``blank`` has only white space,
    ``duplicate`` repeats role and text of an earlier turn, ``truncated`` doesn't end in
    one of ``.!?``. Blank and duplicate turns are deleted; inserted ones have empty text.

    Turns are taken by ``turn``, NULL first, then role and text. NULL roles and texts are
    empty, and rows without a conversation id form one conversation. A task
    reads a conversation in blocks and keeps 16 bytes of each different turn before.
    Other columns are not read."""
    own = turns.select(
        F.col(f"`{conv_id}`").cast("bigint").alias("conv_id"),
        F.col(f"`{turn}`").cast("bigint").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    return own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_edit_batches, _ddl(EDITS))


def _summary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    costs = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def summaries() -> Iterator[dict]:
        for conv_id, edits in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            audit, digest, written = [], hashlib.sha256(), False
            first = last = before = None
            different = 0
            for e in edits:
                audit.append(e["edit"])
                found["cost"] += costs[e["edit"]] + CUT_OFF * (e["fault"] == "truncated" and e["edit"] != "D")
                if e["edit"] != "D":
                    digest.update(("\n" * written + f"{e['role']}:{e['text']}").encode("utf-8", "surrogatepass"))
                    written = True
                if e["edit"] == "I":
                    continue
                if e["fault"]:
                    found[e["fault"]] += 1
                initial = e["role_before"][:1]
                found["illegal"] += before is not None and before + initial not in LEGAL_PAIRS
                before = initial
                if e["turn"] is not None and e["turn"] != last:
                    first = e["turn"] if first is None else first
                    last = e["turn"]
                    different += 1
            gaps = last - first + 1 - different if different else 0
            yield found | {"conv_id": conv_id, "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    yield from _tables(summaries(), SUMMARY)


def summarize_repairs(edits: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what became of it, from the
    edits of :func:`repair_conversations`: missing turn numbers (gaps), turns by
    fault, neighbouring roles that can't follow each other (illegal), the
    cost, the audit and a digest of the repaired turns (role, colon, text; a line feed between turns).

    ``conversations`` names all conversations by ``conv_id``; those that have no turns are sound and empty."""
    found = edits.mapInArrow(_summary_batches, _ddl(SUMMARY))
    if conversations is None:
        return found
    named = conversations.select(F.col("conv_id").cast("bigint").alias("named")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    rest = [F.coalesce(name, F.lit(empty.get(name, 0))).alias(name) for name in SUMMARY.names[1:]]
    return named.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(F.col("named").alias("conv_id"), *rest)
