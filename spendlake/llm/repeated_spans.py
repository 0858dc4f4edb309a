"""Removal of long strings that an earlier document has too.

Every byte covered by a string of ``SPAN`` bytes that also starts in a document
with a smaller id is removed. Repeats are found with suffix arrays, one for
each shard of text. Shards must hold all copies of a string, so texts are cut
into pieces around anchors: of the short strings in a span the one with the
smallest hash is its anchor, wherever the span stands. Pieces with the same
anchor go to the same shard.

1. A repeated span agrees in its anchor and in the longer half of the rest, which
   is before or after the anchor. So each anchor is counted with the bytes on
   either side: where both only occur in one document, nothing can repeat.
2. The other pieces are cut out and sent to their shards, where a suffix array
   and its common prefixes group equal spans and find the smallest id of each.
3. The covered places go back to the documents.

Data moves between tasks as packed arrays. Of copies that meet in one task only
the first goes on, since it decides all others; so a text that very many
documents share is sent once for each task, not once for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.suffix_array import permuted_common_prefixes, suffix_array
from spendlake.llm.tables import discard, stored

SPAN = 50
ANCHOR = 16
#: Bytes on one side of its anchor that every span has at least, on the one side or the other.
SIDE = (SPAN - ANCHOR + 1) // 2
#: Text of one part of the documents, and of one suffix array.
PART_BYTES = 6_000_000
SHARD_BYTES = 500_000
CHUNK_BYTES = 1_000_000
BLOCK_BYTES = 30_000

#: Order of documents without an id: after all others.
_LAST = np.iinfo(np.int64).max

_PACKED = "bucket bigint, numbers binary, body binary"
_MARK = np.dtype("<u4")
_PIECE = np.dtype([("key", "<u4"), ("order", "<i8"), ("name", "<i8"), ("at", "<u4"), ("size", "u1")])
_COVER = np.dtype([("name", "<i8"), ("start", "<i8"), ("end", "<i8")])


def _anchor_places(eights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span of a text its anchor's place, and the hashes of all short
    strings. ``eights`` holds the eight bytes from each place on as a number.
    Works in blocks that stay in the processor's cache."""
    need = SPAN - ANCHOR + 1
    hashes = np.empty(len(eights) - ANCHOR + 8, np.uint64)
    place = np.empty(len(hashes) - need + 1, np.int64)
    for at in range(0, len(place), BLOCK_BYTES):
        part = eights[at : at + BLOCK_BYTES + SPAN - 8].copy()
        mixed = part[: 8 - ANCHOR] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= part[ANCHOR - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        hashes[at : at + len(mixed)] = mixed
        # The hash decides, then the place: the low bits hold it.
        mixed &= ~np.uint64(0xFFFFFF)
        mixed |= np.arange(len(mixed), dtype=np.uint64)
        width = 1
        while width < need:
            step = min(width, need - width)
            mixed = np.minimum(mixed[:-step], mixed[step:])
            width += step
        mixed &= np.uint64(0xFFFFFF)
        place[at : at + len(mixed)] = mixed.view(np.int64) + at
    return place, hashes


def _side_hashes(eights: np.ndarray, keys: np.ndarray, first: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Hashes of the ``SIDE`` bytes from ``first`` on, with the anchors' own; 0 where they aren't all ``inside`` the text."""
    found = np.zeros(len(keys), np.uint64)
    first, mixed = first[inside], keys[inside]
    for at in (*range(0, SIDE - 8, 8), SIDE - 8):
        mixed = (mixed ^ eights[first + at]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    found[inside] = mixed | np.uint64(1)
    return found.view(np.int64)


def _anchors(body: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces. ``body`` holds texts one after the other, text i
    from ``starts[i]`` to ``starts[i + 1]``. Returns for each piece its text,
    first span, last span (places in ``body``), the anchor's hash, and in two
    rows the hashes of the anchor with the bytes before and after it."""
    if len(body) < SPAN:
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros((2, 0), np.int64)
    eights = np.ndarray(len(body) - 7, "<u8", body.tobytes(), strides=(1,))
    place, hashes = _anchor_places(eights)
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + SPAN <= starts[text + 1])
    place, text = place[inside], text[inside]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))[: len(place)]
    last = np.append(new[1:], len(place)) - 1
    text, place = text[new], place[new]
    keys = hashes[place]
    before = _side_hashes(eights, keys, place - SIDE, place - SIDE >= starts[text])
    after = _side_hashes(eights, ~keys, place + ANCHOR, place + ANCHOR + SIDE <= starts[text + 1])
    return text, inside[new], inside[last], keys.view(np.int64), np.stack([before, after])


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``texts`` in chunks of bounded size: bytes, starts, and for each text in
    the chunk its number and how far into it the chunk begins. Long texts are
    spread over chunks that share just less than a span."""
    held, numbers, offsets, size = [], [], [], 0

    def packed() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0, *map(len, held)])
        return np.frombuffer(b"".join(held), np.uint8), starts, np.array(numbers), np.array(offsets)

    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - SPAN + 1), CHUNK_BYTES):
            part = text[at : at + CHUNK_BYTES + SPAN - 1]
            held.append(part)
            numbers.append(number)
            offsets.append(at)
            size += len(part)
            if size >= CHUNK_BYTES:
                yield packed()
                held, numbers, offsets, size = [], [], [], 0
    if held:
        yield packed()


def _row(bucket: int, numbers: np.ndarray, body: bytes = b"") -> tuple[int, bytes, bytes]:
    """A message: the columns of ``numbers`` one after the other, which compress better so, and text."""
    names = numbers.dtype.names
    packed = b"".join(numbers[n].tobytes() for n in names) if names else numbers.tobytes()
    return bucket, packed, zlib.compress(body, 1) if body else body


def _packed_batch(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "numbers", "body"])


def _by_bucket(table: np.ndarray, buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers of ``table`` for each bucket, in order."""
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.append(True, buckets[order][1:] != buckets[order][:-1]))[: len(table)]
    for a, b in zip(edges, np.append(edges[1:], len(table))):
        yield int(buckets[order[a]]), order[a:b]


def _bucket_of(values: np.ndarray, parts: int) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(8)).astype(np.int64) % parts


def _for_documents(name: np.ndarray, parts: int) -> np.ndarray:
    """Buckets below 0 hold what goes back to a part of the documents."""
    return -1 - name % parts


def _mark(name: np.ndarray, key: np.ndarray) -> np.ndarray:
    """One number for a document's anchor. Two can be alike by chance, which only adds a piece to compare."""
    return ((name ^ (key * np.int64(0x2545F4914F6CDD1D))) >> 32).astype(_MARK)


def _halves(numbers: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The two equally long arrays packed one after the other."""
    both = np.frombuffer(numbers, np.int64)
    return both[: len(both) // 2], both[len(both) // 2 :]


def _anchor_batches(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        name = batch.column("name").to_numpy()
        for body, starts, numbers, _ in _chunks(batch.column("body").to_pylist()):
            text, _, _, _, sides = _anchors(body, starts)
            if len(text):
                there = sides != 0
                yield _packed_batch(_split_anchors(sides[there], np.tile(name[numbers[text]], (2, 1))[there], parts))


def _split_anchors(key: np.ndarray, name: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes]]:
    """Send anchors to their buckets as keys and document names. Of one that
    several documents have, one goes there, with a copy without a name that
    tells that it repeats; for the others that is known, and they go back."""
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    leaders = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    known = np.zeros(len(key), bool)
    known[order] = name[order] != name[leaders]
    told = np.unique(key[known])
    sent = np.flatnonzero(~known)  # in text order, so that names repeat and pack well
    rows = [
        (b, key[sent[r]].tobytes() + name[sent[r]].tobytes(), b"") for b, r in _by_bucket(sent, _bucket_of(key[sent], parts))
    ]
    rows += [(b, told[r].tobytes() + np.full(len(r), -1).tobytes(), b"") for b, r in _by_bucket(told, _bucket_of(told, parts))]
    return rows + _marks(name[known], key[known], parts)


def _marks(name: np.ndarray, key: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes]]:
    marks = _mark(name, key)
    return [_row(b, marks[r]) for b, r in _by_bucket(marks, _for_documents(name, parts))]


def _joined(rows: pa.Table, kind: np.dtype) -> np.ndarray:
    """The numbers of all messages, as rows of type ``kind``."""
    packed = rows["numbers"].to_pylist()
    if not kind.names:
        return np.frombuffer(b"".join(packed), kind)
    sizes = [len(p) // kind.itemsize for p in packed]
    out, at = np.empty(sum(sizes), kind), 0
    for numbers, size in zip(packed, sizes):
        start = 0
        for name in kind.names:
            out[name][at : at + size] = np.frombuffer(numbers, kind[name], size, start)
            start += size * kind[name].itemsize
        at += size
    return out


def _repeated_anchors(rows: pa.Table, parts: int) -> pa.Table:
    """Marks of the anchors that more than one document has with the same bytes beside them."""
    if rows["bucket"][0].as_py() < 0:
        return rows.select(["bucket", "numbers", "body"])
    keys, names = zip(*map(_halves, rows["numbers"].to_pylist()))
    key, name = np.concatenate(keys), np.concatenate(names)
    order = np.argsort(key, kind="stable")
    key, name = key[order], name[order]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    several = np.minimum.reduceat(name, new) != np.maximum.reduceat(name, new)
    kept = np.repeat(several, np.diff(np.append(new, len(key)))) & (name != -1)
    return pa.Table.from_batches([_packed_batch(_marks(name[kept], key[kept], parts))])


def _documents_of(rows: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    return rows["body"].to_pylist(), rows["order"].to_numpy(), rows["name"].to_numpy()


def _cut_pieces(documents: pa.Table, marks: pa.Table, parts: int) -> pa.Table:
    """Pieces around repeated anchors, sent to their shards."""
    texts, order, name = _documents_of(documents)
    marked = np.append(np.sort(_joined(marks, _MARK)), _MARK.type(0))
    out: list[tuple[int, bytes, bytes]] = []
    for body, starts, numbers, offsets in _chunks(texts):
        text, first, last, key, sides = _anchors(body, starts)
        if not len(key):
            continue
        own = _mark(name[numbers[text]], sides)
        kept = ((marked[np.searchsorted(marked[:-1], own)] == own) & (sides != 0)).any(axis=0)
        text, first, last, key = text[kept], first[kept], last[kept], key[kept]
        found = np.empty(len(key), _PIECE)
        row = numbers[text]
        # Half of the hash will do: anchors that are alike in it only share a shard.
        found["key"], found["order"], found["name"] = key.astype("<u4"), order[row], name[row]
        found["at"], found["size"] = first - starts[text] + offsets[text], last - first + SPAN
        out += _send_pieces(found, _bucket_of(key, parts), first, body.tobytes(), parts)
    return pa.Table.from_batches([_packed_batch(out)])


def _leaders(pieces: list[bytes], order: np.ndarray) -> np.ndarray:
    """For each piece the equal one of the first document."""
    leader: dict[bytes, int] = {}
    for i in np.argsort(order, kind="stable").tolist():
        leader.setdefault(pieces[i], i)
    return np.fromiter(map(leader.__getitem__, pieces), np.int64, len(pieces))


def _send_pieces(found: np.ndarray, shards: np.ndarray, first: np.ndarray, body: bytes, parts: int) -> list[tuple[int, bytes, bytes]]:
    """Of equal pieces the one of the first document is sent; it covers the others whole."""
    pieces = [body[a : a + n] for a, n in zip(first.tolist(), found["size"].tolist())]
    covered = found["order"] > found["order"][_leaders(pieces, found["order"])]
    # Equal pieces of one document share their fate, so each of them is sent.
    sent = np.flatnonzero(~covered)
    rows = [
        _row(b, found[sent[r]], b"".join(pieces[i] for i in sent[r].tolist()))
        for b, r in _by_bucket(sent, shards[sent])
    ]
    return rows + _covers(found["name"][covered], found["at"][covered], (found["at"] + found["size"])[covered], parts)


def _covers(name: np.ndarray, start: np.ndarray, end: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes]]:
    covers = np.empty(len(name), _COVER)
    covers["name"], covers["start"], covers["end"] = name, start, end
    return [_row(b, covers[r]) for b, r in _by_bucket(covers, _for_documents(covers["name"], parts))]


def _covered_by_shard(rows: pa.Table, parts: int) -> pa.Table:
    if rows["bucket"][0].as_py() < 0:
        return rows.select(["bucket", "numbers", "body"])
    found, text = _joined(rows, _PIECE), b"".join(map(zlib.decompress, filter(None, rows["body"].to_pylist())))
    starts = np.cumsum(found["size"], dtype=np.int64) - found["size"]
    pieces = [text[a : a + n] for a, n in zip(starts.tolist(), found["size"].tolist())]
    leaders = _leaders(pieces, found["order"])
    copies = found["order"] > found["order"][leaders]
    out = _covers(found["name"][copies], found["at"][copies], (found["at"] + found["size"])[copies], parts)
    # What is left under an anchor can only repeat if there are several different pieces.
    order = np.flatnonzero(~copies)
    order = order[np.argsort(found["key"][order], kind="stable")]
    new = np.flatnonzero(np.append(True, found["key"][order][1:] != found["key"][order][:-1]))[: len(order)]
    if len(order):
        several = np.minimum.reduceat(leaders[order], new) != np.maximum.reduceat(leaders[order], new)
        order = order[np.repeat(several, np.diff(np.append(new, len(order))))]
    # Shards end where the anchor changes, so all copies of a span stay together.
    filled = np.cumsum(found["size"][order], dtype=np.int64) // SHARD_BYTES
    new = np.append(True, found["key"][order][1:] != found["key"][order][:-1])[: len(order)]
    shard = np.maximum.accumulate(np.where(new, filled, 0))
    body = np.frombuffer(text, np.uint8)
    for _, part in _by_bucket(order, shard):
        out += _covered_in_shard(found[order[part]], starts[order[part]], body, parts)
    return pa.Table.from_batches([_packed_batch(out)])


def _covered_in_shard(pieces: np.ndarray, starts: np.ndarray, body: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes]]:
    """Places in ``pieces`` that a span of an earlier document covers."""
    sizes = pieces["size"].astype(np.int64) + 1
    at = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(of)) - at[of]
    is_end = inside == sizes[of] - 1
    # Characters from 2 on; 1 ends a piece and 0 the shard.
    source = np.minimum(starts[of] + inside, len(body) - 1)
    text = np.append(np.where(is_end, 1, body[source].astype(np.int64) + 2), 0)
    suffixes = suffix_array(text, SPAN)
    plain = np.append(np.where(is_end, 0, body[source]), 0)
    shared = permuted_common_prefixes(plain, suffixes, SPAN)
    whole = np.append(inside + SPAN < sizes[of], False)
    spans = suffixes[whole[suffixes]]
    # Suffixes of whole spans that follow each other and agree that far are one group.
    group_start = np.flatnonzero(np.append(True, shared[spans][1:] < SPAN))
    earliest = np.minimum.reduceat(pieces["order"][of[spans]], group_start)
    earliest = np.repeat(earliest, np.diff(np.append(group_start, len(spans))))
    covered = np.sort(spans[earliest < pieces["order"][of[spans]]])
    if not len(covered):
        return []
    new = np.flatnonzero(np.append(True, np.diff(covered) > 1))
    last = np.append(new[1:], len(covered)) - 1
    piece = of[covered[new]]
    place = pieces["at"][piece] + inside[covered[new]]
    return _covers(pieces["name"][piece], place, place + covered[last] - covered[new] + SPAN, parts)


def _without_covered(documents: pa.Table, covers: pa.Table, as_text: bool) -> pa.Table:
    """What is left of each document: its bytes, or its whole characters if ``as_text``."""
    texts, _, name = _documents_of(documents)
    found = _joined(covers, _COVER)
    found = found[np.lexsort((found["start"], found["name"]))]
    kept, removed, runs = [], [], []
    for text, a, b in zip(texts, np.searchsorted(found["name"], name), np.searchsorted(found["name"], name, side="right")):
        parts, at, count, gone = [], 0, 0, 0
        for start, end in zip(found["start"][a:b].tolist(), found["end"][a:b].tolist()):
            if start > at or not count:
                count += 1
                parts.append(text[at:start])
                at = start
            gone += max(0, end - at)
            at = max(at, end)
        left = b"".join([*parts, text[at:]])
        kept.append(left.decode("utf-8", "ignore") if as_text else left)
        removed.append(gone)
        runs.append(count)
    number = pa.int64()
    return pa.table(
        [documents["rest"].combine_chunks(), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(list(map(len, texts)), number), pa.array(removed, number), pa.array(runs, number)],
        names=["rest", "kept", "n_bytes", "n_removed", "n_spans"],
    )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(rest, kept, n_bytes, n_removed, n_spans) for each row of ``docs``: its
    columns other than the text as a struct, the bytes that remain, and how
    many bytes there were, were removed, and in how many runs.

    A NULL text is read as an empty one. Rows without an id come after all
    others and are not compared among themselves, nor are rows with the same
    id. Texts shorter than a span stay whole."""
    return _remaining(docs, doc_id, text, as_text=False)


def _remaining(docs: DataFrame, doc_id: str, text: str, as_text: bool) -> DataFrame:
    """What :func:`remove_repeats` returns, with ``kept`` decoded if ``as_text``."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    body = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    parts = size // PART_BYTES + 1
    named = docs.select(
        rest.alias("rest"),
        F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(int(_LAST))).alias("order"),
        # Kept from being negative: -1 has a meaning of its own.
        F.shiftrightunsigned(F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")), 1).alias("name"),
        body.alias("body"),
    )
    own = named.select("order", "name", "body")

    def grouped(df: DataFrame):
        return df.withColumn("part", -1 - F.pmod("name", F.lit(parts))).groupBy("part")

    def repeated(rows: pa.Table) -> pa.Table:
        return _repeated_anchors(rows, parts)

    def cut(documents: pa.Table, marks: pa.Table) -> pa.Table:
        return _cut_pieces(documents, marks, parts)

    def covered(rows: pa.Table) -> pa.Table:
        return _covered_by_shard(rows, parts)

    anchors = named.select("name", "body").mapInArrow(partial(_anchor_batches, parts=parts), _PACKED)
    marks = stored(anchors.groupBy("bucket").applyInArrow(repeated, _PACKED), "anchors")
    pieces = grouped(own).cogroup(marks.groupBy("bucket")).applyInArrow(cut, _PACKED)
    covers = stored(pieces.groupBy("bucket").applyInArrow(covered, _PACKED), "covered")
    discard(marks)

    # Decodes too: a step of its own would need a second Python process for each running task.
    def left(documents: pa.Table, covers: pa.Table) -> pa.Table:
        return _without_covered(documents, covers, as_text)

    number = F.lit(0).cast("bigint")
    schema = named.select(
        "rest", F.col("body").cast("string" if as_text else "binary").alias("kept"), number.alias("n_bytes"), number.alias("n_removed"), number.alias("n_spans")
    ).schema
    return grouped(named.select("rest", "order", "name", "body")).cogroup(covers.groupBy("bucket")).applyInArrow(left, schema)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeats removed from the text (see :func:`remove_repeats`).
    Characters that a removal cuts in half go too; a NULL text becomes empty."""
    return _remaining(docs, doc_id, text, as_text=True).select(*[F.col("kept").alias(c) if c == text else F.col(f"rest.`{c}`") for c in docs.columns])
