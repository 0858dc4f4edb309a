"""SimHash near-duplicates, searched with pivot distance tables.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Two fingerprints are linked when they differ in few bits, and
linked documents form groups.

Search: two fingerprints within ``max_bits`` of each other agree on at least
two of ``max_bits + 2`` bit blocks, so dealing every distinct fingerprint out
by each pair of blocks brings every link together at least once. Inside such
a deal a table holds the Hamming distance of each fingerprint to a fixed set
of reference fingerprints (pivots). By the triangle inequality, the distances
of two linked fingerprints to any pivot differ by ``max_bits`` at most. Rows
are sorted by the first distance, so each is compared with a short window
only; pairs that are too far apart in any other coordinate are dropped, and
the survivors' bits are compared.

Only distinct fingerprints are searched, however many documents share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.tables import packed_rows, stored
from spendlake.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 16
HASH_SEED = 42

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_BASE = np.arange(8, dtype=np.int64) * 256
_BIT_VALUES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: A-Z lower-cased, words split at ASCII white space,
    every shingle of ``shingle_words`` words counted (all words at once if
    there are fewer). A bit is 1 if it is set in over half of the hashes; a
    text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    # How often each byte value occurs at each byte position, then how often each bit is set.
    seen = np.bincount((octets + _BYTE_BASE).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BYTE_BITS).ravel()
    return int(_BIT_VALUES[2 * ones > len(shingles)].sum(dtype=np.uint64))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int, place: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row")
        values = [fingerprint(t.as_py(), shingle_words) for t in rows.field(place).cast(pa.binary())]
        made = pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())
        yield pa.RecordBatch.from_arrays([rows, made], ["row", "bits"])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(row, bits) for each row of ``docs``: the row as a struct, and its fingerprint as a signed 64-bit number."""
    packed, place = packed_rows(docs, text)
    schema = packed.select("row", F.lit(0).cast("bigint").alias("bits")).schema
    return packed.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words, place=place), schema)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of blocks, of ``max_bits + 2`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivots(count: int) -> np.ndarray:
    return np.random.default_rng(HASH_SEED).integers(0, 1 << 64, count, np.uint64, endpoint=False)


def _least_in_group(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that each of ``size`` nodes reaches over the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def _links_in_window(deal: np.ndarray, bits: np.ndarray, pivots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of linked rows; rows are sorted by deal and distance to the first pivot."""
    table = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int8)
    first = table[:, 0]
    rows, found_a, found_b = np.arange(len(bits)), [], []
    step = 1
    while len(rows):
        rows = rows[rows + step < len(bits)]
        near = (deal[rows + step] == deal[rows]) & (first[rows + step] - first[rows] <= max_bits)
        rows = rows[near]
        kept = rows[np.abs(table[rows + step] - table[rows]).max(axis=1, initial=0) <= max_bits]
        kept = kept[np.bitwise_count(bits[kept] ^ bits[kept + step]) <= max_bits]
        found_a.append(kept)
        found_b.append(kept + step)
        step += 1
    return np.concatenate([np.zeros(0, np.int64), *found_a]), np.concatenate([np.zeros(0, np.int64), *found_b])


def _link_batches(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between sorted rows, each as (fingerprint, a fingerprint of its group).
    Only the rows that later ones may link to are kept between batches."""
    deal, bits = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        more = np.stack([batch.column("part").to_numpy(), batch.column("key").to_numpy()], axis=1)
        deal = np.concatenate([deal, more])
        bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
        if not len(bits):
            continue
        starts = np.concatenate([[0], (deal[1:] != deal[:-1]).any(axis=1).cumsum()])
        a, b = _links_in_window(starts, bits, pivots, max_bits)
        least = _least_in_group(a, b, len(bits))
        moved = np.flatnonzero(least != np.arange(len(bits)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bits[moved].view(np.int64)), pa.array(bits[least[moved]].view(np.int64))], ["a", "b"]
        )
        first = np.bitwise_count(bits ^ pivots[0]).astype(np.int64)
        open_rows = (starts == starts[-1]) & (first >= first[-1] - max_bits)
        deal, bits = deal[open_rows], bits[open_rows]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """Links (a, b) that join every two fingerprints of ``distinct`` (column
    ``bits``) with ``max_bits`` or fewer differing bits into one group. Not
    every linked pair is listed, but each is connected through listed ones."""
    table = _pivots(pivots)
    deals = F.explode(
        F.array(*[
            F.struct(F.lit(i).cast("bigint").alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(m)).cast("bigint")).alias("key"))
            for i, m in enumerate(_block_masks(max_bits))
        ])
    )
    dealt = (
        distinct.select("bits", deals.alias("deal"))
        .select("deal.part", "deal.key", "bits")
        .repartition("part", "key")
        .sortWithinPartitions("part", "key", F.bit_count(F.col("bits").bitwiseXOR(F.lit(_signed(int(table[0]))).cast("bigint"))))
    )
    return dealt.mapInArrow(partial(_link_batches, pivots=table, max_bits=max_bits), "a bigint, b bigint").distinct()


def fingerprint_groups(found: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(bits, first_doc, component, component_id) for each distinct fingerprint
    of ``found`` (columns doc_id, bits): the smallest doc_id that has it, the
    smallest fingerprint in its group, which no other group has, and the
    smallest doc_id in its group."""
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits), "a", "b").withColumnRenamed("node", "bits")
    placed = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return placed.join(least, "component").select("bits", "first_doc", "component", "component_id")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, its fingerprint (16 hex digits) and
    component_id, the smallest doc_id that it reaches over links, itself
    included.

    NULL and empty texts have the fingerprint 0 and group with each other.
    Rows with a NULL doc_id are grouped too; a group that has no other id has
    a NULL component_id. Other columns of ``docs`` are not read."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    made = with_fingerprints(own.select("doc_id", "text"), "text", shingle_words)
    found = stored(made.select("row.doc_id", "bits"), "simhash")
    return found.join(fingerprint_groups(found, max_bits).select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest
    doc_id (NULL only if there is no other), and of the smallest row among
    equal ids. Columns are those of ``docs``."""
    made = with_fingerprints(docs, text, shingle_words)
    found = stored(made.select(F.col(f"row.`{doc_id}`").alias("doc_id"), "bits"), "simhash")
    leaders = fingerprint_groups(found, max_bits).where(
        F.col("first_doc").eqNullSafe(F.col("component_id"))
    ).groupBy("component").agg(F.min("bits").alias("bits")).select("bits")
    # The first row of each fingerprint is chosen before the shuffle too, so copies never meet in one task.
    first = Window.partitionBy("bits").orderBy(F.col(f"row.`{doc_id}`").asc_nulls_last(), F.xxhash64("row"))
    chosen = made.withColumn("nth", F.row_number().over(first)).where("nth = 1")
    return chosen.join(leaders, "bits", "left_semi").select("row.*")
