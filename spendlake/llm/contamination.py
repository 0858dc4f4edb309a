"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over consecutive words that hashes some
positions and ignores the others, so a passage in which a few words were
replaced still shares seeds with the original. Seeds of the training texts are
joined with those of the benchmark items. Each hit fixes how the item lies
over the document; the words around it are then compared position by
position, and the document counts as contaminated if a long enough stretch
agrees well enough. The masks depend on the length of the stretch and on how
many of its words may differ, so that wherever these stand, some seed has none
of them.

The benchmark is sent to the documents in blocks of bounded size, so texts are
never shuffled, whatever the size of either side. Long items are cut into pieces that
overlap, so that each stretch lies in one of them whole. A seed names its piece, and the
words of a piece are sent once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tables import stored

#: Word offsets that seeds hash, by the length of a stretch and how many of its words may differ:
#: wherever these stand, one of the masks fits in somewhere without touching them.
MASKS = {
    (13, 2): ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8)),
    (12, 2): ((0, 1, 3, 4, 5), (0, 1, 3, 6, 7)),
    (11, 2): ((0, 1, 3, 5, 6), (0, 1, 2, 5, 6)),
    (10, 2): ((0, 1, 2, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 6)),
    (9, 1): ((0, 2, 3, 5, 6),),
    (8, 1): ((0, 1, 2, 4, 5), (0, 1, 3, 4, 5)),
    (7, 1): ((0, 1, 3, 4),),
    (6, 1): ((0, 1, 2, 3), (0, 1, 3, 4)),
    (5, 1): ((0, 1, 2), (0, 1, 3)),
}
WINDOW_WORDS = 13
SIMILARITY = 0.8
#: Words of benchmark items that are sent to the documents at once, some 200 bytes each with their seeds.
BLOCK_WORDS = 400_000
#: Stretches that begin in one piece of an item.
PIECE_STRETCHES = 50
#: Items with fewer words can be everyday phrases, and documents aren't dropped for them.
LEAST_WORDS = 5

WORD_GAP = r"[^\p{L}\p{N}]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text`` in order: lower-cased runs of letters and digits."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks_for(length: int, similarity: float) -> tuple[tuple[int, ...], ...]:
    """Masks that find every stretch of ``length`` words of which a share of ``similarity`` is the same."""
    differing = next(n for n in range(length, -1, -1) if (length - n) / length >= similarity)
    # Differing words cut the others into one run more than there are of them; the longest has this many words at least.
    run = max(1, -(-(length - differing) // (differing + 1)))
    return MASKS.get((length, differing), (tuple(range(run)),))


def _seeds(words: str, masks: dict[tuple[int, ...], Column]) -> Column:
    """For each mask and each place it fits, in order, its hash; none where the mask's condition is false."""

    def of_mask(mask: tuple[int, ...], used: Column) -> Column:
        starts = F.when(used, F.greatest(F.size(words) - F.lit(mask[-1]), F.lit(0))).otherwise(0)
        return F.transform(
            F.slice(F.col(words), F.lit(1), starts),
            lambda _, i: F.xxhash64(F.lit(" ".join(map(str, mask))), *[F.get(F.col(words), i + F.lit(k)) for k in mask]),
        )

    return F.array(*[of_mask(mask, used) for mask, used in masks.items()])


def _seed_rows(df: DataFrame, masks: dict[tuple[int, ...], Column], *keep: str) -> DataFrame:
    """A row for each seed: ``keep``, its place in the words, and its hash."""
    # The outer forms add no filter on the seeds, which would compute them once more.
    made = df.withColumn("seeds", _seeds("words", masks)).select(*keep, F.explode_outer("seeds").alias("of_mask"))
    return made.select(*keep, F.posexplode_outer("of_mask").alias("place", "seed"))


def _best_agreement(doc: str, item: str, shift: Column, window: int) -> Column:
    """The largest share of equal words in any ``window`` consecutive words of
    the item (all, if it is shorter), laid over the document at ``shift``."""
    length = F.least(F.size(item), F.lit(window))

    def equal(i: Column) -> Column:
        at = i + shift
        same = F.get(F.col(doc), at) == F.get(F.col(item), i)
        return F.when((i >= 0) & (at >= 0) & same, 1).otherwise(0)

    # As the window moves on by a word, one comparison enters it and one leaves.
    changes = F.transform(F.col(item), lambda _, i: equal(i) - equal(i - length))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def move(state: Column, change: Column) -> Column:
        now = state["now"] + change
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    return F.aggregate(changes, start, move, lambda s: s["best"]) / length


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    similarity: float = SIMILARITY,
    block_words: int = BLOCK_WORDS,
    least_words: int = 1,
) -> DataFrame:
    """(doc_id, item_id, overlap) for every document that holds a stretch of a
    benchmark item: ``window`` words, or the whole item if it has fewer, of
    which a share of ``similarity`` or more is the same in the same place.
    ``overlap`` is the largest such share. Items of fewer than ``least_words`` words are left out.

    Texts that are NULL or have no words match nothing. Repeated ids are taken
    as one document or item. Other columns are not read."""
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), word_hashes(F.col(f"`{text}`")).alias("words"))
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), word_hashes(F.col(f"`{item_text}`")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_STRETCHES))
    pieces = stored(
        items.where((F.size("words") > 0) & (F.size("words") >= least_words))
        .select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at + 1, window + PIECE_STRETCHES - 1))).alias("item_words"))
        .groupBy("item_words")
        .agg(F.collect_set(F.struct("item_id")).alias("items"))
        .withColumn("piece", F.monotonically_increasing_id()),
        "benchmark-words",
    )
    stretch = F.least(F.size("item_words"), F.lit(window))
    sizes = pieces.groupBy(stretch.alias("stretch")).agg(F.sum(F.size("item_words")).alias("words")).collect()
    blocks = -(-(sum(r.words for r in sizes) or 1) // block_words)
    # Documents are read by the masks that some item needs, and each item by its own.
    lengths: dict[tuple[int, ...], list[int]] = {}
    for length in sorted(r.stretch for r in sizes) or [window]:
        for mask in masks_for(length, similarity):
            lengths.setdefault(mask, []).append(length)
    of_items = {mask: stretch.isin(fitting) for mask, fitting in lengths.items()}
    of_docs = {mask: F.lit(True) for mask in lengths}
    found = []
    for block in range(blocks):
        part = pieces.where(F.pmod(F.xxhash64("item_words"), F.lit(blocks)) == block)
        seeds = _seed_rows(part.withColumn("words", F.col("item_words")), of_items, "piece")
        index = seeds.groupBy("seed").agg(F.collect_set(F.struct("piece", F.col("place").alias("item_place"))).alias("places"))
        hits = (
            _seed_rows(own, of_docs, "doc_id", "words")
            .join(F.broadcast(index), "seed")
            .select("doc_id", "words", "place", F.explode("places").alias("hit"))
            .select("doc_id", "words", "hit.piece", (F.col("place") - F.col("hit.item_place")).alias("shift"))
            .join(F.broadcast(part), "piece")
        )
        found.append(
            hits.withColumn("overlap", _best_agreement("words", "item_words", F.col("shift"), window))
            .where(F.col("overlap") >= similarity)
            .select("doc_id", F.explode("items").alias("item"), "overlap")
            .select("doc_id", "item.item_id", "overlap")
        )
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_overlaps` finds.
    Items of fewer than five words, such as "yes", drop nothing. Rows without an id are matched by their text."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    named = docs.select(
        row.alias("row"),
        F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(f"`{text}`").alias("hash")).alias("key"),
        F.col(f"`{text}`").alias("body"),
    )
    found = benchmark_overlaps(named, benchmark, "key", "body", **{"least_words": LEAST_WORDS} | options).select(F.col("doc_id").alias("found")).distinct()
    same = F.col("key.id").eqNullSafe(F.col("found.id")) & F.col("key.hash").eqNullSafe(F.col("found.hash"))
    return named.join(stored(found, "contaminated"), same, "left_anti").select("row.*")
