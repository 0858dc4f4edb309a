"""Spelling variants of words, found with bidirectional FM-index searches.

Two words are near if one inserted, deleted or replaced character turns one into
the other. That error leaves the first or the second half of the word as it is.
So there are two searches: match the first half exactly, then extend to the
right allowing one error; or match the second half and extend to the left.

An FM-index holds the words one after the other, with a delimiter between, and
gives for any string the interval of suffix ranks that begin with it. Adding a
character at the left narrows the interval in constant time. A bidirectional
index adds a second one over the reversed text, which grows strings to the right.
Each of the two searches extends in one direction only, so a task
builds just the one that its search needs.

Near words share a half, so the vocabulary is dealt out by first and by second
halves. A task indexes some ten thousands of words at once, whole
halves together; no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tables import lower_ascii, stored

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: How many times as frequent as a word its form must be.
FORM_RATIO = 2
#: Words that a task gathers before it builds an index; halves that more words share stay whole.
INDEX_WORDS = 50_000

PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


class FmIndex:
    """Suffix-rank intervals over distinct words, each ended by a delimiter (0).

    Rotations are sorted by doubling the length that is compared. Distinct words
    make all rotations differ, so this ends after about twice the longest word."""

    def __init__(self, words: list[np.ndarray]) -> None:
        self.text = np.concatenate([x for w in words for x in (w, [0])]).astype(np.int64)
        self.size = size = len(self.text)
        self.ends = np.flatnonzero(self.text == 0)
        self.lengths = np.diff(self.ends, prepend=-1) - 1
        ranks, reach = np.unique(self.text, return_inverse=True)[1], 1
        while True:
            pairs = ranks * size + np.roll(ranks, -reach)
            order = np.argsort(pairs, kind="stable")
            ranks = np.empty(size, np.int64)
            ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) > 0)
            if ranks[order[-1]] == size - 1 or reach >= size:
                break
            reach *= 2
        self.suffixes = order
        self.before = self.text[order - 1]
        by_char = np.argsort(self.before, kind="stable")
        #: Character and rank of each rotation's predecessor, sorted: its place here is the rank of that predecessor.
        self.steps = self.before[by_char] * (size + 1) + by_char
        self.previous = np.empty(size, np.int64)
        self.previous[by_char] = np.arange(size)
        self.letters = np.unique(self.text)[1:]

    def extend(self, char: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the strings with ``char`` put before them."""
        key = char * (self.size + 1)
        return np.searchsorted(self.steps, key + low), np.searchsorted(self.steps, key + high)

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All letters that can be put before the strings of these intervals: (which interval, letter, low, high)."""
        wide = high - low > len(self.letters)
        # In a narrow interval look at each rotation, in a wide one try each letter.
        narrow = np.flatnonzero(~wide)
        width = (high - low)[narrow]
        of = np.repeat(narrow, width)
        rank = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width) + low[of]
        char = self.before[rank]
        start, end = self.extend(char, low[of], high[of])
        first = (self.previous[rank] == start) & (char > 0)
        many = np.repeat(np.flatnonzero(wide), len(self.letters))
        tried = np.tile(self.letters, int(wide.sum()))
        tried_start, tried_end = self.extend(tried, low[many], high[many])
        some = tried_start < tried_end
        parts = ((of, many), (char, tried), (start, tried_start), (end, tried_end))
        return tuple(np.concatenate([a[first], b[some]]) for a, b in parts)

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words (by number) that share their last half and differ by one error before it. Pairs can repeat."""
        word = np.arange(len(self.ends))
        done = np.zeros(len(word), np.int64)
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(word))

        def letter(word: np.ndarray, done: np.ndarray) -> np.ndarray:
            """The letter that comes next, read from the end of the word; 0 before its first one."""
            return np.where(done < self.lengths[word], self.text[self.ends[word] - 1 - done], 0)

        while (left := np.flatnonzero(done < self.lengths[word] // 2)).size:
            low[left], high[left] = self.extend(letter(word[left], done[left]), low[left], high[left])
            done[left] += 1
        erring = []
        while len(word):
            of, char, start, end = self.branch(low, high)
            expected = letter(word, done)
            same, inside = char == expected[of], expected > 0
            replaced = ~same & inside[of]
            erring += [
                (word[of], done[of], start, end),
                (word[of][replaced], done[of][replaced] + 1, start[replaced], end[replaced]),
                (word[inside], done[inside] + 1, low[inside], high[inside]),
            ]
            word, done, low, high = word[of][same], done[of][same] + 1, start[same], end[same]
        word, done, low, high = (np.concatenate(x) for x in zip(*erring))
        found = []
        while len(word):
            # Before the first letter comes the delimiter of the word before, which ends the match.
            whole = done == self.lengths[word]
            low, high = self.extend(letter(word, done), low, high)
            alive = low < high
            found.append((word[whole & alive], self.suffixes[low[whole & alive]]))
            word, done, low, high = (x[alive & ~whole] for x in (word, done + 1, low, high))
        word, delimiter = (np.concatenate(x) for x in zip(*found))
        return word, (np.searchsorted(self.ends, delimiter) + 1) % len(self.ends)


def near_pairs(words: list[str], last_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of distinct ``words`` that differ by one error outside their last (or else first) half."""
    points = [np.frombuffer(w.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1 for w in words]
    word, near = FmIndex(points if last_half else [p[::-1] for p in points]).near()
    return np.divmod(np.unique(word * len(words) + near), len(words))


def _pair_batches(batches: Iterator[pa.RecordBatch], index_words: int) -> Iterator[pa.RecordBatch]:
    """Near words among rows sorted by last_half and half, where those of one half stay together."""

    def searched(counts: dict[str, int], last_half: bool) -> Iterator[pa.RecordBatch]:
        words = pa.array(counts, pa.string())
        word, near = near_pairs(list(counts), last_half)
        n = pa.array(counts.values(), pa.int64())
        for at in range(0, len(word), 10_000):
            a, b = pa.array(word[at : at + 10_000]), pa.array(near[at : at + 10_000])
            yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), n.take(b)], schema=PAIRS)

    rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("last_half", "half", "word", "n"))) for b in batches)
    for last_half, side in groupby(rows, key=lambda r: r[0]):
        held: dict[str, int] = {}
        for _, sharing in groupby(side, key=lambda r: r[1]):
            if len(held) >= index_words:
                yield from searched(held, last_half)
                held = {}
            held |= {word: n for _, _, word, n in sharing}
        yield from searched(held, last_half)


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n; no word twice) that are one error apart, both ways."""
    length = F.char_length("word")
    # Of two near words the longer one has as many letters as this one, or one more.
    halves = [F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int")]
    keys = F.array_distinct(
        F.array(
            *[F.struct(F.lit(False).alias("last_half"), F.substring("word", F.lit(1), h).alias("half")) for h in halves],
            *[F.struct(F.lit(True).alias("last_half"), F.substring("word", length - h + 1, h).alias("half")) for h in halves],
        )
    )
    rows = vocabulary.select("word", "n", F.explode(keys).alias("key")).select("key.last_half", "key.half", "word", "n")
    # A set number of tasks: the rows are few, but searching them takes long.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(tasks, "last_half", "half").sortWithinPartitions("last_half", "half")
    return dealt.mapInArrow(lambda b: _pair_batches(b, index_words), "word string, near string, near_n bigint").distinct()


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) for each run of letters in ``docs``, A-Z lower-cased. NULL texts have none."""
    runs = F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"({WORD})")))
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), runs.alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where the forms lead in the end. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left"), "spelling-roots")
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(
    words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, index_words: int = INDEX_WORDS
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different word of ``words``
    (column ``word``, a row for each occurrence) that is long and frequent enough.

    n counts its occurrences and n_near the words near to it. Its form is the
    most frequent near word, if that is at least twice as frequent as the word itself; of several the
    first in code-point order. The root is where the forms lead from there,
    or the word itself. NULL words are left out, other columns are not read."""
    if least_length < 2:
        raise ValueError("words of one letter have no halves")
    long_enough = words.where(F.char_length("word") >= least_length)
    counted = long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    vocabulary = stored(counted, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(vocabulary, index_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
