import random
from collections import Counter

import pytest

from spendlake.llm.spelling import group_variants, near_pairs, near_words, word_runs


def one_error(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts):
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("letters, lengths", [("ab", (2, 7)), ("abcé", (5, 6)), ("abcdefghijklmnopqrstuvwxyzß", (2, 4))])
def test_each_search_finds_what_shares_its_half(letters, lengths):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(250)})
    found = {last: {(words[a], words[b]) for a, b in zip(*near_pairs(words, last))} for last in (True, False)}
    near = {(a, b) for a in words for b in words if one_error(a, b)}
    assert found[True] | found[False] == near
    for a, b in near:
        half = len(a) // 2
        if a[-half:] == b[-half:] and one_error(a[:-half], b[:-half]):
            assert (a, b) in found[True]
        if a[:half] == b[:half] and one_error(a[half:], b[half:]):
            assert (a, b) in found[False]


@pytest.mark.parametrize("index_words", [1, 40, 10_000])
def test_near_words_equal_brute_force(spark, index_words):
    rng = random.Random(11)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(4, 8))) for _ in range(300)})
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint"), index_words)
    expected = {(a, b, i) for a in words for i, b in enumerate(words) if one_error(a, b)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_forms_and_roots_equal_brute_force(spark):
    rng = random.Random(2)
    # A chain of ever more frequent words, ties, a word that all others are near to, and words too short or rare.
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "tiesx": 3, "tiesé": 7, "tiesa": 7, "x" * 3_000: 3, "x" * 3_001: 8}
    counts |= {"".join(rng.choices("rst", k=rng.randint(5, 7))): rng.randint(3, 30) for _ in range(150)}
    rare = {"bbbba": 2, "four": 50}
    rows = [(w, "x") for w, n in (counts | rare).items() for _ in range(n)] + [(None, "x")] * 5
    rng.shuffle(rows)
    found = [tuple(r) for r in group_variants(spark.createDataFrame(rows, "word string, form string")).collect()]
    assert len(found) == len(counts) and set(found) == brute(counts)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Über-ÀB's c3d"), (2, None), (3, ""), (None, "ŁódŹ")], "doc_id bigint, text string")
    assert Counter(map(tuple, word_runs(docs).collect())) == Counter(
        [(1, "Über"), (1, "Àb"), (1, "s"), (1, "c"), (1, "d"), (None, "ód")]
    )


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []
