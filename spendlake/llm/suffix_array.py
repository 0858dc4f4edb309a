"""Suffix arrays of byte strings by induced sorting, on whole numpy arrays.

Every position is classified: its suffix is smaller or larger than the next
one. Sorting only the leftmost smaller ones of each run is enough, as their
order induces that of all others in two linear sweeps over the character
buckets. The substrings between those positions are sorted by the same sweeps
and named by rank; where names repeat, pairs of names are ranked again, which
doubles their reach each time.

Order is needed only to a fixed depth here, so suffixes that agree that far
may come in any order.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last counts as smaller."""
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    ends = change[np.searchsorted(change, np.arange(n))]
    grows = np.append(text[1:] > text[:-1], True)
    return grows[ends]


def _sweep(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort all suffixes given an order of the leftmost smaller ones."""
    heads = np.cumsum(sizes) - sizes
    ends = heads + sizes
    given_first = text[leftmost]
    larger = np.bincount(text[~smaller], minlength=len(sizes))
    found = np.empty(len(text), np.int64)

    def put(order: np.ndarray, at: np.ndarray, step: int) -> None:
        """Hand each suffix to the next free place of its bucket, in order."""
        chars = text[order]
        by_char = np.argsort(chars, kind="stable")
        chars = chars[by_char]
        nth = np.arange(len(chars)) - np.searchsorted(chars, chars)
        found[at[chars] + step * nth] = order[by_char]
        at += step * np.bincount(chars, minlength=len(at))

    starts = np.searchsorted(given_first, np.arange(len(sizes) + 1))
    at = heads.copy()
    for c in np.flatnonzero(sizes):
        done = heads[c]
        while done < at[c]:  # suffixes of this bucket can add more to it
            wave, done = found[done : at[c]], at[c]
            before = wave[wave > 0] - 1
            put(before[~smaller[before]], at, 1)
        before = leftmost[starts[c] : starts[c + 1]]
        before = before[before > 0] - 1
        put(before[~smaller[before]], at, 1)
    at = ends - 1
    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c] - 1
        while done > at[c]:
            wave, done = found[at[c] + 1 : done + 1][::-1], at[c]
            before = wave[wave > 0] - 1
            put(before[smaller[before]], at, -1)
        before = found[heads[c] : heads[c] + larger[c]][::-1]
        before = before[before > 0] - 1
        put(before[smaller[before]], at, -1)
        if c == text[-1]:
            # The last suffix has no successor to induce it; it is the smallest.
            found[heads[c]] = len(text) - 1
            before = np.array([len(text) - 2]) if len(text) > 1 else np.zeros(0, np.int64)
            put(before[smaller[before]], at, -1)
    return found


def _names(text: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each of ``places`` to the next, equal ones alike; ``order`` sorts them."""
    lengths = np.diff(np.append(places, len(text) - 1)) + 1
    length = np.zeros(len(text), np.int64)
    length[places] = lengths
    a, b = order[:-1], order[1:]
    differs = length[a] != length[b]
    left = np.flatnonzero(~differs)
    step = 0
    while len(left):
        left = left[length[a[left]] > step]
        unequal = text[a[left] + step] != text[b[left] + step]
        differs[left[unequal]] = True
        left = left[~unequal]
        step += 1
    ranks = np.zeros(len(text), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(differs)])
    return ranks[places]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, as far as their
    first ``depth`` characters tell. ``text`` holds small whole numbers and ends
    in a 0 that occurs nowhere else."""
    text = text.astype(np.int64)
    smaller = _smaller(text)
    sizes = np.bincount(text)
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(places):
        places = np.array([len(text) - 1])
    first = places[np.argsort(text[places], kind="stable")]
    is_place = np.zeros(len(text), bool)
    is_place[places] = True
    swept = _sweep(text, smaller, first, sizes)
    ranks = _names(text, places, swept[is_place[swept]])
    reach = 1
    # Each substring is two characters long at least.
    while 2 * reach < depth and ranks.max() + 1 < len(ranks):
        ahead = np.append(ranks[reach:], np.full(min(reach, len(ranks)), -1)) + 1
        pairs = ranks * (len(ranks) + 1) + ahead[: len(ranks)]
        order = np.argsort(pairs)
        ranks[order] = np.cumsum(np.append(False, np.diff(pairs[order]) > 0))
        reach *= 2
    return _sweep(text, smaller, places[np.argsort(ranks, kind="stable")], sizes)


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each position of the bytes ``text``, in text order, how many bytes
    its suffix shares with the one before it in ``suffixes``, up to ``depth``."""
    padded = np.append(text.astype(np.uint8), np.zeros(depth + 8, np.uint8))
    eights = np.ndarray(len(padded) - 7, "<u8", padded.tobytes(), strides=(1,))
    before = np.empty(len(text), np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = -1
    shared = np.zeros(len(text), np.int64)
    left = np.flatnonzero(before >= 0)
    for at in range(0, depth, 8):
        unequal = eights[left + at] ^ eights[before[left] + at]
        lowest = unequal & (~unequal + np.uint64(1))
        shared[left] += np.where(unequal == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        left = left[unequal == 0]
    return np.minimum(shared, depth)
