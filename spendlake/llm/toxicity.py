"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the stems of its longer words, so
new endings of a known insult are seen too. Besides a weight for each term the
machine learns a short vector for each; the product of two terms' vectors is
the weight of their meeting in one text. It so learns that an insult weighs
more beside a mention of a group, which a sum of single weights can't express.

The machine is fitted on a bounded sample of labelled texts; every text is
then scored where it is read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tables import packed_rows

BUCKETS = 1 << 18
FACTORS = 4
STEM_CHARS = 5
MIN_TEXTS = 4
#: Standard errors of evidence that a term needs to count at all.
CHANCE = 3.0
STEPS = 6_000
STEP_TEXTS = 64
#: Labelled texts that the machine is fitted on at most.
SAMPLE_TEXTS = 20_000
THRESHOLD = 0.7
SEED = 7

_WORD = re.compile(r"[^\W\d_]+")


def term_buckets(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of the terms of ``text``."""
    words = set(_WORD.findall((text or "").lower()))
    stems = {w[:STEM_CHARS] + "*" for w in words if len(w) > STEM_CHARS}
    hashes = [zlib.crc32(w.encode("utf-8", "replace")) for w in words | stems]
    return np.unique(np.array(hashes, np.int64) % BUCKETS)


@dataclass
class FactorizationMachine:
    """Weights of single terms and vectors of term pairs, for 0/1 inputs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its vectors. ``terms`` holds
        the buckets of all texts, text i from ``starts[i]`` on; each has one at least."""
        v = self.vectors[terms]
        total = np.add.reduceat(v, starts)
        squares = np.add.reduceat((v * v).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[terms], starts) + 0.5 * ((total**2).sum(axis=1) - squares), total

    def score(self, terms: np.ndarray) -> float:
        """Probability that a text with these buckets is toxic."""
        odds = self.bias
        if len(terms):
            odds = float(self.raw(terms, np.zeros(1, np.int64))[0][0])
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How surely each bucket's terms tell the classes apart: the log-odds ratio
    of its occurrence in standard errors, less what chance alone gives to many
    terms; 0 for terms of fewer than ``MIN_TEXTS`` texts."""
    toxic = [t for t, y in zip(texts, labels) if y]
    clean = [t for t, y in zip(texts, labels) if not y]
    a, b = (np.bincount(np.concatenate(part), minlength=BUCKETS) for part in (toxic, clean))
    ratio = np.log((a + 0.5) / (len(toxic) - a + 0.5)) - np.log((b + 0.5) / (len(clean) - b + 0.5))
    error = np.sqrt(1 / (a + 0.5) + 1 / (len(toxic) - a + 0.5) + 1 / (b + 0.5) + 1 / (len(clean) - b + 0.5))
    return np.where(a + b >= MIN_TEXTS, np.maximum(np.abs(ratio) / error - CHANCE, 0), 0)


def fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, factors: int = FACTORS) -> FactorizationMachine:
    """Fit by stochastic gradient descent with a step for each weight (AdaGrad).
    Steps are in proportion to a term's :func:`evidence`, so few labels are not
    spent on learning chance words by heart. With one class only, or no text,
    every score is the share of toxic texts."""
    rng = np.random.default_rng(SEED)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(BUCKETS), np.zeros((BUCKETS, factors)))
    if len(set(labels.tolist())) < 2:
        return model
    trust = evidence(texts, labels)
    known = trust > 0
    model.vectors[known] = rng.normal(0, 0.01, (int(known.sum()), factors))
    # A text without known terms gets one that never has weight: it still tells how common toxic texts are.
    nothing = np.flatnonzero(~known)[:1]
    kept = [t[known[t]] if known[t].any() else nothing for t in texts]
    seen_w, seen_v, seen_b = np.full(BUCKETS, 1e-2), np.full((BUCKETS, factors), 1e-1), 1e-2
    parts = max(1, len(kept) // STEP_TEXTS)
    for _ in range(-(-steps // parts)):
        for part in np.array_split(rng.permutation(len(kept)), parts):
            sizes = np.array([len(kept[i]) for i in part])
            terms, starts = np.concatenate([kept[i] for i in part]), np.concatenate([[0], sizes.cumsum()[:-1]])
            odds, total = model.raw(terms, starts)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[part]) / len(part)
            each = np.repeat(error, sizes)
            touched, where = np.unique(terms, return_inverse=True)
            grad_w = np.bincount(where, each, len(touched)) + 1e-5 * model.weights[touched]
            pull = each[:, None] * (np.repeat(total, sizes, axis=0) - model.vectors[terms])
            grad_v = np.stack([np.bincount(where, pull[:, f], len(touched)) for f in range(factors)], axis=1)
            grad_v += 1e-4 * model.vectors[touched]
            seen_w[touched] += grad_w**2
            seen_v[touched] += grad_v**2
            seen_b += error.sum() ** 2
            model.weights[touched] -= 0.1 * trust[touched] * grad_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= 0.01 * trust[touched, None] * grad_v / np.sqrt(seen_v[touched])
            model.bias -= 0.2 * error.sum() / np.sqrt(seen_b)
    return model


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [term_buckets(t.as_py()).astype(np.int32).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), batch.column("toxic")], ["terms", "toxic"])


def in_training_part(doc_id: Column) -> Column:
    """Whether labels of this document may be learnt from: two of three may, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 != 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE_TEXTS) -> FactorizationMachine:
    """Fit on ``sample`` texts at most, chosen by a hash of the id from those
    of ``labels`` (doc_id, toxic 0/1) in the training part. Labels that are
    NULL, or of documents that aren't there, are left out."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & in_training_part(F.col("doc_id")))
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic")
        .limit(sample)
    )
    # The sample has ``sample`` rows of two numbers at most, so it always fits a broadcast.
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic")
    rows = found.mapInArrow(_term_batches, "terms binary, toxic int").toArrow()
    terms = [np.frombuffer(t.as_py(), np.int32).astype(np.int64) for t in rows.column("terms")]
    order = sorted(range(len(terms)), key=lambda i: terms[i].tobytes())  # rows arrive in any order
    toxic = rows.column("toxic").to_numpy().astype(np.float64)
    return fit([terms[i] for i in order], toxic[order])


def _score_batches(batches: Iterator[pa.RecordBatch], model: FactorizationMachine, place: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row")
        scores = [model.score(term_buckets(t.as_py())) for t in rows.field(place)]
        yield pa.RecordBatch.from_arrays([rows, pa.array(scores, pa.float64())], ["row", "score"])


def with_scores(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """(row, score) for each row of ``docs``: the row as a struct and the
    probability that its text is toxic. NULL and empty texts get the score of
    a text without terms."""
    packed, place = packed_rows(docs, text)
    schema = packed.select("row", F.lit(0.0).alias("score")).schema
    return packed.mapInArrow(partial(_score_batches, model=model, place=place), schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``:
    held_out says that its label was not learnt from; predicted is 1 from a
    score of ``threshold`` on. Other columns are not read."""
    model = learn(docs, labels, doc_id, text)
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return with_scores(own, model).select(
        "row.doc_id",
        (~in_training_part(F.col("row.doc_id")) & F.col("row.doc_id").isNotNull()).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    return with_scores(docs, learn(docs, labels, doc_id, text), text).where(F.col("score") < threshold).select("row.*")
