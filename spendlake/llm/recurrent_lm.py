"""Document scores from a small gated recurrent language model.

The probability of a word is factored: first that of its class, then that of
the word within it. The commonest words of the corpus form classes of equal
size and both steps depend on what was read before. All other words fall into
classes by their last letters; their class depends on the context, and within
it a word counts by how often the corpus has it.

Word counts cover the whole training part. The network starts from them and is
then trained in rounds, over which all texts are dealt out: each task trains on
its own share of a round's texts by truncated backpropagation, and the results
are averaged. To score a document
the state is carried across windows, from its first word to its last.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tables import stored

HIDDEN = 16
CLASS_WORDS = 32
WORD_CLASSES = 32
ENDING_CLASSES = 32
MODEL_WORDS = CLASS_WORDS * WORD_CLASSES
CLASSES = WORD_CLASSES + ENDING_CLASSES
#: Words whose counts are sent to every task; counts of the others are joined.
KNOWN_WORDS = 200_000
WINDOW = 64
TRAINING_WINDOW = 20
TRAINING_TEXTS = 768
ROUNDS = 3
STEP = 0.04
SEED = 3
#: Text that a task learns from, and that it scores, at a time.
TRAINING_BYTES = 8_000_000
SCORING_BYTES = 3_000_000
#: Words scored side by side, which keeps the tables of class probabilities small enough for a processor's cache.
SIDE_WORDS = 15_000

#: Logits that differ by less than this have exponentials that single precision can hold.
SAFE_RANGE = 60

#: Stands for the end of a text; no word has white space.
END = b"\n"


def in_training_part(doc_id: Column) -> Column:
    """Whether to learn from this document: six of seven are, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 != 2, F.lit(False))


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def _coded(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of ``texts`` (binary), the number of each text's
    words among them, text after text, and how many each text has: what
    :func:`words_of` gives, for many texts at once."""
    lower = pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string()))
    split = pc.ascii_split_whitespace(lower)
    words = split.flatten()
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    # White space at either end of a text leaves empty words.
    filled = pc.greater(pc.binary_length(words), 0)
    of = of[filled.to_numpy(zero_copy_only=False)]
    found = words.filter(filled).dictionary_encode()
    names = [*found.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False), END]
    codes = np.full(len(of) + len(texts), len(names) - 1, np.int32)
    codes[np.arange(len(of)) + of] = found.indices.to_numpy()
    return names, codes, np.bincount(of, minlength=len(texts)) + 1


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDING_CLASSES


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows with about ``limit`` bytes of text, which bounds what a task holds."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(sizes // limit, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(batch))):
            yield batch.slice(a, b - a)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[bytes] = Counter()
        for text in batch.column(0):
            seen.update(words_of(text.as_py()))
        words = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(_hashes(words)), pa.array(list(map(_ending, words)), pa.int32()), pa.array(list(seen.values()), pa.int64())],
            ["word", "ending", "n"],
        )


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over the one column of ``texts``. Words are named by
    64-bit hashes, which stay distinct far beyond any vocabulary."""
    counted = texts.mapInArrow(_count_batches, "word bigint, ending int, n bigint")
    return stored(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


@dataclass
class Vocabulary:
    """Counts of the commonest words, and of all words together."""

    words: np.ndarray  # hashes, ascending
    counts: np.ndarray
    symbols: np.ndarray  # place among the model's words, or -1
    ending_sizes: np.ndarray  # for each ending, count + 1 of its words that are not the model's, and 1 for new words
    class_sizes: np.ndarray
    model_counts: np.ndarray
    tokens: int
    distinct: int


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Summaries of bounded size of a word-count table."""
    common = counts.orderBy(F.col("n").desc(), "word").limit(KNOWN_WORDS).toPandas()
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    mass, kinds = np.zeros(ENDING_CLASSES), np.zeros(ENDING_CLASSES)
    mass[endings["ending"]], kinds[endings["ending"]] = endings["n"], endings["words"]
    common = common.sort_values(["n", "word"], ascending=[False, True])
    model = common.head(MODEL_WORDS)
    mass -= np.bincount(model["ending"], model["n"], ENDING_CLASSES)
    kinds -= np.bincount(model["ending"], minlength=ENDING_CLASSES)
    model_counts = np.zeros(MODEL_WORDS)
    model_counts[: len(model)] = model["n"]
    symbols = np.full(len(common), -1)
    symbols[: len(model)] = np.arange(len(model))
    order = np.argsort(common["word"].to_numpy())
    return Vocabulary(
        common["word"].to_numpy()[order],
        common["n"].to_numpy()[order],
        symbols[order],
        mass + kinds + 1,
        np.concatenate([model_counts.reshape(WORD_CLASSES, CLASS_WORDS).sum(axis=1), mass]) + 1,
        model_counts,
        int(endings["n"].sum()),
        int(endings["words"].sum()),
    )


Network = dict[str, np.ndarray]


def _shapes() -> dict[str, tuple[int, ...]]:
    gates = 3 * HIDDEN
    return {
        "input": (MODEL_WORDS + ENDING_CLASSES, gates),
        "state": (HIDDEN, gates),
        "classes": (HIDDEN, CLASSES),
        "class_bias": (CLASSES,),
        "words": (WORD_CLASSES, HIDDEN, CLASS_WORDS),
        "word_bias": (WORD_CLASSES, CLASS_WORDS),
    }


def new_network(vocabulary: Vocabulary) -> Network:
    """A network that gives every word its share of the corpus, whatever came before."""
    rng = np.random.default_rng(SEED)
    net = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in _shapes().items()}
    net["classes"] *= 0
    net["words"] *= 0
    net["class_bias"] = np.log(vocabulary.class_sizes).astype(np.float32)
    net["word_bias"] = np.log(vocabulary.model_counts + 1).reshape(WORD_CLASSES, CLASS_WORDS).astype(np.float32)
    return net


def _flat(net: Network) -> np.ndarray:
    return np.concatenate([net[name].ravel() for name in _shapes()])


def _unflat(values: np.ndarray) -> Network:
    net, at = {}, 0
    for name, shape in _shapes().items():
        size = int(np.prod(shape))
        net[name] = values[at : at + size].reshape(shape).astype(np.float32)
        at += size
    return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(net: Network, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading ``symbols``, and what led to it."""
    given, kept = net["input"][symbols], state @ net["state"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
    return new + keep * (state - new), keep, reset, new, kept[:, 2 * HIDDEN :]


def _class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < MODEL_WORDS, symbols // CLASS_WORDS, symbols - MODEL_WORDS + WORD_CLASSES)


def _logits(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Logits of each row of ``states``, less a number that keeps their exponentials in range."""
    # States lie between -1 and 1, so the largest logit of every row lies between these two.
    reach = np.abs(weights).sum(axis=0)
    low, high = (bias - reach).max(), (bias + reach).max()
    if high - low < SAFE_RANGE:
        return states @ weights + (bias - high)
    logits = states @ weights + bias
    return logits - logits.max(axis=1, keepdims=True)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums of short rows, for which a product is several times faster than ``sum``."""
    return values @ np.ones(values.shape[1], values.dtype)


def _log_chances(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The logarithm of each row's probability of its target; ``logits`` are overwritten."""
    aimed = logits[np.arange(len(targets)), targets]
    return aimed - np.log(_row_sums(np.exp(logits, out=logits)))


def _errors(logits: np.ndarray, targets: np.ndarray, scale: float) -> tuple[np.ndarray, float]:
    """Probabilities from ``logits`` (overwritten), less one at each row's target, times ``scale``, and the summed loss."""
    rows = np.arange(len(targets))
    aimed = logits[rows, targets].sum(dtype=np.float64)
    total = _row_sums(np.exp(logits, out=logits))
    logits *= (np.float32(scale) / total)[:, None]
    logits[rows, targets] -= np.float32(scale)
    return logits, float(np.log(total).sum(dtype=np.float64) - aimed)


def _by_class(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each class of model words in ``symbols``, and where its words are."""
    classes = _class_of(symbols)
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(WORD_CLASSES + 1))
    for c in range(WORD_CLASSES):
        if edges[c] < edges[c + 1]:
            yield c, order[edges[c] : edges[c + 1]]


def log_probabilities(net: Network, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probability of each symbol after each state."""
    found = _log_chances(_logits(states, net["classes"], net["class_bias"]), _class_of(symbols))
    for c, rows in _by_class(symbols):
        found[rows] += _log_chances(_logits(states[rows], net["words"][c], net["word_bias"][c]), symbols[rows] % CLASS_WORDS)
    return found


def score_texts(net: Network, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text. ``symbols`` holds all texts one after the
    other, ``sizes`` their lengths. Texts are read side by side in windows; each
    keeps its state from one window to the next."""
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    left, total = sizes[order], np.zeros(len(sizes))
    state = np.zeros((len(sizes), HIDDEN), np.float32)
    at = 0
    while at < sizes.max(initial=0):
        active = int((left > at).sum())
        width = min(WINDOW, int(left[0]) - at, SIDE_WORDS // active + 1)
        inside = at + np.arange(width) < left[:active, None]
        seen = symbols[np.where(inside, starts[:active, None] + at + np.arange(width), 0)]
        states, state = np.empty((width, active, HIDDEN), np.float32), state[:active]
        for t in range(width):
            states[t] = state
            state = _step(net, seen[:, t], state)[0]
        rows = np.nonzero(inside)
        total[:active] += np.bincount(rows[0], log_probabilities(net, states.transpose(1, 0, 2)[inside], seen[inside]), active)
        at += width
    out = np.empty(len(sizes))
    out[order] = total
    return out


def gradients(net: Network, seen: np.ndarray, inside: np.ndarray, state: np.ndarray) -> tuple[Network, np.ndarray, float]:
    """Backpropagation through one window: gradients of the mean loss, the
    state after it, and the loss. ``seen`` has a row for each text; ``inside``
    says which places are part of it."""
    steps, states = [], []
    for t in range(seen.shape[1]):
        states.append(state)
        state, *parts = _step(net, seen[:, t], state)
        steps.append(parts)
    grads = {name: np.zeros_like(value) for name, value in net.items()}
    before, symbols = np.stack(states, axis=1), seen[inside]
    flat, scale = before[inside], 1 / len(symbols)
    error, loss = _errors(_logits(flat, net["classes"], net["class_bias"]), _class_of(symbols), scale)
    grads["classes"], grads["class_bias"] = flat.T @ error, error.sum(axis=0)
    pull = error @ net["classes"].T
    for c, part in _by_class(symbols):
        own = flat[part]
        error, more = _errors(_logits(own, net["words"][c], net["word_bias"][c]), symbols[part] % CLASS_WORDS, scale)
        loss += more
        grads["words"][c], grads["word_bias"][c] = own.T @ error, error.sum(axis=0)
        pull[part] += error @ net["words"][c].T
    at_state = np.zeros_like(before)
    at_state[inside] = pull
    back = np.zeros_like(state)
    given, through = (np.empty((*seen.T.shape, 3 * HIDDEN), np.float32) for _ in range(2))
    from_state = np.ascontiguousarray(net["state"].T)
    for t in range(seen.shape[1] - 1, -1, -1):
        keep, reset, new, kept_new = steps[t]
        to_new = back * (1 - keep) * (1 - new * new)
        given[t, :, :HIDDEN] = back * (states[t] - new) * keep * (1 - keep)
        given[t, :, HIDDEN : 2 * HIDDEN] = to_new * kept_new * reset * (1 - reset)
        given[t, :, 2 * HIDDEN :] = to_new
        through[t] = given[t]
        through[t, :, 2 * HIDDEN :] *= reset
        back = back * keep + through[t] @ from_state + at_state[:, t]
    grads["state"] = np.concatenate(states).T @ through.reshape(-1, 3 * HIDDEN)
    # The input rows of the same symbol, summed for the whole window at once.
    read = seen.T.ravel()
    order = np.argsort(read, kind="stable")
    firsts = np.flatnonzero(np.diff(read[order], prepend=-1))
    grads["input"][read[order[firsts]]] = np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], firsts)
    return grads, state, loss * scale


def train(net: Network, texts: list[np.ndarray], step: float = STEP) -> Network:
    """One pass over ``texts`` (symbols), some side by side, with Adam steps after each window."""
    net = {k: v.copy() for k, v in net.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    done = 0
    order = np.argsort([len(t) for t in texts], kind="stable")
    groups = [order[i : i + TRAINING_TEXTS] for i in range(0, len(order), TRAINING_TEXTS)]
    for g in np.random.default_rng(SEED).permutation(len(groups)):
        sizes = np.array([len(texts[i]) for i in groups[g]])
        starts, flat = np.cumsum(sizes) - sizes, np.concatenate([texts[i] for i in groups[g]])
        state = np.zeros((len(sizes), HIDDEN), np.float32)
        for at in range(0, int(sizes.max()), TRAINING_WINDOW):
            going = sizes > at
            state, starts, sizes = state[going], starts[going], sizes[going]
            places = np.arange(at, min(at + TRAINING_WINDOW, sizes.max()))
            inside = places < sizes[:, None]
            seen = np.where(inside, flat[np.where(inside, starts[:, None] + places, 0)], 0)
            grads, state, _ = gradients(net, seen, inside, state)
            done += 1
            # The end of a few long texts moves the network less than a full window does.
            size = step * (places < sizes[:, None]).sum() / (TRAINING_TEXTS * TRAINING_WINDOW)
            for name, grad in grads.items():
                mean[name] += 0.1 * (grad - mean[name])
                spread[name] += 0.01 * (grad * grad - spread[name])
                net[name] -= size * (mean[name] / (1 - 0.9**done)) / (np.sqrt(spread[name] / (1 - 0.99**done)) + 1e-6)
    return net


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words of ``texts`` in order: hash, count (-1 if not among the
    known words), symbol and ending; and the length of each text."""
    names, every, sizes = _coded(texts)
    hashes, endings = _hashes(names), np.fromiter(map(_ending, names), np.int64, len(names))
    counts, symbols = np.full(len(names), -1), MODEL_WORDS + endings
    if len(vocabulary.words):
        at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
        known = vocabulary.words[at] == hashes
        counts[known] = vocabulary.counts[at[known]]
        in_model = known & (vocabulary.symbols[at] >= 0)
        symbols[in_model] = vocabulary.symbols[at[in_model]]
    return hashes[every], counts[every], symbols[every], endings[every], sizes


def _train_batches(batches: Iterator[pa.RecordBatch], net: Network, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    tokens = 0
    for batch in _slices(batches, "text", TRAINING_BYTES):
        if len(batch):
            _, _, symbols, _, sizes = _encode(batch.column("text"), vocabulary)
            net = train(net, np.split(symbols, np.cumsum(sizes)[:-1]))
            tokens += len(symbols)
    if tokens:
        values = _flat(net)
        yield pa.RecordBatch.from_arrays(
            [pa.array([float(tokens)]), pa.array([values], pa.list_(pa.float32()))], ["tokens", "network"]
        )


def texts_of_round(texts: DataFrame, part: int, rounds: int) -> DataFrame:
    """Those of ``texts`` (columns text and pick) that round ``part`` reads; each is read in one of the ``rounds``."""
    return texts.where(F.pmod("pick", F.lit(rounds)) == part).select("text")


def train_network(texts: DataFrame, vocabulary: Vocabulary, rounds: int) -> Network:
    """The network after ``rounds`` rounds, which read each of ``texts``
    (columns text and pick) once. Each task trains on its part of a round's texts; the results are
    averaged by their number of words. A round without texts changes nothing."""
    net = new_network(vocabulary)
    for part in range(rounds):
        trained = texts_of_round(texts, part, rounds).mapInArrow(partial(_train_batches, net=net, vocabulary=vocabulary), "tokens double, network array<float>")
        summed = trained.select("tokens", F.posexplode("network").alias("place", "value")).groupBy("place")
        # One number for each weight of the network, however many tasks there were.
        mean = summed.agg((F.sum(F.col("tokens") * F.col("value")) / F.sum("tokens")).alias("value")).toPandas()
        if len(mean):
            net = _unflat(mean.sort_values("place")["value"].to_numpy())
    return net


def _score_batches(batches: Iterator[pa.RecordBatch], net: Network, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "text", SCORING_BYTES):
        if not len(batch):
            continue
        hashes, counts, symbols, endings, sizes = _encode(batch.column("text"), vocabulary)
        of = np.repeat(np.arange(len(sizes)), sizes)
        logs = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 1.0), 0)
        outside = symbols >= MODEL_WORDS
        # Words outside the model: their count over that of their ending's class.
        share = np.where(outside, logs - np.log10(vocabulary.ending_sizes[endings]), 0)
        rare = counts < 0
        edges = np.concatenate([[0], np.cumsum(np.bincount(of[rare], minlength=len(sizes)))]).astype(np.int32)
        columns = [
            batch.column("doc_id"),
            pa.array(sizes),
            pa.array(np.bincount(of, counts > 0, len(sizes)).astype(np.int64)),
            pa.array(np.bincount(of, logs, len(sizes))),
            pa.array(score_texts(net, symbols, sizes) / np.log(10) + np.bincount(of, share, len(sizes))),
            pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes[rare])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "logs", "score", "rare"])


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs``: doc_id; held_out, whether it was kept from
    training; n_tokens, its words and the end; n_known, those that training
    texts have; train_tokens, all tokens of those; base_score and score, the
    base-10 logarithms of the text's probability by word counts alone (each
    one more than counted) and by the model.

    A NULL text is read as an empty one, which is just an end. Documents with a
    NULL id are scored but not learnt from. Other columns are not read."""
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    learnt = own.where(in_training_part(F.col("doc_id")))
    counts = word_counts(learnt.select("text"))
    vocabulary = learn_vocabulary(counts)
    net = train_network(learnt.select("text", F.xxhash64("doc_id").alias("pick")), vocabulary, rounds)
    schema = own.select(
        "doc_id",
        *[F.lit(0).cast("bigint").alias(c) for c in ("n_tokens", "n_known")],
        *[F.lit(0.0).alias(c) for c in ("logs", "score")],
        F.array(F.lit(0).cast("bigint")).alias("rare"),
    ).schema
    scored = own.mapInArrow(partial(_score_batches, net=net, vocabulary=vocabulary), schema)
    # Stored with a number for each row, to which the counts of its rarer words are added.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    added = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("known"))
    more, known = F.coalesce("more", F.lit(0.0)), F.coalesce("known", F.lit(0))
    every = F.log10(F.lit(float(vocabulary.tokens + vocabulary.distinct + 1)))
    return scored.join(added, "row", "left").select(
        "doc_id",
        (~in_training_part(F.col("doc_id")) & F.col("doc_id").isNotNull()).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
