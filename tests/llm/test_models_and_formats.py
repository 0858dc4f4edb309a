"""Language model, vector search, mixing and chat format on small made-up rows."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlake.llm import chat, mixing, neighbours
from spendlake.llm import recurrent_lm as lm
from spendlake.llm.template import TemplateError, compile_template


def test_words_of_many_texts_equal_those_of_each():
    rng = np.random.default_rng(5)
    parts = [b"a", b"B", b" ", b"\t", b"\x0b", b"\x0c", b"\r", b"\n", b"\x1c", b"\x00", b"\xff", "É".encode(), "\u00a0".encode()]
    texts = [None, b"", *[b"".join(parts[i] for i in rng.integers(0, len(parts), n)) for n in rng.integers(0, 12, 300)]]
    names, codes, sizes = lm._coded(pa.array([b"x", *texts], pa.binary()).slice(1))
    words = list(map(lm.words_of, texts))
    assert [names[c] for c in codes] == [w for each in words for w in each]
    assert sizes.tolist() == list(map(len, words)) and len(set(names)) == len(names)


@pytest.mark.parametrize("spread", [1, 100])
def test_chances_are_those_of_a_softmax(spread):
    rng = np.random.default_rng(6)
    states = rng.uniform(-1, 1, (50, lm.HIDDEN)).astype(np.float32)
    weights, bias = (rng.normal(0, spread, shape).astype(np.float32) for shape in ((lm.HIDDEN, 9), 9))
    targets = rng.integers(0, 9, 50)
    exact = states.astype(float) @ weights + bias
    want = exact - np.logaddexp.reduce(exact, axis=1, keepdims=True)
    np.testing.assert_allclose(lm._log_chances(lm._logits(states, weights, bias), targets), want[np.arange(50), targets], rtol=1e-3, atol=1e-3)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    empty = np.zeros(0)
    start = lm.new_network(lm.Vocabulary(empty, empty, empty, np.ones(lm.ENDING_CLASSES), np.ones(lm.CLASSES), np.zeros(lm.MODEL_WORDS), 0, 0))
    net = {k: v + rng.normal(0, 0.3, v.shape) for k, v in start.items()}
    seen = rng.integers(0, lm.MODEL_WORDS + lm.ENDING_CLASSES, (3, 7))
    inside, state = np.arange(7) < np.array([7, 5, 3])[:, None], np.zeros((3, lm.HIDDEN))
    grads, _, _ = lm.gradients(net, seen, inside, state)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-5, -2e-5):
            net[name][at] += step
            losses.append(lm.gradients(net, seen, inside, state)[2])
        net[name][at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grad[at], rel=1e-3)


def test_document_scores(spark, monkeypatch):
    """Counts and base scores against plain Python."""
    monkeypatch.setattr(lm, "KNOWN_WORDS", 100)  # so that counts of some words are joined
    rng = np.random.default_rng(3)
    speech = [[f"{c}{i}" for i in range(60)] for c in "xy"]
    texts = [None, "", "\x0b New WORDS only", "x1 " * 5_000] + [" ".join(rng.choice(speech[i % 2], rng.integers(5, 90))) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x1", 1)], "doc_id bigint, text string, score int")
    got = {r.doc_id: r for r in lm.score_documents(docs, rounds=4).collect()}
    held_out = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    seen = Counter(w for i, t in enumerate(texts) if i not in held_out for w in lm.words_of((t or "").encode()))
    total, distinct = sum(seen.values()), len(seen)
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        words, r = lm.words_of((text or "").encode()), got[i]
        base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_every_training_text_is_read_once(spark, monkeypatch):
    read = []
    deal = lm.texts_of_round
    monkeypatch.setattr(lm, "texts_of_round", lambda *args: read.append(deal(*args)) or read[-1])
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id bigint, text string")
    lm.score_documents(docs)
    learnt = [f"text {i}" for i in range(200) if zlib.crc32(str(i).encode()) % 7 != 2]
    assert sorted(bytes(r.text).decode() for part in read for r in part.collect()) == sorted(learnt)


def test_training_learns_from_context(monkeypatch):
    """Texts of two made-up languages: the model must notice which one it reads."""
    monkeypatch.setattr(lm, "TRAINING_TEXTS", 8)
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 60, rng.integers(20, 90)) + 200 * (i % 2) for i in range(500)]
    used = np.zeros(lm.MODEL_WORDS)
    used[:60] = used[200:260] = 100
    classes = np.append(used.reshape(lm.WORD_CLASSES, -1).sum(axis=1), np.zeros(lm.ENDING_CLASSES)) + 1
    empty = np.zeros(0)
    start = lm.new_network(lm.Vocabulary(empty, empty, empty, np.ones(lm.ENDING_CLASSES), classes, used, 0, 0))
    new, sizes = np.concatenate(texts[400:]), np.array([len(t) for t in texts[400:]])
    before = lm.score_texts(start, new, sizes).sum()
    after = lm.score_texts(lm.train(start, texts[:400]), new, sizes).sum()
    assert after / len(new) > before / len(new) + 0.5  # of log(2) that knowing the language gives


def test_state_is_carried_across_windows(monkeypatch):
    rng = np.random.default_rng(3)
    net = {k: rng.normal(0, 0.5, s).astype(np.float32) for k, s in lm._shapes().items()}
    symbols, sizes = rng.integers(0, 1_000, 700), np.array([300, 1, 150, 249])
    whole = lm.score_texts(net, symbols, sizes)
    monkeypatch.setattr(lm, "WINDOW", 1_000)
    assert np.allclose(whole, lm.score_texts(net, symbols, sizes), rtol=1e-5)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(12, 16))
    vectors = [(i, (middles[i % 12] + rng.normal(size=16) * 0.4).tolist()) for i in range(900)]
    vectors += [(900 + i, vectors[0][1]) for i in range(40)]  # one very common vector
    odd = [(2_000, None), (2_050, [0.0] * 16), (2_100, [float("nan")] * 16), (2_150, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id bigint, embedding array<double>, rank string")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0"), shard_vectors=300, query_block=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = np.array([v for _, v in vectors]) / np.linalg.norm([v for _, v in vectors], axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 940, 50))
    hits = 0
    for query, near in found.items():
        alike = np.round(unit @ unit[query], 12)
        alike[query] = -2
        best = np.lexsort((np.arange(len(alike)), -alike))[:5]
        assert [s for _, s in near] == sorted((s for _, s in near), reverse=True) and len(near) == 5
        assert all(s == pytest.approx(alike[i]) for i, s in near)
        hits += len({i for i, _ in near} & set(best.tolist()))
    assert hits >= 0.95 * 5 * len(found)
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0
    assert neighbours.nearest_vectors(table, table.limit(0)).count() == 0


def test_vectors_of_several_lengths_and_repeated_queries(spark):
    rows = [(i, [float(i % 7 + 1), float(i % 5), 1.0][: 2 + i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    asked = spark.createDataFrame([(0, [1.0, 0.0]), (0, [5.0, 5.0]), (1, [2.0, 1.0, 1.0]), (2, [1.0] * 4)], table.schema)
    found = neighbours.nearest_vectors(table, asked, nearest=3, shard_vectors=10, query_block=1).collect()
    want = []
    for query, vector in ((0, [1.0, 0.0]), (1, [2.0, 1.0, 1.0])):
        same = [(i, np.array(v)) for i, v in rows if len(v) == len(vector) and i != query]
        scores = [(-round(float(v @ vector / np.linalg.norm(v) / np.linalg.norm(vector)), 12), i) for i, v in same]
        want += [(query, rank, i) for rank, (_, i) in enumerate(sorted(scores)[:3], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == want


def test_mixing_reaches_its_targets(spark):
    rows = [(i, "text", s, "x") for i, s in enumerate(["big"] * 6_000 + ["small"] * 1_500 + [None] * 500)]
    docs = spark.createDataFrame(rows + [(None, None, "big", "x")], "doc_id bigint, text string, source string, replica string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "replica_"]
    got = [(r.doc_id, r.source, r.replica_) for r in mixed.collect()]
    assert sorted(got, key=str) == sorted(((r.doc_id, r.source, r.replica_) for r in mixing.mix_sources(docs.repartition(5), weights).collect()), key=str)
    sources = Counter(s for _, s, _ in got)
    assert set(sources) == {"big", "small"} and all(abs(n - 4_000) < 300 for n in sources.values())
    copies = Counter(i for i, s, _ in got if s == "small")
    rate = 8_000 / 2 / 1_500
    for k in range(6):  # shares of a Poisson distribution
        share = sum(copies[i] == k for i in range(6_000, 7_500)) / 1_500
        assert abs(share - math.exp(-rate) * rate**k / math.factorial(k)) < 0.04
    assert [i for i, *_ in got[:200]] != sorted(i for i, *_ in got[:200])
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_copies_are_those_of_the_inverted_distribution(spark):
    means = {"rare": 0.2, "plain": 1.0, "often": 7.5}
    rows = [(i, "text", s) for i, s in enumerate([*means] * 150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rates = spark.createDataFrame(list(means.items()), "source string, rate double")
    got = Counter(r.doc_id for r in mixing.replicate(docs, rates, seed=5).collect())
    drawn = docs.select("doc_id", "source", F.xxhash64(F.lit(5), "doc_id").alias("hash")).collect()
    for r in drawn:
        at, mean, count, total = (r.hash % 2**64 >> 11) / 2**53, means[r.source], 0, math.exp(-means[r.source])
        while total <= at:
            count += 1
            total += math.exp(-mean) * mean**count / math.factorial(count)
        assert got[r.doc_id] == count


def test_poisson_steps_for_large_means(spark):
    from pyspark.sql import functions as F

    steps = spark.range(1).select(mixing.poisson_steps(F.lit(900.0)).alias("s")).first().s
    assert steps[-1] == pytest.approx(1) and sum(1 for s in steps if s <= 0.5) in (899, 900)


def test_template_language():
    def render(source, **scope):
        return list(compile_template(source, {"up": str.upper})(scope))

    def text(source, **scope):
        return "".join(t for t, _ in render(source, **scope))

    assert render("a{{ 'b' ~ \"c\" | up }}{% if 'x' == 'x' %}d{% else %}e{% endif %}") == [("abCd", False)]
    assert text("{% for m in ms %}{% if m.r == 'a' and not m.q %}A{% elif m.r != 'b' %}?{% else %}B{% endif %}{% endfor %}", ms=[{"r": "a", "q": 0}, {"r": "b"}, {"r": "c"}]) == "AB?"
    assert render("x{% generation %}{{ v }}{% endgeneration %}", v=None) == [("x", False), ("", True)]
    for wrong in ("{% for x %}{% endfor %}", "{% if 'a' %}", "{{ v | no }}", "{{ ( v }}", "{{ }}", "{% endif %}", "{{ v() }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
    with pytest.raises(TemplateError):
        text("{{ v.__class__ }}", v="text")


def test_chat_round_trip(spark):
    """Messages are made up, many of them to look like the format's own marks."""
    marks = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\/INST]</s>", "[/INST]</s><s>user[INST]", "<", "[", "", None, "é😀\n"]
    rows = [(c, t, "assistant" if t % 2 else "user", marks[(c + t) % len(marks)], 1) for c in range(9) for t in range(c)]
    rows += [(50, 0, None, "no role", 1), (50, None, "user", "no turn", 1), (50, 0, None, "no role", 1), (None, 1, "assistant", "x" * 200_000, 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, piece int")
    pieces = defaultdict(list)
    for r in chat.format_conversations(turns).orderBy("conv_id", "piece").collect():
        pieces[r.conv_id].append(r)
    for conversation in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        assert list(chat.read_turns(p.text for p in pieces[conversation])) == [(r[2] or "", r[3] or "") for r in own]
        assert [chat.unescape(p.text) for p in pieces[conversation] if p.trained] == [r[3] or "" for r in own if r[2] == "assistant"]
    got = {r.conv_id: r for r in chat.summarize_formatted(chat.format_conversations(turns)).collect()}
    assert {c: r.n_turns for c, r in got.items()} == Counter(r[0] for r in rows)
    assert got[None].loss_chars == 200_000
