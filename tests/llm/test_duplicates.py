"""Duplicate search against brute force on small made-up rows."""

import numpy as np

from spendlake.llm import repeated_spans, simhash, toxicity
from spendlake.llm.suffix_array import permuted_common_prefixes, suffix_array


def test_suffix_arrays_match_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0)
        found = suffix_array(text, depth=1_000)
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = permuted_common_prefixes(text, found, 50)
        for a, b in zip(found, found[1:]):
            pairs = zip(text[a:].tolist(), text[b:].tolist())
            length = next((i for i, (x, y) in enumerate(pairs) if x != y), min(len(text) - a, len(text) - b))
            assert shared[b] == min(length, 50)


def spans_by_brute_force(rows, span=50):
    first = {}
    for order, body in sorted(rows, key=lambda r: r[0]):
        for p in range(len(body) - span + 1):
            first.setdefault(body[p : p + span], order)
    out = []
    for order, body in rows:
        covered = bytearray(len(body))
        for p in range(len(body) - span + 1):
            if first[body[p : p + span]] < order:
                covered[p : p + span] = b"\1" * span
        kept = bytes(c for c, gone in zip(body, covered) if not gone)
        out.append((order, kept, sum(covered), sum(1 for run in bytes(covered).split(b"\0") if run)))
    return sorted(out)


def test_repeated_spans(spark, monkeypatch):
    rng = np.random.default_rng(4)
    letters = np.array(list("abcdé \n"))
    shared = ["".join(rng.choice(letters, n)) for n in (49, 50, 51, 120, 400)]
    texts = ["", None, "a" * 300, "a" * 120, "ab" * 90, "ab" * 200]
    for _ in range(60):
        texts.append("".join(str(x) for _ in range(3) for x in ("".join(rng.choice(letters, rng.integers(0, 200))), rng.choice(shared))))
    texts += texts[10:20] + ["é".join(shared)] * 5
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string").repartition(3)
    want = spans_by_brute_force([(i, (t or "").encode()) for i, t, _ in rows])
    for size in (repeated_spans.PART_BYTES, 5_000):
        monkeypatch.setattr(repeated_spans, "PART_BYTES", size)
        monkeypatch.setattr(repeated_spans, "SHARD_BYTES", size)
        found = repeated_spans.remove_repeats(docs).collect()
        assert sorted((r.rest.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == want
    cleaned = repeated_spans.without_repeats(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: kept.decode("utf-8", "ignore") for i, kept, *_ in want}


def test_python_is_entered_once_for_what_remains(spark):
    docs = spark.createDataFrame([(1, "a é " * 30), (2, "b " + "a é " * 30), (3, None)], "doc_id bigint, text string")
    found = repeated_spans.without_repeats(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 1 and "MapInArrow" not in plan.replace("FlatMapCoGroupsInArrow", "")
    assert {r.doc_id: r.text for r in found.collect()} == {1: "a é " * 30, 2: "b", 3: ""}


def test_texts_are_sent_to_python_once(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id bigint, Text string")
    model = toxicity.FactorizationMachine(0.0, np.zeros(toxicity.BUCKETS), np.zeros((toxicity.BUCKETS, 1)))
    for rows, found in ((simhash.with_fingerprints(docs), "bits"), (toxicity.with_scores(docs, model), "score")):
        assert rows.columns == ["row", found]
        sent = rows._jdf.queryExecution().analyzed().children().head().output()
        assert sent.size() == 1
        assert {tuple(r.row) for r in rows.collect()} == {(1, "one text"), (2, None)}


def test_long_text_is_read_in_chunks(monkeypatch):
    monkeypatch.setattr(repeated_spans, "CHUNK_BYTES", 200)
    text = bytes(np.random.default_rng(0).integers(97, 110, 1_500, np.uint8))
    spans = set()
    for body, starts, _, offsets in repeated_spans._chunks([text]):
        piece, first, last, *_ = repeated_spans._anchors(body, starts)
        for t, a, b in zip(piece, first, last):
            spans.update(range(a - starts[t] + offsets[t], b - starts[t] + offsets[t] + 1))
    assert spans == set(range(len(text) - repeated_spans.SPAN + 1))


def test_simhash_groups(spark):
    rng = np.random.default_rng(6)
    words = np.array([f"w{i}" for i in range(500)])
    texts = [None, "", "  \n", "one", "one two", "ONE two"]
    for _ in range(25):
        base = rng.choice(words, 150)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            near = base.copy()
            near[rng.integers(0, 150, edits)] = "new"
            texts.append(" ".join(near))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    marks = [simhash.fingerprint((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # smallest id reachable, by plain relaxation
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= simhash.MAX_BITS:
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, group))} | {
        (None, f"{marks[3]:016x}", group[3])
    }
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_unlike_texts_with_missing_or_equal_ids_are_kept(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcd"}
    rows = [(None, texts["a"]), (None, texts["b"]), (7, texts["c"]), (7, texts["d"]), (None, texts["b"]), (8, texts["d"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts["a"]), (0, texts["b"]), (7, texts["c"]), (7, texts["d"])]
