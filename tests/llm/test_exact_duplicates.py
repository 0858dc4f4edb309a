import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendlake.llm.exact_duplicates import build_index, find_duplicates, with_buckets

ROWS = [
    (1, "A cat sat."),
    (2, "a CAT sat."),
    (3, "École"),
    (4, "école"),
    (5, "éCOLE"),
    (6, None),
    (7, ""),
    (8, " "),
    (9, "long " * 50_000),
    (10, "LONG " * 50_000),
    (11, "same row"),
    (11, "same row"),
    (11, "other text"),
    (None, "same row"),
    (None, "no id"),
    (None, "no id"),
    *[(100 + i, "copied by many") for i in range(40)],
    *[(200 + i, f"text {i % 30}") for i in range(60)],
]
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(UPPER)].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = ids.index(keep)
        for place, i in enumerate(ids):
            out[(i, keep, len(ids), place == first, digest)] += 1
    return out


@pytest.mark.parametrize("key_bits", [64, 3, 1])
def test_equal_to_grouping_by_text(spark, key_bits):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id bigint, text string, key string, keep_id int").repartition(5)
    found = find_duplicates(docs, bucket_texts=4, key_bits=key_bits)
    assert Counter(map(tuple, found.collect())) == expected(ROWS)


def test_no_documents(spark):
    found = find_duplicates(spark.createDataFrame([], "doc_id bigint, text string"))
    assert found.collect() == [] and found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_only_overfull_buckets_are_split(spark):
    # Six keys that begin with 0, of which five go on with 00, and one that begins with 1.
    keys = [0b0000 << 60, 0b0001 << 60, 0b0010 << 60, 0b0011 << 60, (0b0011 << 60) + 1, 0b0110 << 60, -1]
    entries = spark.createDataFrame([(k,) for k in keys], "key bigint")
    placed = with_buckets(entries, 3).collect()
    assert Counter(r.bucket for r in placed) == {"000": 2, "001": 3, "01": 1, "1": 1}


def test_a_bucket_of_one_key_is_left_whole(spark):
    entries = spark.createDataFrame([(5,)] * 9, "key bigint")
    assert len({r.bucket for r in with_buckets(entries, 2).collect()}) == 1


def test_index_has_chains_in_order_within_key_ranges(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id bigint, text string")
    rows = build_index(docs, bucket_texts=20, key_bits=6).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r.key].append(r)
        assert format(r.key % 2**64, "064b").startswith(r.bucket)
    assert len(rows) == 300 and any(len(chain) > 1 for chain in by_key.values())
    for chain in by_key.values():
        assert sorted(r.place for r in chain) == list(range(1, len(chain) + 1)) and {r.chain for r in chain} == {len(chain)}
    assert max(Counter(r.bucket for r in rows).values()) <= 20


def test_no_python_runs(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    plan = find_duplicates(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
