"""Exact duplicates by an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash, and a bucket of the index is a range of keys:
all that begin with the same bits. The directory starts with no more buckets than
are needed however evenly keys are spread. While a bucket is overfull the directory doubles, and
the overfull buckets, and only those, are split by one more bit.

Copies are counted before they are shuffled, so a text that a third of all
documents share travels as one row from each task. Texts are compared byte by
byte, and different ones with the same key form a chain. Each owner task then
writes a range of keys, chains in order, as Parquet files in the session's
shared folder. An entry holds no text, so looking documents up moves ids and keys
only; documents whose key has a chain are compared with its texts.
"""

from __future__ import annotations

from math import floor, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.tables import lower_ascii, stored

#: Different texts that a bucket holds before it is split.
BUCKET_TEXTS = 50_000
KEY_BITS = 64

ENTRY = ("keep_id", "group_size", "text_sha256")


def _keyed(docs: DataFrame, doc_id: str, text: str, key_bits: int) -> DataFrame:
    """(doc_id, text, key): ids, normalised texts and the leading ``key_bits`` bits of their hashes."""
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), lower_ascii(F.col(f"`{text}`")).alias("text"))
    kept = F.lit(-1 << (64 - key_bits)).cast("bigint")
    return own.withColumn("key", F.xxhash64("text").bitwiseAND(kept))


def _leading(key: str, bits: int | Column) -> Column:
    """The first ``bits`` bits of a 64-bit key, as text."""
    return F.lpad(F.bin(key), 64, "0").substr(F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def with_buckets(entries: DataFrame, bucket_texts: int) -> DataFrame:
    """``entries`` with ``bucket``, the leading bits of the keys that share
    one. No bucket has more than ``bucket_texts`` entries, unless all have one key."""
    count = entries.count()
    bits = floor(log2(count / bucket_texts)) if count > bucket_texts else 0
    placed = entries.withColumn("bits", F.lit(bits))
    while True:
        sizes = entries.groupBy(_leading("key", bits).alias("overfull")).agg(
            F.count(F.lit(1)).alias("n"), (F.min("key") < F.max("key")).alias("several")
        )
        overfull = stored(sizes.where((F.col("n") > bucket_texts) & F.col("several")).select("overfull"), "overfull-buckets")
        if overfull.isEmpty():
            return placed.select("*", _leading("key", F.col("bits")).alias("bucket")).drop("bits")
        placed = placed.join(overfull, _leading("key", bits) == F.col("overfull"), "left")
        placed = placed.withColumn("bits", F.col("bits") + F.col("overfull").isNotNull().cast("int")).drop("overfull")
        bits += 1


def build_index(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_texts: int = BUCKET_TEXTS, key_bits: int = KEY_BITS
) -> DataFrame:
    """The index of ``docs``, one row for each different text: bucket, key, its
    place in the chain of that key, the chain's length, the largest id
    (keep_id), the number of documents and the text's digest."""
    texts = _keyed(docs, doc_id, text, key_bits).groupBy("key", "text")
    counted = texts.agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = stored(counted.select("key", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")), "text-entries")
    placed = with_buckets(entries, bucket_texts)
    owned = placed.repartitionByRange("bucket", "key")
    chain = Window.partitionBy("bucket", "key")
    return stored(
        owned.select(
            "bucket",
            "key",
            F.row_number().over(chain.orderBy("text_sha256")).alias("place"),
            F.count(F.lit(1)).over(chain).alias("chain"),
            *ENTRY,
        ),
        "text-index",
    )


def find_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_texts: int = BUCKET_TEXTS, key_bits: int = KEY_BITS
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of
    ``docs``. Texts are equal if they are once A-Z is lower-cased; of equal
    texts the document with the largest id is kept.

    NULL texts are empty, and empty texts are equal. Rows that repeat both id
    and text count as copies, and one of them is kept. An id that has several
    texts is judged for each. NULL ids are less than all others, so such a row
    is kept only if no row of its group has an id. Other columns are not read."""
    index = build_index(docs, doc_id, text, bucket_texts, key_bits)
    own = _keyed(docs, doc_id, text, key_bits)
    chained = stored(index.where("chain > 1").select("key").distinct(), "chained-keys")
    alone = index.where("chain = 1").select("key", *ENTRY)
    found = own.groupBy("doc_id", "key").agg(F.count(F.lit(1)).alias("rows")).join(alone, "key")
    if not chained.isEmpty():
        rows = own.join(chained, "key", "left_semi").groupBy("doc_id", "key", "text").agg(F.count(F.lit(1)).alias("rows"))
        texts = rows.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
        in_chains = rows.join(texts, ["key", "text"]).withColumn("text_sha256", F.sha2("text", 256))
        found = found.unionByName(in_chains.drop("text"))
    copies = found.select("*", F.explode(F.sequence(F.lit(1), "rows")).alias("copy"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return copies.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
