"""Equal rows found without moving all rows whole.

Only the 64-bit hashes of rows are shuffled at first. Rows that share one are then
compared in every column, so the result is exact. Where very many rows share a
hash with others, all rows are compared at once instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.sources.storage import scratch_folder

#: Hashes that are sent to every task at most.
SENT_HASHES = 3_000_000
_HASH = "_row_hash"


def row_hash(columns: list[str]) -> Column:
    """A hash that equal rows share; others hardly ever do."""
    return F.xxhash64(*[F.col(c) for c in columns])


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.select("*", row_hash(rows.columns).alias(_HASH))


def _few(hashes: DataFrame, limit: int) -> tuple[int, DataFrame | None]:
    """The number of ``hashes``, and the stored hashes if they are few enough to be sent to every task."""
    path = scratch_folder(hashes.sparkSession, "hashes")
    hashes.write.parquet(path)
    kept = hashes.sparkSession.read.schema(hashes.schema).parquet(path)
    n = kept.count()
    return n, F.broadcast(kept) if n <= limit else None


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()``, for tables in which most rows occur once."""
    hashed = _hashed(rows)
    n, shared = _few(hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_HASH), SENT_HASHES)
    if not n:
        return rows
    if shared is None:
        return rows.distinct()
    once, more = (hashed.join(shared, _HASH, how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return once.unionByName(more.distinct())


def rows_not_in(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Those of ``rows``, which are distinct, that ``others`` doesn't have. Whole rows are compared only if a hash is in both."""
    others = others.select(*rows.columns)
    hashes = [_hashed(df).select(_HASH) for df in (rows, others)]
    return rows if hashes[0].join(hashes[1], _HASH, "left_semi").isEmpty() else rows.subtract(others)
