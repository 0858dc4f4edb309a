"""Band self-join: pairs of rows with equal keys and times close together.

A plain self-join on the equality keys would emit every pair within a key
group before filtering on time, which explodes for a busy supplier. Instead
each row gets a time bucket as wide as the band. Two rows at most one band
apart sit in the same or in adjacent buckets, so the right side is emitted
for its own bucket and both neighbours and joined on (keys, bucket): an
equi-join whose candidates are only rows within two bands of each other.
Each right copy carries a different bucket, so a qualifying pair matches
exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 of a timestamp_ntz, independent of the
    session time zone (no daylight-saving shifts)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def near_pairs(rows: DataFrame, keys: Sequence[str], id_col: str, time_col: str, hours: float) -> DataFrame:
    """Pairs ``a``, ``b`` with equal ``keys``, ``a.id < b.id`` and times at
    most ``hours`` apart; columns: the keys, ``{id}_a``, ``{id}_b`` and
    ``hours_apart`` (a double)."""
    width = int(round(hours * 3600))
    base = rows.select(*keys, F.col(id_col).alias("_id"), epoch_seconds(time_col).alias("_s"))
    base = base.withColumn("_bucket", F.floor(F.col("_s") / width))
    left = base.select(*[F.col(k).alias(f"_l_{k}") for k in keys], F.col("_id").alias("_a"), F.col("_s").alias("_sa"), "_bucket")
    right = base.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("_id").alias("_b"),
        F.col("_s").alias("_sb"),
        F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_near_bucket"),
    )
    cond = [F.col(f"_l_{k}") == F.col(f"_r_{k}") for k in keys] + [F.col("_bucket") == F.col("_near_bucket")]
    gap = F.abs(F.col("_sa") - F.col("_sb"))
    pairs = left.join(right, cond).where((F.col("_a") < F.col("_b")) & (gap <= width))
    return pairs.select(
        *[F.col(f"_l_{k}").alias(k) for k in keys],
        F.col("_a").alias(f"{id_col}_a"),
        F.col("_b").alias(f"{id_col}_b"),
        (gap / 3600.0).alias("hours_apart"),
    )
