"""Storage, refresh and year reloads on the made-up golden inputs."""

import datetime as dt
import glob
import os

import golden
from pyspark.sql import functions as F

from spendlake.operators import star
from spendlake.plans import reports
from spendlake.sources.storage import read_table, replace_partition, replace_table

AT = dt.datetime(2024, 1, 1, 7, 0, tzinfo=dt.timezone.utc)


def test_failed_write_keeps_previous_table(spark, workdir):
    from spendlake.schemas import TableSpec

    spec = TableSpec("t", spark.range(1).schema)
    replace_table(spark, spark.range(3), spec, workdir)
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("long").alias("id")).where(F.assert_true(F.lit(False)).isNull())
    try:
        replace_table(spark, bad, spec, workdir)
    except Exception:
        pass
    assert sorted(r[0] for r in read_table(spark, spec, workdir).collect()) == [0, 1, 2]


def test_replace_partition_on_new_table(spark, workdir):
    rows = golden.claims(spark).select("ano").withColumn("receipt_id", F.lit(1).cast("long"))
    from spendlake.schemas import TableSpec

    spec = TableSpec("p", rows.select("receipt_id", "ano").schema, partition_by="ano")
    replace_partition(spark, rows.select("receipt_id", "ano"), spec, workdir, 2018)
    assert [tuple(r) for r in read_table(spark, spec, workdir).collect()] == [(1, 2018)]


def test_party_history_merged_in_loads_equals_one_pass(spark, data_root, workdir):
    from spendlake.plans import history, reports
    from spendlake.sources.folder import load

    lines = load(spark, os.path.join(data_root, "odd"), "claim_records")
    cut = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    history.merge_party_history(spark, lines.where(F.col("loaded_at") < cut), workdir, "early")
    for _ in range(2):  # a load merged again counts once
        history.merge_party_history(spark, lines.where(~(F.col("loaded_at") < cut)), workdir, "late")
    merged = sorted(tuple(r) for r in history.stored_history(spark, workdir).collect())
    once = sorted(tuple(r) for r in reports.party_periods(lines).collect())
    assert merged == once
