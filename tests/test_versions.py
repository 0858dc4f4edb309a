"""Versions of stored tables: publishing, rolling back and pruning."""

import hashlib
import hmac
import os

import golden
from pyspark.sql import functions as F

from spendlake.operators.star import expense_fact, expense_fact_by_year
from spendlake.plans.marts import keyed_hash
from spendlake.schemas import  TableSpec
from spendlake.sources import storage


def _spec(spark):
    return TableSpec("t", spark.range(1).select("id", F.lit(1).alias("part")).schema, partition_by="part")


def _rows(spark, spec, root, version=None):
    return sorted(tuple(r) for r in storage.read_table(spark, spec, root, version).collect())


def test_written_rows_stay_hidden_until_published(spark, workdir):
    spec = _spec(spark)
    storage.replace_table(spark, spark.range(2).withColumn("part", F.lit(1)), spec, workdir)
    folders = storage.write_version(spark, spark.range(5).withColumn("part", F.lit(1)), spec, workdir)
    assert _rows(spark, spec, workdir) == [(0, 1), (1, 1)]
    storage.publish(spark, spec, workdir, folders)
    assert len(_rows(spark, spec, workdir)) == 5


def test_half_written_version_file_is_not_read(spark, workdir):
    spec = _spec(spark)
    storage.replace_table(spark, spark.range(2).withColumn("part", F.lit(1)), spec, workdir)
    with open(os.path.join(workdir, "t", "versions", "0000000002"), "w") as fh:
        fh.write("load=v")
    assert _rows(spark, spec, workdir) == [(0, 1), (1, 1)]
    storage.replace_table(spark, spark.range(1).withColumn("part", F.lit(1)), spec, workdir)
    assert _rows(spark, spec, workdir) == [(0, 1)]


def test_rolling_back_twice_returns_to_the_newer_rows(spark, workdir):
    spec = _spec(spark)
    for n in (1, 2):
        storage.replace_table(spark, spark.range(n).withColumn("part", F.lit(1)), spec, workdir)
    storage.roll_back(spark, spec, workdir)
    assert len(_rows(spark, spec, workdir)) == 1
    storage.roll_back(spark, spec, workdir)
    assert len(_rows(spark, spec, workdir)) == 2


def test_pruning_keeps_files_that_later_versions_use(spark, workdir):
    spec = _spec(spark)
    storage.replace_table(spark, spark.range(4).withColumn("part", (F.col("id") % 2).cast("int")), spec, workdir)
    for n in (10, 20, 30):
        storage.replace_partition(spark, spark.range(n, n + 1).withColumn("part", F.lit(1)), spec, workdir, 1)
    assert storage.prune_versions(spark, spec, workdir, keep=1) == [1, 2]
    assert _rows(spark, spec, workdir) == [(0, 0), (2, 0), (30, 1)]
    assert _rows(spark, spec, workdir, 3) == [(0, 0), (2, 0), (20, 1)]
    assert storage.prune_versions(spark, spec, workdir, keep=1) == []


def test_pruning_leaves_what_other_processes_wrote(spark, workdir, monkeypatch):
    spec = _spec(spark)
    for n in (1, 2, 3):
        storage.replace_table(spark, spark.range(n).withColumn("part", F.lit(1)), spec, workdir)
    monkeypatch.setattr(storage, "_written", set())
    assert storage.prune_versions(spark, spec, workdir, keep=0) == []
    assert len(_rows(spark, spec, workdir, 1)) == 1


def test_changes_between_versions_count_repeated_rows(spark, workdir):
    spec = TableSpec("t", spark.createDataFrame([], "id bigint, name string, part int").schema, partition_by="part")
    old = [(1, "a", 1), (1, "a", 1), (2, None, 1), (3, "c", 1), (None, None, 1)]
    new = [(1, "a", 1), (2, None, 1), (3, "d", 1), (3, "d", 1), (None, None, 1)]
    for rows in (old, new, new):
        storage.replace_table(spark, spark.createDataFrame(rows, spec.schema), spec, workdir)
    found = {tuple(r) for r in storage.version_changes(spark, spec, workdir, 1, 2).collect()}
    assert found == {(1, "a", 1, "removed", 1), (3, "c", 1, "removed", 1), (3, "d", 1, "added", 2)}
    assert storage.version_changes(spark, spec, workdir, 2, 3).isEmpty()


def test_changes_skip_files_that_both_versions_use(spark, workdir):
    spec = _spec(spark)
    storage.replace_table(spark, spark.range(4).withColumn("part", (F.col("id") % 2).cast("int")), spec, workdir)
    storage.replace_partition(spark, spark.range(1, 2).withColumn("part", F.lit(1)), spec, workdir, 1)
    changes = storage.version_changes(spark, spec, workdir, 1, 2)
    assert [tuple(r) for r in changes.collect()] == [(3, 1, "removed", 1)]
    assert all("part=1" in path for path in changes.inputFiles())


def test_keyed_hash_is_hmac_sha256(spark):
    """The keys are made up."""
    for key in (b"short", b"k" * 100):
        found = spark.range(1).select(keyed_hash(F.lit("12345678909"), key)).first()[0]
        assert found == hmac.new(key, b"12345678909", hashlib.sha256).hexdigest()


def test_reading_opens_only_the_newest_version(spark, workdir, monkeypatch):
    spec, opened, read = _spec(spark), [], storage._folders
    for n in range(3):
        storage.replace_table(spark, spark.range(n).withColumn("part", F.lit(1)), spec, workdir)
    monkeypatch.setattr(storage, "_folders", lambda *args: opened.append(args[-1]) or read(*args))
    assert len(_rows(spark, spec, workdir)) == 2
    assert opened == [3]


def test_facts_by_year_equal_the_fact(spark):
    lines = golden.claims(spark)
    assert sorted(expense_fact_by_year(lines).collect(), key=repr) == sorted(expense_fact(lines).collect(), key=repr)


def test_claims_are_stored_without_being_sorted(spark, workdir):
    spark.sql(f"CREATE TABLE by_part (id BIGINT, part INT) USING parquet PARTITIONED BY (part) LOCATION '{workdir}/by_part'")
    try:
        insert = "EXPLAIN INSERT INTO by_part SELECT id, CAST(id % 3 AS INT) FROM range(9)"
        with storage.unsorted_writes(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE by_part")
