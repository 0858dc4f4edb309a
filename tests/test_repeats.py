"""Equal rows, found by hash and compared whole."""

import golden
import pytest
from pyspark.sql import functions as F

from spendlake.operators import repeats


def _sorted(df):
    """The rows in order, with -0.0 as the 0.0 that it equals."""
    return sorted(repr(r).replace("-0.0", "0.0") for r in df.collect())


@pytest.fixture(params=["own hashes", "one hash for all", "too many to send"])
def hashes(request, monkeypatch):
    if request.param == "one hash for all":
        monkeypatch.setattr(repeats, "row_hash", lambda columns: F.lit(1).cast("bigint"))
    if request.param == "too many to send":
        monkeypatch.setattr(repeats, "SENT_HASHES", 0)


def _rows(spark, numbers):
    values = [(None if n % 3 == 0 else n, None if n % 2 else str(n), -0.0 if n < 4 else 0.0) for n in numbers]
    return spark.createDataFrame(values, "a int, b string, c double")


def test_distinct_rows(spark, hashes):
    rows = _rows(spark, [1, 1, 2, 3, 3, 3, 4, 5, 9, 9])
    assert _sorted(repeats.distinct_rows(rows)) == _sorted(rows.distinct()) and rows.distinct().count() == 5


def test_rows_not_in_others(spark, hashes):
    rows, others = _rows(spark, [1, 2, 3, 4, 5]), _rows(spark, [2, 2, 3, 7])
    assert _sorted(repeats.rows_not_in(rows, others)) == _sorted(rows.subtract(others)) and rows.subtract(others).count() == 3


def test_rows_that_occur_once_are_not_shuffled(spark):
    rows = _rows(spark, range(1, 3))
    assert "Exchange" not in golden.plan_text(repeats.distinct_rows(rows))
    assert "Exchange" not in golden.plan_text(repeats.rows_not_in(rows, _rows(spark, [4])))
