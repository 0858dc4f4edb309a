"""Lookups in the fact laid out along a curve: right rows from few files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from spendlake.plans import lookups
from spendlake.plans.lake_jobs import fact


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookups_read_few_files_and_find_all(spark, data_root, workdir):
    facts = fact(spark, os.path.join(data_root, "sf0.1")).cache()
    files = lookups.store_for_lookups(spark, facts, workdir, rows_per_file=250)
    assert files.agg(F.sum("rows")).first()[0] == facts.count()
    total = files.count()
    one = facts.where("supplier_id LIKE 'J%' AND deputy_id IS NOT NULL").orderBy("receipt_id").first()
    month = dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 31, 23, 59)
    for wanted, condition in (
        ({"deputy_id": one.deputy_id}, F.col("deputy_id") == one.deputy_id),
        ({"supplier_id": one.supplier_id}, F.col("supplier_id") == one.supplier_id),
        ({"period": month}, F.col("receipt_time").between(*[F.lit(str(t)).cast("timestamp_ntz") for t in month])),
    ):
        found = lookups.facts_of(spark, workdir, **wanted)
        assert _rows(found) == _rows(facts.where(condition)) != []
        assert len(found.inputFiles()) < 0.35 * total, (wanted, len(found.inputFiles()), total)
    assert lookups.facts_of(spark, workdir, deputy_id=-5).isEmpty()
