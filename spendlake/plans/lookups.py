"""The expense fact stored so that a deputy, a supplier or a period is found in few files.

Sorting by one column helps only lookups by that one. Here each fact gets a place
on a curve that takes turns between the bits of deputy, supplier and issue time,
and files follow that curve. So each file holds a narrow range of all three, and
:func:`facts_of` reads the files whose ranges fit, as listed in a stored directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.pairs import epoch_seconds
from spendlake.plans.lake_jobs import expense_fact
from spendlake.schemas import EXPENSE, TableSpec
from spendlake.sources.storage import read_table, replace_table, scratch_folder, table_path

#: Steps into which each column's values are divided, as a power of two.
STEP_BITS = 8
ROWS_PER_FILE = 1_000_000
LOOKUP_COLUMNS = ("deputy_id", "supplier_id", "receipt_time")

_RANGES = ", ".join(f"min_{c} {EXPENSE[c].dataType.simpleString()}, max_{c} {EXPENSE[c].dataType.simpleString()}" for c in LOOKUP_COLUMNS)


def _supplier_number() -> Column:
    """A number in the order of the supplier keys: persons have nine digits, companies a zero and eight."""
    digits = F.substring("supplier_id", 2, 9).try_cast("bigint")
    return F.when(F.col("supplier_id").startswith("J"), 10**9 + digits * 10).otherwise(digits)


def with_place(facts: DataFrame) -> DataFrame:
    """The facts with their ``place`` on the curve. Each column's values are divided
    into steps that hold about equally many facts; NULLs go to the first step."""
    numbers = {"deputy_id": F.col("deputy_id"), "supplier_id": _supplier_number(), "receipt_time": epoch_seconds("receipt_time")}
    shares = [i / 2**STEP_BITS for i in range(1, 2**STEP_BITS)]
    bounds = facts.agg(*[F.percentile_approx(n, shares).alias(c) for c, n in numbers.items()]).first()
    if None in bounds:
        bounds = {name: bounds[name] or [0] * len(shares) for name in numbers}
    placed = facts.withColumns({f"_{name}": number for name, number in numbers.items()} | {f"_step_{name}": F.lit(0) for name in numbers})
    place = F.lit(0).cast("bigint")
    for bit in reversed(range(STEP_BITS)):  # a binary search of the step
        halves = {}
        for name in numbers:
            step = F.col(f"_step_{name}")
            bound = F.get(F.lit(list(bounds[name])), step + (2**bit - 1))
            halves[f"_step_{name}"] = step + F.when(F.col(f"_{name}") > bound, 2**bit).otherwise(0)
        placed = placed.withColumns(halves)
    for turn, name in enumerate(numbers):
        for bit in range(STEP_BITS):
            one = F.shiftright(f"_step_{name}", bit).bitwiseAND(F.lit(1)).cast("bigint")
            place = place.bitwiseOR(F.shiftleft(one, bit * len(numbers) + turn))
    return placed.select(*facts.columns, place.alias("place"))


def _tables(rows_per_file: int = ROWS_PER_FILE) -> tuple[TableSpec, TableSpec]:
    facts = TableSpec("expense_by_place", EXPENSE, partition_by="accrual_year", sort_by=("place",), rows_per_file=rows_per_file)
    directory = SparkSession.active().createDataFrame([], f"accrual_year int, file string, rows bigint, {_RANGES}").schema
    return facts, TableSpec("expense_files", directory)


def store_for_lookups(spark: SparkSession, facts: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store the facts along the curve, by accrual year; returns the directory: each file's rows
    and its least and greatest deputy, supplier and issue time."""
    table, directory = _tables(rows_per_file)
    replace_table(spark, with_place(facts), table, root)
    named = read_table(spark, table, root).withColumn("file", F.regexp_extract(F.input_file_name(), "/data/(load=.*)$", 1))
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in LOOKUP_COLUMNS for f in (F.min, F.max)]
    replace_table(spark, named.groupBy("accrual_year", "file").agg(F.count(F.lit(1)).alias("rows"), *ranges), directory, root)
    return read_table(spark, directory, root)


def facts_of(
    spark: SparkSession,
    root: str,
    deputy_id: int | None = None,
    supplier_id: str | None = None,
    period: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """Stored facts of a deputy, a supplier and a period (first and last issue time), as far as given."""
    table, directory = _tables()
    wanted = {"deputy_id": (deputy_id, deputy_id), "supplier_id": (supplier_id, supplier_id), "receipt_time": period or (None, None)}
    files, conditions = read_table(spark, directory, root), []
    for name, (low, high) in wanted.items():
        if low is not None:
            low, high = (F.lit(str(v)).cast(EXPENSE[name].dataType) for v in (low, high))
            files = files.where((F.col(f"min_{name}") <= high) & (F.col(f"max_{name}") >= low))
            conditions.append(F.col(name).between(low, high))
    data = f"{table_path(root, table)}/data"
    paths = [f"{data}/{r.file}" for r in files.select("file").collect()]
    found = spark.read.schema(EXPENSE).option("basePath", data).parquet(*paths) if paths else spark.createDataFrame([], EXPENSE)
    for condition in conditions:
        found = found.where(condition)
    return found.select(*table.columns)


def fact_layout_for_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's expense fact stored for lookups; returns the directory of its files."""
    return store_for_lookups(spark, expense_fact(spark, folder), scratch_folder(spark, "lookups"))
