"""Staged input tables of a data folder (one Parquet file or folder per table).

The staging area holds the raw inputs already landed as Parquet:
``claim_records`` (claim lines of the yearly exports), ``claim_files``
(delivered JSON documents), ``company_register`` (register CSV records),
``legal_forms`` (lookup with Windows-1252 labels) and ``check_log`` (earlier
quality logs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.schemas import CLAIM_DOCUMENTS, CLAIM_LINES


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One staged table of ``folder`` (``{table}.parquet``), with its declared schema where it has one."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if table == "claim_records":
        return spark.read.schema(CLAIM_LINES).parquet(path)
    if table == "claim_files":
        return spark.read.schema(CLAIM_DOCUMENTS).parquet(path)
    return spark.read.parquet(path)
