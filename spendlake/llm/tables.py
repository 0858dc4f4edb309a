"""Reading and staging helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.storage import delete_path, scratch_folder

#: Whether Spark drops a query's shuffle files as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables that :func:`stored` made in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of a corpus folder (``{table}.parquet``, a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the session's shared scratch folder and
    read again: later steps neither compute it twice nor depend on the
    executors that made it."""
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    # Else shuffle files stay until the driver's JVM collects its garbage, and disks fill.
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned, once all that was made of it is stored too."""
    delete_path(table.sparkSession, _folders.pop(table))


def packed_rows(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``df`` with each row as a struct ``row``, and the place of ``column`` in
    it. Python tasks read the text there, so it is sent to them once."""
    place = df.columns.index(column) if column in df.columns else [c.lower() for c in df.columns].index(column.lower())
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")), place


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are; NULL is empty."""
    known = F.coalesce(text, F.lit(""))
    # For plain ASCII the general function does the same, several times faster.
    ascii_only = F.octet_length(known) == F.char_length(known)
    return F.when(ascii_only, F.lower(known)).otherwise(F.translate(known, ascii_uppercase, ascii_lowercase))
