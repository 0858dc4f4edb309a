"""Table storage on any Hadoop-compatible file system.

A table is a folder with ``data``, where each write has its own subfolder of
Parquet files, and ``versions``, small numbered files that list the subfolders
a version consists of. Readers take the version with the highest number.

- :func:`write_version` stores rows that nobody sees yet, and :func:`publish`
  shows them by adding one version file. Nothing is renamed, so this is as safe
  on an object store as on HDFS: readers find a table whole, old or new.
- :func:`replace_table` and :func:`replace_partitions` do both steps; the
  latter keeps the other partitions' files.
- :func:`roll_back` shows the version before again, and :func:`prune_versions`
  frees the disk of old ones.
- :func:`append_rows` adds files to a plain folder, which is how the check log grows.

Scratch folders live under the session's ``spark.checkpoint.dir`` (a shared
folder on a cluster); a local folder is made only when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.schemas import TableSpec


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without one gets a fresh local folder; on a
    cluster a machine-local folder would not survive a lost executor, so the
    setting is required there."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="spendlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/spendlake-{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def table_path(root: str, spec: TableSpec) -> str:
    """Folder of table ``spec`` under ``root``."""
    return f"{root.rstrip('/')}/{spec.name}"


def _layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Arrange rows so files come out sorted as the spec asks."""
    if spec.sort_by and spec.partition_by:
        # Ranges over both, so files are sorted within each partition value and
        # a value with very many rows is spread over several tasks.
        order = [F.col(spec.partition_by).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in spec.sort_by]]
        return df.repartitionByRange(*order).sortWithinPartitions(*order)
    if spec.sort_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in spec.sort_by])
    if spec.partition_by and not spec.grouped:
        # Group rows of one partition value into tasks sized by adaptive
        # execution: a year holding a third of the data is split over
        # several tasks, small years are merged, and each task writes files
        # of one year instead of every task writing a file for every year.
        return df.hint("rebalance", spec.partition_by)
    return df


def _writer(df: DataFrame, spec: TableSpec):
    w = df.write.format("parquet").options(maxRecordsPerFile=spec.rows_per_file, compression="zstd")
    if spec.partition_by:
        w = w.partitionBy(spec.partition_by)
    return w


#: How many partitions a task may write side by side.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_PARTITIONS = 16


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within this, tasks write the few partitions of their rows side by side. Else Spark
    sorts all rows by partition first, which spills large tasks to disk."""
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


#: Data folders written by this process, the only ones it may delete.
_written: set[str] = set()

_LAST_LINE = "end"
#: What Spark names the folder of a NULL partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_version(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str) -> list[str]:
    """Store ``df`` for table ``spec`` without showing it to readers; returns
    the data folders to :func:`publish`. Extra sort columns named in the spec
    are used for the file order and not stored."""
    folder = f"load=v{uuid.uuid4().hex}"
    path = f"{table_path(root, spec)}/data/{folder}"
    _writer(_layout(df, spec).select(*spec.columns), spec).mode("errorifexists").save(path)
    _written.add(path)
    return [folder]


def read_folders(spark: SparkSession, spec: TableSpec, root: str, folders: list[str]) -> DataFrame:
    """Rows of the given data folders of a table, published or not."""
    if not folders:
        return spark.createDataFrame([], spec.schema)
    data = f"{table_path(root, spec)}/data"
    reader = spark.read.schema(spec.schema).option("basePath", data)
    return reader.parquet(*[f"{data}/{folder}" for folder in folders]).select(*spec.columns)


def data_folder() -> Column:
    """The data folder that a row of a stored table was read from."""
    return F.regexp_extract(F.input_file_name(), "/data/(load=.*)/[^/]*$", 1)


def _version_file(root: str, spec: TableSpec, number: int) -> str:
    return f"{table_path(root, spec)}/versions/{number:010d}"


def _folders(spark: SparkSession, root: str, spec: TableSpec, number: int) -> list[str] | None:
    """Data folders of a version; None if its file isn't complete (yet)."""
    fs, p = _fs(spark, _version_file(root, spec, number))
    stream = fs.open(p)
    try:
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()
    return lines[:-1] if lines[-1] == _LAST_LINE else None


def _version_numbers(spark: SparkSession, spec: TableSpec, root: str) -> list[int]:
    path = f"{table_path(root, spec)}/versions"
    return sorted(int(name) for name in list_folder(spark, path) if name.isdigit()) if path_exists(spark, path) else []


def versions(spark: SparkSession, spec: TableSpec, root: str) -> dict[int, list[str]]:
    """The stored versions of a table, oldest first, with their data folders. The last is what readers see."""
    found = {number: _folders(spark, root, spec, number) for number in _version_numbers(spark, spec, root)}
    return {number: folders for number, folders in found.items() if folders is not None}


def current_version(spark: SparkSession, spec: TableSpec, root: str) -> list[str] | None:
    """Data folders of the version that readers see; None if there is none. However
    many versions are stored, only the newest is read."""
    found = (_folders(spark, root, spec, number) for number in reversed(_version_numbers(spark, spec, root)))
    return next((folders for folders in found if folders is not None), None)


def publish(spark: SparkSession, spec: TableSpec, root: str, folders: list[str]) -> int:
    """Make ``folders`` the table's current version and return its number.
    Fails if another writer has taken that number in the meantime."""
    number = max(_version_numbers(spark, spec, root), default=0) + 1
    fs, p = _fs(spark, _version_file(root, spec, number))
    stream = fs.create(p, False)
    try:
        stream.write("\n".join([*folders, _LAST_LINE]).encode())
    finally:
        stream.close()
    return number


def replace_table(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str) -> str:
    """Write ``df`` as the new version of table ``spec`` under ``root``; returns the table path."""
    publish(spark, spec, root, write_version(spark, df, spec, root))
    return table_path(root, spec)


def is_among(column: str, values: list) -> Column:
    """Whether the column has one of the values, of which NULL can be one."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _partitions(spark: SparkSession, spec: TableSpec, root: str, folders: list[str]) -> list[str]:
    """``folders`` with those of whole partitioned tables listed by partition."""
    if not spec.partition_by:
        return folders
    data, out = f"{table_path(root, spec)}/data", []
    for folder in folders:
        if "/" in folder:
            out.append(folder)
        elif path_exists(spark, f"{data}/{folder}"):
            out += [f"{folder}/{name}" for name in list_folder(spark, f"{data}/{folder}") if "=" in name]
    return out


def current_folders(spark: SparkSession, spec: TableSpec, root: str) -> list[str]:
    """Data folders of the version that readers see, one for each partition."""
    return _partitions(spark, spec, root, current_version(spark, spec, root) or [])


def replace_partition(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str, value) -> str:
    """Replace partition ``spec.partition_by = value`` of a table by the rows
    of ``df`` that carry it, leaving the other partitions as they are."""
    return replace_partitions(spark, df, spec, root, [value])


def replace_partitions(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str, values) -> str:
    """Replace partitions ``spec.partition_by in values`` in one new version;
    values with no rows in ``df`` lose their old partition. NULL is a value too."""
    if not spec.partition_by:
        raise ValueError(f"{spec.name} is not partitioned")
    values = list(values)
    new = write_version(spark, df.where(is_among(spec.partition_by, values)), spec, root)
    replaced = {f"{spec.partition_by}={_NULL_PARTITION if value is None else value}" for value in values}
    kept = [folder for folder in current_folders(spark, spec, root) if folder.split("/")[1] not in replaced]
    publish(spark, spec, root, kept + _partitions(spark, spec, root, new))
    return table_path(root, spec)


def replace_folders(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str, folders: list[str]) -> str:
    """Replace some of the table's :func:`current_folders` by the rows of ``df`` in one new version."""
    new = write_version(spark, df, spec, root)
    kept = [folder for folder in current_folders(spark, spec, root) if folder not in folders]
    publish(spark, spec, root, kept + _partitions(spark, spec, root, new))
    return table_path(root, spec)


def roll_back(spark: SparkSession, spec: TableSpec, root: str) -> int:
    """Show the version before the current one again, as a new version. What
    it replaces stays stored, so a second call returns to it."""
    stored = list(versions(spark, spec, root).values())
    if len(stored) < 2:
        raise ValueError(f"{spec.name} has no earlier version")
    return publish(spark, spec, root, stored[-2])


def version_changes(spark: SparkSession, spec: TableSpec, root: str, old: int, new: int) -> DataFrame:
    """Rows that one version of a table has more often than the other, once
    each: ``change`` tells whether ``new`` has more (``added``) or ``old``
    (``removed``), and ``copies`` how many more. Files that both versions use aren't read."""
    stored = versions(spark, spec, root)
    before, after = (_partitions(spark, spec, root, stored[number]) for number in (old, new))
    removed = read_folders(spark, spec, root, [f for f in before if f not in after]).withColumn("more", F.lit(-1))
    added = read_folders(spark, spec, root, [f for f in after if f not in before]).withColumn("more", F.lit(1))
    changed = removed.unionByName(added).groupBy(*spec.columns).agg(F.sum("more").alias("more")).where("more != 0")
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    return changed.select(*spec.columns, change.alias("change"), F.abs("more").alias("copies"))


def discard_version(spark: SparkSession, spec: TableSpec, root: str, folders: list[str]) -> None:
    """Delete data folders that :func:`write_version` made in this process and that weren't published."""
    for folder in folders:
        path = f"{table_path(root, spec)}/data/{folder}"
        if path in _written:
            delete_path(spark, path)


def prune_versions(spark: SparkSession, spec: TableSpec, root: str, keep: int) -> list[int]:
    """Delete all but the current version and the ``keep`` before it; returns
    the numbers deleted. Files that a remaining version uses stay. So do
    versions with files of other processes: this one can't know who needs them.

    Data goes before the version file, so a call that stops part way is
    completed by the next one."""
    stored = versions(spark, spec, root)
    old = list(stored)[: -1 - keep]
    data = f"{table_path(root, spec)}/data"
    used = {f for number, folders in stored.items() if number not in old for f in folders}
    used |= set(_partitions(spark, spec, root, sorted(used)))
    deleted = []
    for number in old:
        if not all(f"{data}/{folder.split('/')[0]}" in _written for folder in stored[number]):
            continue
        for folder in _partitions(spark, spec, root, stored[number]):
            if folder not in used:
                delete_path(spark, f"{data}/{folder}")
        delete_path(spark, _version_file(root, spec, number))
        deleted.append(number)
    return deleted


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def append_rows(df: DataFrame, spec: TableSpec, root: str) -> str:
    """Add ``df`` to table ``spec`` under ``root`` as new files, creating the table if needed."""
    target = table_path(root, spec)
    _writer(df.select(*spec.columns), spec).mode("append").save(target)
    return target


def read_table(spark: SparkSession, spec: TableSpec, root: str, version: int | None = None) -> DataFrame:
    """Read the current (or given) version of a table with its declared schema, columns in spec order."""
    folders = versions(spark, spec, root)[version] if version else current_version(spark, spec, root)
    if folders is not None:
        return read_folders(spark, spec, root, folders)
    return spark.read.schema(spec.schema).parquet(table_path(root, spec)).select(*spec.columns)
