"""Structured Streaming jobs over arriving claim documents and claim lines.

Sources are file streams over a landing folder (``claim_document_stream``,
``claim_line_stream``); each job starts a streaming query whose progress is
kept in a checkpoint folder, so a stopped job resumes where it left off.

Exactly-once output. Micro-batches may be replayed after a failure, so every
sink here is idempotent per batch:

- every output goes to a ``batch=N`` partition written with dynamic
  partition overwrite: a replay rewrites exactly its own files;
- upserted tables (monthly spend, the fact) are change logs: each batch
  writes the *full* current value of every key it changed, taken from the
  stream's state, and readers take each key's value from its latest batch
  (merge on read). No batch rewrites earlier data, so a micro-batch costs
  what it changed, not the size of the year it touched.
"""

from __future__ import annotations

import uuid
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.keys import supplier_key
from spendlake.functions.parsing import money, next_month_start
from spendlake.operators import ingest, star
from spendlake.operators.repeats import rows_not_in
from spendlake.schemas import CLAIM_DOCUMENTS, CLAIM_LINE_COLUMNS, CLAIM_LINES, TYPED_CLAIMS, TableSpec, with_fields
from spendlake.sources.storage import is_among, list_folder, path_exists

BATCH = "batch"


# Sources.
def claim_document_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered documents (``file_name``, ``received_at``, ``body``) landing
    as Parquet files under ``folder``, oldest file first."""
    return spark.readStream.schema(CLAIM_DOCUMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def claim_document_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 16) -> DataFrame:
    """JSON claim documents landing as files under ``folder`` (subfolders
    included, so a re-delivery can land beside the first delivery), as
    ``file_name`` (the file's own name), ``received_at`` (its modification
    time) and ``body`` (its whole text)."""
    raw = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("received_at"),
        F.col("value").alias("body"),
    )


def claim_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Staged claim lines (the 33 staged columns) landing as Parquet files."""
    return spark.readStream.schema(CLAIM_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


# Claim documents.
LOADED_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampNTZType())])
STREAMED_CLAIMS = T.StructType([T.StructField("file_name", T.StringType()), *TYPED_CLAIMS.fields])


def load_document_batch(docs: DataFrame, batch_id: int, claims_path: str, quarantine_path: str, loaded_path: str) -> None:
    """Load one micro-batch of documents: keep each file name's earliest
    delivery, skip names loaded by earlier batches, write the claims (by
    ``ano``) and the quarantined documents, and record the loaded names."""
    spark = docs.sparkSession
    first = docs.groupBy("file_name").agg(F.min_by(F.struct("received_at", "body"), "received_at").alias("d"))
    first = first.select("file_name", "d.received_at", "d.body")
    if path_exists(spark, loaded_path):
        seen = spark.read.schema(with_fields(LOADED_FILES, (BATCH, T.LongType()))).parquet(loaded_path).where(F.col(BATCH) < batch_id)
        first = first.join(seen.select("file_name"), "file_name", "left_anti")
    assessed = ingest.documents_with_reason(first).persist()
    try:
        good = assessed.where(F.col("reason").isNull())
        claims = ingest.claims_from_documents(good, keep=("file_name",))
        _write_batch_partition(claims, claims_path, batch_id, ("ano",))
        _write_batch_partition(assessed.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
        _write_batch_partition(assessed.select("file_name", "received_at"), loaded_path, batch_id)
    finally:
        assessed.unpersist()


def stream_claim_documents(
    documents: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest arriving documents into ``{root}/tab_cotas`` (by ``ano``),
    quarantining unloadable ones; each file name is loaded once, from its
    earliest delivery."""
    paths = (f"{root}/tab_cotas", f"{root}/quarantine", f"{root}/loaded_files")

    def each(batch: DataFrame, batch_id: int) -> None:
        load_document_batch(batch, batch_id, *paths)

    return _run(documents.writeStream.foreachBatch(each), checkpoint, available_now)


def streamed_claims(spark: SparkSession, root: str) -> DataFrame:
    """The claims loaded by :func:`stream_claim_documents` so far."""
    schema = with_fields(STREAMED_CLAIMS, (BATCH, T.LongType()))
    path = f"{root}/tab_cotas"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STREAMED_CLAIMS)
    return spark.read.schema(schema).parquet(path).select(*STREAMED_CLAIMS.fieldNames())


# Deduplicated claim lines.
ARRIVAL_MONTH = "arrival_month"
DISTINCT_LINES = with_fields(CLAIM_LINES, (ARRIVAL_MONTH, T.StringType()))
#: Lines that one task writes, about.
LINES_PER_WRITER = 500_000


def _not_stored(lines: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """Those of ``lines``, which are distinct, that no earlier batch stored. Only the months in which the old ones were loaded are read."""
    stored, found = _read_changes(lines.sparkSession, sink, DISTINCT_LINES), lines.drop("_old")
    months = [r[0] for r in lines.where("_old").select(ARRIVAL_MONTH).distinct().collect()] if stored is not None else []
    if not months:
        return found
    return rows_not_in(found, stored.where(F.col(ARRIVAL_MONTH).isin(months) & (F.col(BATCH) < batch_id)))


def stream_distinct_lines(
    lines: DataFrame, sink: str, checkpoint: str, remembered: str = "7 days", available_now: bool = True
) -> StreamingQuery:
    """Drop whole-line repeats as lines arrive, and keep every distinct line however late it comes.

    The stream's state holds the lines that landed within ``remembered``. That
    bounds it, and drops nearly all repeats. A line that was loaded longer ago
    may have a copy that the state has forgotten, so it is compared with the
    stored lines of its month too. A replayed batch replaces itself.

    Lines are shuffled once, to their state, and written by the tasks that then have them."""
    # Adding zero makes -0.0 the 0.0 that it equals.
    amounts = {f.name: F.col(f.name) + F.lit(0.0) for f in CLAIM_LINES.fields if isinstance(f.dataType, T.DoubleType)}
    landed = lines.withColumns(amounts | {"_landed": F.current_timestamp()}).withWatermark("_landed", remembered)
    recent = landed.dropDuplicatesWithinWatermark(list(CLAIM_LINE_COLUMNS))
    # A day is added because loaded_at has no time zone.
    forgotten = F.col("_landed") - F.expr(f"INTERVAL {remembered}") + F.expr("INTERVAL 1 DAY")
    is_old = F.coalesce(F.col("loaded_at").cast("timestamp") < forgotten, F.lit(True))
    month = F.coalesce(F.date_format("loaded_at", "yyyy-MM"), F.lit("none"))

    def each(batch: DataFrame, batch_id: int) -> None:
        marked = batch.select(*CLAIM_LINE_COLUMNS, month.alias(ARRIVAL_MONTH), is_old.alias("_old")).persist()
        try:
            writers = marked.count() // LINES_PER_WRITER + 1
            found = _not_stored(marked, sink, batch_id).coalesce(writers)
            _write_batch_partition(found, sink, batch_id, (ARRIVAL_MONTH,))
        finally:
            marked.unpersist()

    return _run(recent.writeStream.foreachBatch(each), checkpoint, available_now)


def streamed_distinct_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct lines written by :func:`stream_distinct_lines` so far."""
    found = _read_changes(spark, sink, DISTINCT_LINES)
    return (spark.createDataFrame([], DISTINCT_LINES) if found is None else found).select(*CLAIM_LINE_COLUMNS)


# Monthly spend per deputy.
MONTHLY = T.StructType(
    [
        T.StructField("numeroDeputadoID", T.LongType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("net_amount", T.DecimalType(28, 2)),
        T.StructField("lines", T.LongType()),
    ]
)
MONTHLY_SPEC = TableSpec("monthly_spend", MONTHLY, partition_by="ano")
MONTHLY_KEYS = ("numeroDeputadoID", "ano", "mes")
MONTHLY_SUMS = ("net_amount", "lines")


def latest_per_key(changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each key's row from its latest batch in a change log."""
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed_per_key(rows: DataFrame, keys: tuple[str, ...], sums: tuple[str, ...]) -> DataFrame:
    """Each key's sums over all batches; other columns follow from the key."""
    types = dict(rows.dtypes)
    rest = [c for c in rows.columns if c not in (*keys, *sums, BATCH)]
    return rows.groupBy(*keys).agg(
        *[F.sum(c).cast(types[c]).alias(c) for c in sums], *[F.first(c).alias(c) for c in rest]
    )


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch in the newest complete snapshot of a batch table, and the snapshot's folder."""
    folder = f"{path}_snapshots"
    if path_exists(spark, folder):
        for name in sorted(list_folder(spark, folder), reverse=True):
            if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
                return int(name.split("-")[0]), f"{folder}/{name}"
    return -1, None


def _read_sums(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...], sums: tuple[str, ...]) -> DataFrame | None:
    """The newest snapshot and all later batches of a table, added up."""
    changes = _read_changes(spark, path, schema)
    if changes is None:
        return None
    last, snapshot = _latest_snapshot(spark, path)
    rows = changes.where(F.col(BATCH) > last).select(*schema.fieldNames())
    if snapshot:
        rows = rows.unionByName(spark.read.schema(schema).parquet(snapshot))
    return summed_per_key(rows, keys, sums).select(*schema.fieldNames())


def _compact_sums(spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...], sums: tuple[str, ...]) -> None:
    """Store the sums so far as a snapshot beside the batches, named by the
    last batch it includes. Readers then skip batches up to that one, so one
    that is replayed later is not counted twice, and a snapshot that was not
    finished is not read. Run it while the stream is stopped."""
    current = _read_sums(spark, path, schema, keys, sums)
    if current is None:
        return
    last = _read_changes(spark, path, schema).agg(F.max(BATCH)).first()[0]
    if last is not None and last > _latest_snapshot(spark, path)[0]:
        current.write.parquet(f"{path}_snapshots/{last:012d}-{uuid.uuid4().hex[:12]}")


def compact_fact(spark: SparkSession, root: str) -> None:
    """Compact the batches of :func:`stream_fact_upsert`."""
    _compact_sums(spark, f"{root}/{UPSERT_FACT.name}", UPSERT_FACT.schema, FACT_KEYS, FACT_SUMS)


def compact_monthly_spend(spark: SparkSession, root: str) -> None:
    """Compact the batches of :func:`stream_monthly_spend`."""
    _compact_sums(spark, f"{root}/{MONTHLY_SPEC.name}", MONTHLY, MONTHLY_KEYS, MONTHLY_SUMS)


def _read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(with_fields(schema, (BATCH, T.LongType()))).parquet(path)


LATE_LIMIT_DAYS = 365


def stream_monthly_spend(
    lines: DataFrame, root: str, checkpoint: str, late_limit_days: int = LATE_LIMIT_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Keep ``{root}/monthly_spend`` current: net spend and line count per
    deputy and accrual month, ignoring sentinel receipts and lines loaded
    more than ``late_limit_days`` after the month ended. Each batch stores its
    own sums, which are added up on reading, so the stream keeps no state and a
    replayed batch replaces itself."""
    limit = next_month_start("ano", "mes") + F.expr(f"INTERVAL {int(late_limit_days)} DAYS")
    counted = star.not_sentinel(lines).where(F.col("loaded_at") <= limit)

    def each(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*MONTHLY_KEYS).agg(
            F.sum(money("valorLiquido")).cast("decimal(28,2)").alias("net_amount"), F.count(F.lit(1)).alias("lines")
        )
        _write_batch_partition(totals.select(*MONTHLY.fieldNames()), f"{root}/{MONTHLY_SPEC.name}", batch_id, ("ano",))

    writer = counted.writeStream.foreachBatch(each)
    return _run(writer, checkpoint, available_now)


def streamed_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """The monthly spend kept by :func:`stream_monthly_spend`."""
    found = _read_sums(spark, f"{root}/{MONTHLY_SPEC.name}", MONTHLY, MONTHLY_KEYS, MONTHLY_SUMS)
    return spark.createDataFrame([], MONTHLY) if found is None else found


# Supplier alerts.
ALERT_KEYS = ("numeroDeputadoID", "supplier_id", "ano", "mes")
ALERT_THRESHOLD = "20000.00"
GROUP_TOTALS = "group_sums"
#: A group's net, and what its lines above zero add up to, in cents.
ALERT_SUMS = ("cents", "gains")
ALERT_GROUPS = T.StructType(
    [
        T.StructField("numeroDeputadoID", T.LongType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
    ]
)
GROUP_SUMS = with_fields(ALERT_GROUPS, *[(c, T.LongType()) for c in ALERT_SUMS])
ALERT_ROWS = with_fields(ALERT_GROUPS, ("running_net", T.DecimalType(28, 2)), ("alert_time", T.TimestampNTZType()))


def _alert_candidates(spark: SparkSession, root: str, years: list[int | None], batch_id: int, limit: int) -> DataFrame:
    """Groups with lines in this batch that had an alert before or can pass ``limit`` now: the
    net ``before`` the batch, the net ``after`` it, and the time of the alert."""
    path = f"{root}/{GROUP_TOTALS}"
    last, snapshot = _latest_snapshot(spark, path)
    if last >= batch_id:  # A batch that runs again is part of the snapshot.
        last, snapshot = -1, None
    columns = [*ALERT_KEYS, *ALERT_SUMS, BATCH]
    sums = _read_changes(spark, path, GROUP_SUMS).where((F.col(BATCH) > last) & (F.col(BATCH) <= batch_id)).select(*columns)
    if snapshot:
        sums = sums.unionByName(spark.read.schema(GROUP_SUMS).parquet(snapshot).withColumn(BATCH, F.lit(last).cast("bigint")))
    rows = sums.withColumn("alert_time", F.lit(None).cast("timestamp_ntz"))
    alerts = _read_changes(spark, f"{root}/alerts", ALERT_ROWS)
    if alerts is not None:
        rows = rows.unionByName(alerts.where(F.col(BATCH) < batch_id).select(*ALERT_KEYS, BATCH, "alert_time"), allowMissingColumns=True)
    is_new = F.col(BATCH) == batch_id
    groups = rows.where(is_among("ano", years)).groupBy(*ALERT_KEYS).agg(
        F.coalesce(F.sum(F.when(~is_new, F.col("cents"))), F.lit(0)).alias("before"),
        F.sum("cents").alias("after"),
        F.sum(F.when(is_new, F.col("gains"))).alias("gains"),
        F.min("alert_time").alias("alert_time"),
    )
    can_pass = F.col("before") + F.col("gains") > limit
    return groups.where(F.col("gains").isNotNull() & (F.col("alert_time").isNotNull() | can_pass)).drop("gains")


def _first_above(lines: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """The groups whose running net passes ``limit`` within ``lines``, with the arrival time at which it first does."""
    asked = groups.select(*[F.col(c).alias(f"_{c}") for c in ALERT_KEYS], "before", "after")
    found = lines.join(asked, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ALERT_KEYS]))
    # Lines of one arrival time count together.
    at_time = found.groupBy(*ALERT_KEYS, "before", "after", "loaded_at").agg(F.sum("cents").alias("cents"))
    so_far = F.sum("cents").over(Window.partitionBy(*ALERT_KEYS).orderBy(F.col("loaded_at").asc_nulls_last()))
    above = at_time.withColumn("running", F.col("before") + so_far).where(F.col("running") > limit)
    return above.groupBy(*ALERT_KEYS, "after").agg(F.min("loaded_at").alias("alert_time"))


def stream_supplier_alerts(
    lines: DataFrame, root: str, checkpoint: str, threshold: str = ALERT_THRESHOLD, available_now: bool = True
) -> StreamingQuery:
    """Running net spend per deputy, supplier and accrual month; an alert is
    raised the first time it passes ``threshold``, stamped with the arrival
    time of the line that made it pass. Alerts are appended once to
    ``{root}/alerts``; running totals go to ``{root}/alert_totals``.

    Each batch stores its own sums per group and reads those of its accrual
    years. Only the lines of groups that can pass the threshold are put in
    order of arrival. The stream keeps no state, and a replayed batch replaces itself."""
    limit = int(Decimal(threshold).scaleb(2))
    counted = star.not_sentinel(lines).where(F.col("cnpjCPF").isNotNull()).select(
        "numeroDeputadoID",
        supplier_key("cnpjCPF").alias("supplier_id"),
        "ano",
        "mes",
        "loaded_at",
        F.coalesce(money("valorLiquido") * 100, F.lit(0)).cast("bigint").alias("cents"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sums = batch.groupBy(*ALERT_KEYS).agg(F.sum("cents").alias("cents"), F.sum(F.greatest("cents", F.lit(0))).alias("gains"))
        _write_batch_partition(sums.select(*GROUP_SUMS.fieldNames()), f"{root}/{GROUP_TOTALS}", batch_id, ("ano",))
        years = [r.ano for r in batch.select("ano").distinct().collect()]
        groups = _alert_candidates(spark, root, years, batch_id, limit).persist()
        try:
            raised = _first_above(batch, groups.where("alert_time IS NULL"), limit).persist()
            net = (F.col("after").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("running_net")
            known = groups.where("alert_time IS NOT NULL").drop("before").unionByName(raised)
            _write_batch_partition(known.select(*ALERT_KEYS, net, "alert_time"), f"{root}/alert_totals", batch_id)
            # Last, since the groups are read from it.
            _write_batch_partition(raised.select(*ALERT_KEYS, net, "alert_time"), f"{root}/alerts", batch_id)
            raised.unpersist()
        finally:
            groups.unpersist()

    return _run(counted.writeStream.foreachBatch(each), checkpoint, available_now)


def compact_supplier_alerts(spark: SparkSession, root: str) -> None:
    """Compact the sums of :func:`stream_supplier_alerts`."""
    _compact_sums(spark, f"{root}/{GROUP_TOTALS}", GROUP_SUMS, ALERT_KEYS, ALERT_SUMS)


def streamed_alerts(spark: SparkSession, root: str, threshold: str = ALERT_THRESHOLD) -> DataFrame:
    """Groups whose latest running net passes the threshold, with their
    final net and first alert time."""
    changes = _read_changes(spark, f"{root}/alert_totals", ALERT_ROWS)
    if changes is None:
        return spark.createDataFrame(
            [], "numeroDeputadoID bigint, supplier_id string, ano int, mes int, final_net decimal(28,2), alert_time timestamp_ntz"
        )
    latest = latest_per_key(changes, ALERT_KEYS)
    final = latest.select(*ALERT_KEYS, F.col("running_net").alias("final_net"), "alert_time")
    return final.where(F.col("final_net") > F.lit(threshold).cast("decimal(28,2)"))


# Upserted expense fact.
FACT_KEYS = (*[f"raw_{c}" for c in star.RECEIPT_GROUPING], "accrual_year")
FACT_SUMS = ("receipt_amount", "canceled_amount", "net_amount")


def _upsert_fact_schema() -> T.StructType:
    from spendlake.schemas import EXPENSE, claim_field_type

    fields = list(EXPENSE.fields)
    for c in star.RECEIPT_GROUPING:
        fields.append(T.StructField(f"raw_{c}", claim_field_type(c)))
    return T.StructType(fields)


UPSERT_FACT = TableSpec("tab_expense", _upsert_fact_schema(), partition_by="accrual_year")


def stream_fact_upsert(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the fact under ``{root}/tab_expense`` current. Each batch stores
    its own sums per raw receipt grouping by accrual year, and readers add them
    up: the stream keeps no state, whatever its age, and a replayed batch
    replaces itself. The stored rows carry the raw grouping fields, which
    identify a row across batches."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = star.fact_from_sums(star.receipt_sums(batch), keep_raw=True).select(*UPSERT_FACT.columns)
        _write_batch_partition(rows, f"{root}/{UPSERT_FACT.name}", batch_id, ("accrual_year",))

    writer = lines.writeStream.foreachBatch(each)
    return _run(writer, checkpoint, available_now)


def streamed_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact kept by :func:`stream_fact_upsert`, with the eleven fact columns."""
    found = _read_sums(spark, f"{root}/{UPSERT_FACT.name}", UPSERT_FACT.schema, FACT_KEYS, FACT_SUMS)
    return (spark.createDataFrame([], UPSERT_FACT.schema) if found is None else found).select(*star.FACT_COLUMNS)
