"""Streaming intake of the ingest tables and keyed merges.

Every streaming job reads the table's folder as a file stream, keeps a
checkpoint, and runs until the available files are processed
(``availableNow``); run again, it resumes from the checkpoint with the files
added since.  Sinks are exactly-once: the Parquet file sink commits through
its log, and ``foreachBatch`` writes each micro-batch to a folder named by its
batch id with overwrite, so a replayed batch replaces itself.

Running totals are stored as per-batch partial aggregates of mergeable
measures (counts, maxima) and combined on read; only de-duplication keeps
per-key state in Spark's state store.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.times import utc_date
from herdbook.operators import admission, checklist, clean
from herdbook.plans._sql import ADMITTED_CTES, STATE_CTES, utc_date as sql_utc_date
from herdbook.session import job_dir, qualified
from herdbook.sinks.files import filesystem
from herdbook.sources.parquet import read_table, table_path
from herdbook.streaming.merge import BUCKET, merge_into, read_target, replace_by_key, stored_table


def ingest_stream(spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table of ``base_dir``; its schema is taken from
    the files already there."""
    path = table_path(base_dir, table)
    f, root = filesystem(qualified(spark, path))
    if f.get_file_info(root).type == pafs.FileType.Directory:
        # A folder of deliveries: every Parquet file below it, at any depth.
        schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir.rstrip("/"))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def append_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder, exactly once."""
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def batches_to_folder(stream: DataFrame, out: str, checkpoint: str, transform=None) -> None:
    """Write each micro-batch (through ``transform``, if given) to
    ``out/batch=<id>``, replacing a replayed one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (transform(batch) if transform else batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def _dirs(spark: SparkSession, base_dir: str, job: str, out: str | None) -> tuple[str, str]:
    """Data and checkpoint folders; by default each input has its own."""
    base = out or f"{job_dir(spark, job)}/{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}"
    return f"{base}/data", f"{base}/checkpoint"


# --- append-only streams -----------------------------------------------------


def stream_publish_gas_readings(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Clean ingested readings as they arrive (lineage dropped, UTC
    wall-clock times) and append them to the published Parquet folder."""
    data, ckpt = _dirs(spark, base_dir, "streams/published_gas_readings", out)
    s = ingest_stream(spark, base_dir, "gas_readings")
    append_stream(clean.clean_table(s), data, ckpt)
    return spark.read.parquet(data)


def stream_admit_gas_readings(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Admit ingested readings against the current checklist gate and append
    them to the admitted table."""
    data, ckpt = _dirs(spark, base_dir, "streams/admitted_gas_readings", out)
    ids = admission.admitted_workbooks(read_table(spark, base_dir, "workbooks"), read_table(spark, base_dir, "checklist_entries"))
    s = ingest_stream(spark, base_dir, "gas_readings")
    append_stream(s.join(ids, "workbook_id", "left_semi").select(*s.columns), data, ckpt)
    return spark.read.parquet(data)


def stream_dedupe_gas_readings(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Keep each ingested reading once, however far apart its re-deliveries
    arrive: the state store remembers every ingest sequence seen."""
    data, ckpt = _dirs(spark, base_dir, "streams/distinct_gas_readings", out)
    s = ingest_stream(spark, base_dir, "gas_readings")
    append_stream(s.dropDuplicates(["sequence"]), data, ckpt)
    return spark.read.parquet(data)


STREAM_DEDUPE_GAS_READINGS_SQL = "SELECT DISTINCT * FROM gas_readings"


# --- running totals ------------------------------------------------------------


def stream_workbook_row_counts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running row counts and latest ingest time per workbook."""
    data, ckpt = _dirs(spark, base_dir, "streams/workbook_row_counts", out)
    s = ingest_stream(spark, base_dir, "gas_readings").select("workbook_id", "ingested_at")

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("workbook_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.max("ingested_at").alias("last_ingested_at")
        )

    batches_to_folder(s, data, ckpt, transform=partial)
    return (
        spark.read.parquet(data)
        .groupBy("workbook_id")
        .agg(F.sum("n_rows").alias("n_rows"), F.max("last_ingested_at").alias("last_ingested_at"))
    )


STREAM_WORKBOOK_ROW_COUNTS_SQL = """
SELECT workbook_id, count(*) AS n_rows, max(ingested_at) AS last_ingested_at FROM gas_readings GROUP BY workbook_id
"""


def stream_daily_unit_visits(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Distinct visits per unit and UTC day of the visit (event time), late
    readings counted in their own day."""
    data, ckpt = _dirs(spark, base_dir, "streams/daily_unit_visits", out)
    s = ingest_stream(spark, base_dir, "gas_readings").select("unit_id", "start_time", "sequence")
    distinct = s.dropDuplicates(["sequence"])

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("unit_id", utc_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("n_visits"))

    batches_to_folder(distinct, data, ckpt, transform=partial)
    return spark.read.parquet(data).groupBy("unit_id", "day").agg(F.sum("n_visits").alias("n_visits"))


STREAM_DAILY_UNIT_VISITS_SQL = f"""
SELECT unit_id, {sql_utc_date('start_time')} AS day, count(*) AS n_visits
FROM (SELECT DISTINCT * FROM gas_readings) GROUP BY ALL
"""


def merge_gate_batch(spark: SparkSession, target: str, books: DataFrame) -> None:
    """Merge ``workbook_id, saves`` rows into the gate table keyed by
    workbook.  Only the ranges of workbooks in the batch are rewritten; the rule is
    a maximum per sheet, so a batch may be merged again."""
    merge_into(
        spark, target, books, ["workbook_id"], lambda df: checklist.merge_saves(df, "workbook_id", BUCKET), bucket=_book_range()
    )


def stream_checklist_gate(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readiness per registered workbook, kept up to date as checklist saves
    stream in.  Each micro-batch updates its own workbooks in the stored gate
    table.  Workbooks registered since the last run get their row first; saves of
    workbooks not registered yet are kept for the run that finds them registered."""
    base = out or f"{job_dir(spark, 'streams/workbook_gate')}/{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}"
    gate = f"{base}/gate"
    books = read_table(spark, base_dir, "workbooks").select("workbook_id").where("workbook_id IS NOT NULL")
    stored = stored_table(spark, gate)
    new = books if stored is None else books.join(stored, "workbook_id", "left_anti")
    new = new.withColumn("saves", F.array().cast("array<struct<sheet:string,_hi:bigint,_lo:bigint>>"))
    if not new.isEmpty():
        merge_gate_batch(spark, gate, new)

    def update(batch: DataFrame, _: int) -> None:
        changed = checklist.saves_by_workbook(batch).persist()
        merge_gate_batch(spark, gate, changed)
        changed.unpersist()

    _run(ingest_stream(spark, base_dir, "checklist_entries").writeStream.foreachBatch(update), f"{base}/checkpoint")
    stored = stored_table(spark, gate)
    rows = checklist.merge_saves(new, "workbook_id") if stored is None else stored
    return rows.join(books, "workbook_id", "left_semi").select("workbook_id", "ready", "n_pending", "completed_on")


# --- keyed merges ----------------------------------------------------------------

# Workbook ids are given in order of registration.  Tables keyed by workbook are
# cut into ranges of so many ids: their number grows with the table, and the
# workbooks being filled in at one time share a few of them.
BOOK_RANGE = 4096


def _book_range() -> Column:
    return F.floor(F.col("workbook_id") / BOOK_RANGE).cast("int")


def merge_checklist_batch(spark: SparkSession, target: str, saves: DataFrame) -> None:
    """Merge a batch of checklist saves into the current-status table keyed by
    (workbook_id, sheet): later saves replace the stored state, saves at the
    same time join it, earlier ones are ignored.  The rule is a maximum, so
    batches may come in any order and any number of times."""
    batch = checklist.checklist_saves(saves).groupBy("workbook_id", "sheet").agg(*checklist.state_aggs())

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("workbook_id", "sheet", "_bucket").agg(F.max("_hi").alias("_hi"), F.max("_lo").alias("_lo"))

    merge_into(spark, target, batch, ["workbook_id", "sheet"], combine, bucket=_book_range())


def checklist_status_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged current-status table as ``(workbook_id, sheet,
    last_saved_at, is_final)``."""
    return checklist.state_columns(read_target(spark, target)).select("workbook_id", "sheet", "last_saved_at", "is_final")


def _within(column: str, first: dt.date, end: dt.date) -> Column:
    """Whether a timestamp lies from the start of one UTC day to that of
    another; a plain range, which reaches the scan."""
    start, stop = (dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in (first, end))
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(stop))


def _next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _groups(values: list, size: int) -> list[list]:
    return [values[i : i + size] for i in range(0, len(values), size)]


def upsert_checklist_status(spark: SparkSession, base_dir: str, out: str | None = None,
                            days_per_merge: int = 32) -> DataFrame:
    """Merge the checklist history, one batch per UTC day of the saves, into
    the current-status table, newest days first and the newest group of days
    applied twice.  The merge rule is a maximum, so merging several day
    batches in one call equals applying them one after another; each call
    takes ``days_per_merge`` of them."""
    target = (out or job_dir(spark, "merged/checklist_status")) + f"/run-{_stamp()}"
    saves = read_table(spark, base_dir, "checklist_entries")
    days = [r.day for r in saves.select(utc_date("updated_at").alias("day")).distinct().orderBy(F.col("day").desc()).collect()]
    groups = _groups(days, days_per_merge)
    for g in groups[:1] + groups:
        merge_checklist_batch(spark, target, saves.where(_within("updated_at", g[-1], g[0] + dt.timedelta(days=1))))
    if not days:
        return checklist.sheet_states(saves).select("workbook_id", "sheet", "last_saved_at", "is_final")
    return checklist_status_table(spark, target)


UPSERT_CHECKLIST_STATUS_SQL = f"""
WITH {STATE_CTES}
SELECT workbook_id, sheet, last_saved_at, hi <= 1 AS is_final FROM state
"""

READING_COLUMNS = [
    "sequence", "workbook_id", "animal_id", "unit_id", "start_time", "end_time", "good_data_minutes",
    "ch4_g_d", "co2_g_d", "o2_g_d", "h2_g_d", "airflow_l_s", "ingested_at",
]


def merge_readings_batch(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge cleaned readings into the published table keyed by ingest
    sequence: new sequences are inserted, known ones replaced.  Deliveries of
    a reading share their ingest time, so only the batch's months are rewritten."""
    cleaned = clean.timestamps_to_utc(batch.select(*READING_COLUMNS))
    month = (F.year("ingested_at") * 12 + F.month("ingested_at") - 1).cast("int")
    merge_into(spark, target, cleaned, ["sequence"], replace_by_key(["sequence"], READING_COLUMNS), bucket=month)


def upsert_admitted_readings(spark: SparkSession, base_dir: str, out: str | None = None,
                             months_per_merge: int = 8) -> DataFrame:
    """Merge the admitted readings into the published table in batches by
    UTC ingest month, newest first, the newest group applied twice; each
    merge call takes ``months_per_merge`` monthly batches."""
    target = (out or job_dir(spark, "merged/admitted_readings")) + f"/run-{_stamp()}"
    admitted = admission.admit_rows(
        read_table(spark, base_dir, "gas_readings"), read_table(spark, base_dir, "workbooks"),
        read_table(spark, base_dir, "checklist_entries"),
    )
    month = F.trunc(utc_date("ingested_at"), "month").alias("month")
    months = [r.month for r in admitted.select(month).distinct().orderBy(F.col("month").desc()).collect()]
    groups = _groups(months, months_per_merge)
    for g in groups[:1] + groups:
        merge_readings_batch(spark, target, admitted.where(_within("ingested_at", g[-1], _next_month(g[0]))))
    if not months:
        return spark.createDataFrame([], clean.timestamps_to_utc(admitted.select(*READING_COLUMNS)).schema)
    return read_target(spark, target).select(*READING_COLUMNS)


UPSERT_ADMITTED_READINGS_SQL = f"""
WITH {ADMITTED_CTES}
SELECT DISTINCT sequence, workbook_id, animal_id, unit_id, timezone('UTC', start_time) AS start_time,
       timezone('UTC', end_time) AS end_time, good_data_minutes, ch4_g_d, co2_g_d, o2_g_d, h2_g_d, airflow_l_s,
       timezone('UTC', ingested_at) AS ingested_at
FROM gas_readings WHERE workbook_id IN (SELECT workbook_id FROM admitted)
"""


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")

