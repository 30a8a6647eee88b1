"""Publishing: analysis-ready exports (Parquet, xlsx, HTML) of the shared
sheet tables, and the end-to-end intake run.

Whole tables are published in versions (:mod:`herdbook.sinks.versions`): readers
keep the last complete one until the next is complete.  Other exports replace
their output folder (through Spark's overwrite commit) before they write.  Either
way a smaller snapshot leaves nothing stale behind.  A table is cleaned once and written as its Parquet snapshot
first; the xlsx and HTML exports then read that snapshot instead of
recomputing the cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators import admission, clean, quality
from herdbook.operators.changes import row_changes
from herdbook.operators import catalog as cat
from herdbook.operators.submissions import parse_workbook_names
from herdbook.plans._sql import ADMITTED_CTES, official
from herdbook.plans.intake import FINDINGS_CTE, _quality_inputs
from herdbook.plans.sharing import load_shared_table, sheet_catalog
from herdbook.session import job_dir
from herdbook.sinks import xlsx
from herdbook.sinks.files import FileSpec, begin_output, export_files, export_in_order
from herdbook.sinks.tables import write_table
from herdbook.sinks.versions import begin_version, finish_version, published_folder
from herdbook.sources.parquet import read_table, scan_table

HTML_PAGE_ROWS = 50_000
XLSX_DATA_ROWS = xlsx.MAX_ROWS - 1

# Exports that run at one time; one of a single table can leave a cluster idle.
TABLES_AT_ONCE = 8


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def table_title(stem: str, n: int, m: int) -> str:
    return f"{stem} — {n} rows × {m} cols"


# --- per-workbook exports of the cleaned readings ----------------------------


def export_xlsx_shards(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned gas readings as one xlsx per study workbook, rows ordered by
    start time then animal; a workbook beyond the format's row limit or a
    cell beyond its size limit is an error."""
    out = out or job_dir(spark, "exports/gas_readings_xlsx")
    df = load_shared_table(spark, base_dir)
    return export_xlsx_by(df, out, "study__sheets__gas_readings", "workbook_id", ["start_time", "animal_id"])


def export_xlsx_by(df: DataFrame, out: str, stem: str, shard_by: str, order_by: Sequence[str]) -> DataFrame:
    run_id = begin_output(df.sparkSession, out, "export_xlsx")
    spec = FileSpec("xlsx", stem, tuple(df.columns), XLSX_DATA_ROWS, overflow="error")
    m = export_files(df, out, run_id, spec, shard_by=shard_by, order_by=order_by)
    shard_type = df.schema[shard_by].dataType
    return m.select(F.col("shard").cast(shard_type).alias(shard_by), "n_rows")


EXPORT_XLSX_SHARDS_SQL = """
SELECT workbook_id, count(*) AS n_rows FROM gas_readings GROUP BY workbook_id
"""


def export_html_pages(
    spark: SparkSession, base_dir: str, out: str | None = None,
    stem: str = "study__sheets__gas_readings", page_rows: int = HTML_PAGE_ROWS,
) -> DataFrame:
    """The cleaned gas readings as standalone escaped HTML pages of at most
    ``page_rows`` rows, paged within each study workbook in start-time order."""
    out = out or job_dir(spark, "exports/gas_readings_html")
    df = load_shared_table(spark, base_dir)
    m_cols = len(df.columns)
    run_id = begin_output(spark, out, "export_html_pages")
    spec = FileSpec(
        "html", stem, tuple(df.columns), page_rows, overflow="split",
        title=lambda shard, page, n: table_title(stem, n, m_cols),
    )
    man = export_files(df, out, run_id, spec, shard_by="workbook_id", order_by=["start_time", "animal_id"])
    return man.select(
        F.col("shard").cast("bigint").alias("workbook_id"),
        F.col("part").cast("int").alias("page_no"),
        "n_rows",
        F.concat(F.lit(f"{stem} — "), F.col("n_rows").cast("string"), F.lit(f" rows × {m_cols} cols")).alias("title"),
    )


EXPORT_HTML_PAGES_SQL = """
WITH c AS (SELECT workbook_id, count(*) AS n FROM gas_readings GROUP BY workbook_id)
SELECT workbook_id, CAST(p AS INTEGER) AS page_no, CAST(least(50000, n - (p - 1) * 50000) AS BIGINT) AS n_rows,
       'study__sheets__gas_readings — ' || CAST(least(50000, n - (p - 1) * 50000) AS VARCHAR) || ' rows × 12 cols' AS title
FROM c, generate_series(1, CAST(ceil(n / 50000.0) AS BIGINT)) AS g(p)
"""


def export_in_sequence_order(spark: SparkSession, base_dir: str, out: str | None = None, part_rows: int = HTML_PAGE_ROWS) -> DataFrame:
    """The cleaned gas readings as numbered xlsx and HTML files that, read in order,
    keep the order of the ``sequence`` column, which they don't hold."""
    stem = "study__sheets__gas_readings"
    if not 0 < part_rows <= XLSX_DATA_ROWS:
        raise ValueError(f"a part holds 1 to {XLSX_DATA_ROWS} rows")
    rows = clean.timestamps_to_utc(_t(spark, base_dir, "gas_readings"))
    columns = tuple(clean.drop_lineage(rows).columns)
    out = out or job_dir(spark, "exports/gas_readings_in_order")
    run_id = begin_output(spark, out, "export_in_sequence_order")
    specs = [FileSpec(kind, stem, columns, part_rows, title=lambda shard, page, n: table_title(stem, n, len(columns))) for kind in ("xlsx", "html")]
    parts = export_in_order(rows, out, run_id, specs, "sequence")
    return parts.select(
        F.col("part").cast("int").alias("part_no"), "n_rows", F.col("first").alias("first_sequence"), F.col("last").alias("last_sequence")
    )


EXPORT_IN_SEQUENCE_ORDER_SQL = """
SELECT CAST(part + 1 AS INTEGER) AS part_no, count(*) AS n_rows, min(sequence) AS first_sequence, max(sequence) AS last_sequence
FROM (SELECT sequence, (row_number() OVER (ORDER BY sequence) - 1) // 50000 AS part FROM gas_readings) GROUP BY part
"""


# --- publishing whole tables --------------------------------------------------


@dataclass(frozen=True)
class Publication:
    """A table to publish: its catalog name and its rows."""

    share: str
    schema: str
    name: str
    rows: DataFrame


FORMATS = ("parquet", "xlsx", "html")


def export_table(cleaned: DataFrame, stem: str, base: str, run_id: str, formats: Sequence[str], page_rows: int) -> tuple[int, int]:
    """Write a cleaned table in every one of ``formats``: ``base/parquet``
    (snapshot), ``base/xlsx`` (workbooks split at the row limit) and
    ``base/html`` (pages titled with the table's size).  Returns its numbers of
    rows and columns.  A table without columns has nothing to write."""
    n_cols = len(cleaned.columns)
    if n_cols and "parquet" in formats:
        cleaned = write_table(cleaned, f"{base}/parquet")
    n_rows = cleaned.count()
    if n_cols and "xlsx" in formats:
        spec = FileSpec("xlsx", stem, tuple(cleaned.columns), XLSX_DATA_ROWS, overflow="split")
        export_files(cleaned, f"{base}/xlsx", run_id, spec)
    if n_cols and "html" in formats:
        title = table_title(stem, n_rows, n_cols)
        spec = FileSpec("html", stem, tuple(cleaned.columns), page_rows, title=lambda shard, page, n: title)
        export_files(cleaned, f"{base}/html", run_id, spec)
    return n_rows, n_cols


def publish_tables(
    spark: SparkSession, tables: Sequence[Publication], out: str,
    formats: Sequence[str] = FORMATS, page_rows: int = HTML_PAGE_ROWS,
) -> DataFrame:
    """Clean every table and export it to ``<stem>`` in a new version at ``out`` (see
    :func:`export_table`), which readers get once it is complete.  An empty catalog
    or a stem collision fails before anything is written.  Returns
    ``(stem, n_rows, n_cols)``, which the version holds as ``tables``."""
    named = cat.shared_tables(spark, [(t.share, t.schema, t.name, ()) for t in tables])
    cat.check_stems(named)
    version = begin_version(spark, out, "publish")
    summary = [
        (n.stem, *export_table(clean.clean_table(t.rows), n.stem, f"{version.folder}/{n.stem}", version.run_id, formats, page_rows))
        for t, n in zip(tables, named)
    ]
    report = write_table(spark.createDataFrame(summary, "stem string, n_rows bigint, n_cols int"), f"{version.folder}/tables")
    finish_version(version)
    return report


def publish_changes(
    spark: SparkSession, tables: Sequence[Publication], out: str,
    formats: Sequence[str] = FORMATS, page_rows: int = HTML_PAGE_ROWS,
) -> DataFrame:
    """:func:`publish_tables`, with a report of what changed since the last version.

    Returns ``(name, n_rows, n_added, n_removed)``.  The rows themselves are written
    to ``<stem>/changes`` before readers get the version.  All rows of a table that the
    last version lacks are added ones."""
    if "parquet" not in formats:
        raise ValueError("versions are compared by their Parquet snapshots")
    named = cat.shared_tables(spark, [(t.share, t.schema, t.name, ()) for t in tables])
    cat.check_stems(named)
    before = published_folder(spark, out)
    known = {row.stem for row in spark.read.parquet(f"{before}/tables").collect()} if before else set()
    version = begin_version(spark, out, "publish_changes")

    def publish(table: Publication, entry: cat.SharedTable) -> tuple[str, str, int, int, int]:
        base = f"{version.folder}/{entry.stem}"
        n_rows, _ = export_table(clean.clean_table(table.rows), entry.stem, base, version.run_id, formats, page_rows)
        new = spark.read.parquet(f"{base}/parquet")
        old = spark.read.parquet(f"{before}/{entry.stem}/parquet") if entry.stem in known else new.limit(0)
        changes = write_table(row_changes(old, new), f"{base}/changes")
        count = dict(changes.groupBy("_change").count().collect())
        return entry.stem, entry.name, n_rows, count.get("added", 0), count.get("removed", 0)

    # Small tables are written while the last tasks of a large one run.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        summary = list(pool.map(inheritable_thread_target(spark)(publish), tables, named))
    report = spark.createDataFrame(summary, "stem string, name string, n_rows bigint, n_added bigint, n_removed bigint")
    report = write_table(report, f"{version.folder}/tables")
    finish_version(version)
    return report.drop("stem")


def publish_all_tables(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Publish the four sheet tables under share ``study``, schema ``sheets``."""
    tables = [
        Publication(t.share, t.schema, t.name, scan_table(spark, t.paths)) for t in sheet_catalog(spark, base_dir)
    ]
    return publish_tables(spark, tables, out or job_dir(spark, "published/all"))


PUBLISH_ALL_TABLES_SQL = """
SELECT 'study__sheets__animals' AS stem, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_cols FROM animals
UNION ALL SELECT 'study__sheets__gas_readings', count(*), 12 FROM gas_readings
UNION ALL SELECT 'study__sheets__diet_nutrients', count(*), 5 FROM diet_nutrients
UNION ALL SELECT 'study__sheets__checklist_entries', count(*), 5 FROM checklist_entries
"""

ADMITTED_TABLES = ["animals", "gas_readings", "diet_nutrients"]


def publish_admitted_tables(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Publish only the admitted rows of the sheet tables, under share
    ``study``, schema ``admitted``."""
    admitted = admission.stored_admission(_t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries"))
    tables = [
        Publication("study", "admitted", name, admission.admitted_rows(_t(spark, base_dir, name), admitted))
        for name in ADMITTED_TABLES
    ]
    return publish_tables(spark, tables, out or job_dir(spark, "published/admitted"))


PUBLISH_ADMITTED_TABLES_SQL = f"""
WITH {ADMITTED_CTES}
SELECT 'study__admitted__animals' AS stem, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_cols
FROM animals WHERE workbook_id IN (SELECT workbook_id FROM admitted)
UNION ALL SELECT 'study__admitted__gas_readings', count(*), 12
FROM gas_readings WHERE workbook_id IN (SELECT workbook_id FROM admitted)
UNION ALL SELECT 'study__admitted__diet_nutrients', count(*), 5
FROM diet_nutrients WHERE workbook_id IN (SELECT workbook_id FROM admitted)
"""


# --- quality report pages -----------------------------------------------------


def export_quality_report_pages(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One escaped HTML page of quality findings per lab (workbooks without a
    lab share an ``unassigned`` page), rows ordered by workbook and rule."""
    ins = _quality_inputs(spark, base_dir)
    wb, agreement = ins[0], ins[1]
    findings = quality.quality_findings(*ins)
    names = parse_workbook_names(wb).where("valid").select("workbook_id", "global_no")
    labs = agreement.select(F.col("study_seq").alias("global_no"), "lab")
    with_lab = findings.join(names, "workbook_id", "left").join(labs, "global_no", "left").select(
        "lab", "workbook_id", "rule", "n"
    )
    out = out or job_dir(spark, "exports/quality_report_pages")
    run_id = begin_output(spark, out, "export_quality_report_pages")

    def title(lab, page, n):
        return f"{'unassigned' if lab is None else lab} — {n} rows × 3 cols"

    spec = FileSpec("html", "quality_report", ("workbook_id", "rule", "n"), 2**62, overflow="error", title=title)
    man = export_files(with_lab, out, run_id, spec, shard_by="lab", order_by=["workbook_id", "rule"])
    return man.select(
        F.col("shard").alias("lab"),
        "n_rows",
        F.concat(F.coalesce(F.col("shard"), F.lit("unassigned")), F.lit(" — "), F.col("n_rows").cast("string"),
                 F.lit(" rows × 3 cols")).alias("title"),
    )


EXPORT_QUALITY_REPORT_PAGES_SQL = f"""
WITH {FINDINGS_CTE}
SELECT d.lab, count(*) AS n_rows, coalesce(d.lab, 'unassigned') || ' — ' || CAST(count(*) AS VARCHAR) || ' rows × 3 cols' AS title
FROM findings f JOIN names n ON n.workbook_id = f.workbook_id
LEFT JOIN dua_studies d ON n.valid AND d.study_seq = n.global_no
GROUP BY d.lab
"""


# --- the intake run -----------------------------------------------------------


def intake_run(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Run intake end to end and write its outputs under ``out``:
    ``admitted/<table>`` (lineage dropped), ``held/<table>`` (with reason) and
    ``quality_report``; then return one row per workbook with its name,
    channel, gate and admission status, admitted row counts and findings.
    A rerun replaces all earlier intake output."""
    out = out or job_dir(spark, "intake")
    wb, agreement, ck, animals, readings_df, breeds = _quality_inputs(spark, base_dir)
    diet = _t(spark, base_dir, "diet_nutrients")
    sheets = {"animals": animals, "gas_readings": readings_df, "diet_nutrients": diet}
    begin_output(spark, out, "intake_run")
    status = admission.stored_admission(wb, ck)
    counts = []
    for name, df in sheets.items():
        clean.drop_lineage(admission.admitted_rows(df, status)).write.mode("overwrite").parquet(f"{out}/admitted/{name}")
        admission.rows_held(df, status).write.mode("overwrite").parquet(f"{out}/held/{name}")
        col = {"animals": "admitted_animals", "gas_readings": "admitted_readings", "diet_nutrients": "admitted_nutrients"}[name]
        counts.append(spark.read.parquet(f"{out}/admitted/{name}").groupBy("workbook_id").agg(F.count(F.lit(1)).alias(col)))
    report = quality.quality_report(wb, quality.quality_findings(wb, agreement, ck, animals, readings_df, breeds))
    report.write.mode("overwrite").parquet(f"{out}/quality_report")
    report = spark.read.parquet(f"{out}/quality_report")
    names = parse_workbook_names(wb).select("workbook_id", F.col("valid").alias("name_valid"))
    result = names.join(status, "workbook_id")
    for c in counts:
        result = result.join(c, "workbook_id", "left")
    result = result.join(report.select("workbook_id", "n_findings", "verified"), "workbook_id", "left")
    return result.select(
        "workbook_id", "name_valid", "official", "ready", "admitted",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("admitted_animals", "admitted_readings", "admitted_nutrients")],
        "n_findings", "verified",
    )


INTAKE_RUN_SQL = f"""
WITH {FINDINGS_CTE},
report AS (
  SELECT w.workbook_id, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS n_findings, coalesce(sum(f.n), 0) = 0 AS verified
  FROM workbooks w LEFT JOIN findings f ON f.workbook_id = w.workbook_id GROUP BY w.workbook_id
),
st AS (
  SELECT w.workbook_id, n.valid AS name_valid, {official('w.channel')} AS official, g.ready,
         {official('w.channel')} AND g.ready AS admitted
  FROM workbooks w JOIN names n ON n.workbook_id = w.workbook_id JOIN gate g ON g.workbook_id = w.workbook_id
)
SELECT st.workbook_id, st.name_valid, st.official, st.ready, st.admitted,
  CASE WHEN st.admitted THEN (SELECT count(*) FROM animals x WHERE x.workbook_id = st.workbook_id) ELSE 0 END AS admitted_animals,
  CASE WHEN st.admitted THEN (SELECT count(*) FROM gas_readings x WHERE x.workbook_id = st.workbook_id) ELSE 0 END AS admitted_readings,
  CASE WHEN st.admitted THEN (SELECT count(*) FROM diet_nutrients x WHERE x.workbook_id = st.workbook_id) ELSE 0 END AS admitted_nutrients,
  r.n_findings, r.verified
FROM st JOIN report r ON r.workbook_id = st.workbook_id
"""

