"""Publishing everything that a sharing server lists: from the saved listings
and query responses to analysis-ready files."""

from __future__ import annotations

import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyarrow import ArrowException
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from herdbook.functions.text import export_stem
from herdbook.operators.clean import clean_table, lineage_columns
from herdbook.plans.publish import FORMATS, HTML_PAGE_ROWS, TABLES_AT_ONCE, XLSX_DATA_ROWS, export_table, table_title
from herdbook.session import job_dir, new_run_id
from herdbook.sinks.small_tables import export_small_tables
from herdbook.sinks.tables import write_table
from herdbook.sinks.versions import begin_version, finish_version
from herdbook.sources import sharing
from herdbook.sources.parquet import common_schema, read_table, scan_files

log = logging.getLogger(__name__)

TABLE = ["share", "schema", "name"]

# Columns that tables exported together have in all.
COLUMNS_AT_ONCE = 500

# Types that only Spark's own Parquet files keep.
SPARK_ONLY = re.compile(r"interval|time\(")

FAILURES = (PySparkException, Py4JError, ArrowException, OSError)


def resolve_catalog(listings: DataFrame, responses: DataFrame, contents: DataFrame, folder: str) -> DataFrame:
    """One row per listed table: its name, ``stem``, ``status``, ``n_files``, ``n_rows``
    and data ``files``, which are copied from ``contents`` to ``folder``, as ``layout`` and
    ``paths``.

    The status is the first that applies: ``collision`` (another table has the
    stem), ``no_response``, ``short`` or ``invalid_json`` (a rejected response),
    ``missing_file``, ``empty`` (no data files), else ``published``."""
    listed = sharing.list_shared_tables(listings).select(*TABLE).distinct().withColumn("stem", export_stem(*TABLE))
    shared_stems = listed.groupBy("stem").agg((F.count(F.lit(1)) > 1).alias("collides"))
    files, rejected = sharing.resolve_table_files(responses)
    answered = responses.select(*TABLE).distinct().withColumn("answered", F.lit(True))
    reasons = rejected.groupBy(*TABLE).agg(F.max("reason").alias("reason"))
    wanted = files.groupBy(*TABLE, "url").agg(F.min("file_no").alias("file_no")).join(listed.select(*TABLE), TABLE, "left_semi")
    alike = sharing.store_files(wanted, contents, folder).groupBy(*TABLE, "layout").agg(
        F.min("file_no").alias("file_no"),
        F.count_if(F.col("path").isNull()).alias("n_missing"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.sum("n_rows").alias("n_rows"),
    )
    stored = alike.groupBy(*TABLE).agg(
        F.sum("n_missing").alias("n_missing"), F.sum(F.size("paths")).alias("n_files"), F.sum("n_rows").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct("file_no", "layout", "paths"))).alias("files"),
    )
    status = (
        F.when(F.col("collides"), "collision")
        .when(F.col("answered").isNull(), "no_response")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("n_missing") > 0, "missing_file")
        .when(F.col("files").isNull(), "empty")
        .otherwise("published")
    )
    known = listed.join(shared_stems, "stem")
    for part in (answered, reasons, stored):
        known = known.join(part, TABLE, "left")
    return known.select(*TABLE, "stem", status.alias("status"), "n_files", "n_rows", "files")


class _CleanedTables(Mapping):
    """Cleaned tables by stem, each opened when it is asked for."""

    def __init__(self, catalog: DataFrame, stems: Iterable[str]):
        self._catalog, self._stems = catalog, dict.fromkeys(stems)

    def __getitem__(self, stem: str) -> DataFrame:
        if stem not in self._stems:
            raise KeyError(stem)
        entry = self._catalog.where((F.col("stem") == stem) & (F.col("status") == "published")).first()
        return clean_table(sharing.scan_layouts(self._catalog.sparkSession, [(part.layout, part.paths) for part in entry.files]))

    def __iter__(self) -> Iterator[str]:
        return iter(self._stems)

    def __len__(self) -> int:
        return len(self._stems)


class _Listed(NamedTuple):
    """A table to publish: its row of the catalog and its columns, as shared."""

    entry: Row
    schema: StructType

    @property
    def columns(self) -> list[str]:
        dropped = set(lineage_columns(self.schema.names))
        return [name for name in self.schema.names if name not in dropped]


def _compatible(tables: Iterable[_Listed]) -> list[list[_Listed]]:
    """Groups of tables that can be read as one, since columns of one name have one type."""
    alike = defaultdict(list)
    for table in tables:
        alike[table.schema.json()].append(table)
    groups: list[tuple[dict[str, DataType], list[_Listed]]] = []
    for members in alike.values():
        types = {field.name.lower(): field.dataType for field in members[0].schema}
        for known, inside in groups:
            if len(known | types) <= COLUMNS_AT_ONCE and all(known.get(name, kind) == kind for name, kind in types.items()):
                known.update(types)
                inside += members
                break
        else:
            groups.append((types, members))
    return [members for _, members in groups]


def publish_catalog(
    listings: DataFrame, responses: DataFrame, contents: DataFrame, out: str,
    formats: Sequence[str] = FORMATS, page_rows: int = HTML_PAGE_ROWS,
) -> tuple[DataFrame, Mapping[str, DataFrame]]:
    """Load, clean and export every listed table, and return a report and the
    cleaned tables by stem.

    The report has a row per table: ``share``, ``schema``, ``name``, ``stem``,
    ``status`` (see :func:`resolve_catalog`), ``n_files``, ``n_rows`` and
    ``n_cols``.  A column whose type differs between files gets their common type.  A
    table that fails all the same has the status ``failed``, the reason goes to the
    log, and the others are still published.  Files go to ``<stem>/<format>`` in a new
    version at ``out``; without ``formats`` nothing at ``out`` changes.  An empty
    catalog is an error.

    Tables that fit on a page are exported together, so the number of Spark jobs grows
    with the data and not with the number of tables.  Only the catalog reaches the
    driver, without the paths of files of such tables."""
    spark = listings.sparkSession
    folder = f"{job_dir(spark, 'downloads')}/{new_run_id()}"
    catalog = write_table(resolve_catalog(listings, responses, contents, folder), f"{folder}/catalog")
    published = catalog.where("status = 'published'")
    parts = published.select("stem", F.explode("files").alias("part")).select("stem", "part.layout", "part.paths")
    layouts = {
        row.key: (StructType.fromJson(json.loads(row.layout)), row.folder)
        for row in parts.groupBy(F.md5("layout").alias("key"), "layout").agg(F.min(F.regexp_replace(F.col("paths")[0], "/[^/]*$", "")).alias("folder")).collect()
    }
    entries = catalog.select(
        *TABLE, "stem", "status", "n_files", "n_rows", F.when(F.col("status") == "published", F.transform("files", lambda part: F.md5(part["layout"]))).alias("layouts")
    ).collect()
    if not entries:
        raise ValueError("the listings name no tables")
    schemas = {tuple(e.layouts): common_schema(layouts[key][0] for key in e.layouts) for e in entries if e.layouts}
    listed = {e.stem: _Listed(e, schemas[tuple(e.layouts)]) for e in entries if e.layouts}
    version = begin_version(spark, out, "publish_catalog") if formats else None

    def alone(table: _Listed) -> set[str]:
        """Export one table; returns its stem if that fails."""
        entry = table.entry
        try:
            export_table(_CleanedTables(catalog, [entry.stem])[entry.stem], entry.stem, f"{version.folder}/{entry.stem}", version.run_id, formats, page_rows)
            return set()
        except FAILURES:
            log.exception("%s.%s.%s was not published", entry.share, entry.schema, entry.name)
            return {entry.stem}

    def together(tables: Sequence[_Listed], again: bool = False) -> set[str]:
        """Export tables in one job; returns the stems of those that fail.  If the job
        fails, each half is tried again with its own files only."""
        members = spark.createDataFrame([(table.entry.stem,) for table in tables], "stem string")
        try:
            if again:
                files = [(StructType.fromJson(json.loads(part.layout)), part.paths) for part in parts.join(members, "stem", "left_semi").collect()]
            else:
                files = [layouts[key] for key in sorted({key for table in tables for key in table.entry.layouts})]
                files = [(layout, [folder]) for layout, folder in files]
            schema = common_schema(table.schema for table in {table.schema.json(): table for table in tables}.values())
            rows = clean_table(scan_files(spark, files, schema, F.col("_metadata.file_name").alias("_file")))
            owners = parts.join(members, "stem", "left_semi").select(F.col("stem").alias("_stem"), F.explode("paths").alias("_file"))
            rows = rows.join(owners.withColumn("_file", F.substring_index("_file", "/", -1)), "_file").drop("_file")
            sizes = [(table.entry.stem, table.columns, table.entry.n_rows) for table in tables]
            failed = export_small_tables(rows, sizes, version.folder, formats, table_title)
            for stem, reason in failed.items():
                log.error("%s was not published: %s", stem, reason)
            return set(failed)
        except FAILURES:
            if len(tables) == 1:
                log.exception("%s was not published", tables[0].entry.stem)
                return {tables[0].entry.stem}
            half = len(tables) // 2
            return together(tables[:half], True) | together(tables[half:], True)

    failed: set[str] = set()
    if version:
        written = [table for table in listed.values() if table.columns]
        small = [table for table in written if table.entry.n_rows <= min(page_rows, XLSX_DATA_ROWS) and not SPARK_ONLY.search(table.schema.simpleString())]
        groups = _compatible(small)
        large = {table.entry.stem for table in written} - {table.entry.stem for table in small}
        jobs = [(together, group) if len(group) > 1 else (alone, group[0]) for group in groups] + [(alone, listed[stem]) for stem in large]
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            failed = set().union(*pool.map(inheritable_thread_target(spark)(lambda job: job[0](job[1])), jobs))
    report = []
    for entry in entries:
        done = entry.status == "published" and entry.stem not in failed
        status = "failed" if entry.stem in failed and entry.status == "published" else entry.status
        report.append((*entry[:4], status, *((entry.n_files, entry.n_rows, len(listed[entry.stem].columns)) if done else (0, 0, 0))))
    columns = "share string, schema string, name string, stem string, status string, n_files bigint, n_rows bigint, n_cols int"
    report = spark.createDataFrame(report, columns)
    if version:
        report = write_table(report, f"{version.folder}/tables")
        finish_version(version)
    return report, _CleanedTables(catalog, listed.keys() - failed)


def publish_shared_catalog(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Publish every table that the saved listings name, from its query response
    and data files, in all formats.  A rerun picks up new tables, columns and
    rows.  Returns the report of :func:`publish_catalog`."""
    sources = [read_table(spark, base_dir, name) for name in ("share_listings", "query_responses", "shared_files")]
    return publish_catalog(*sources, out or job_dir(spark, "published/catalog"))[0]
