"""Jobs over shared tables: the catalog from saved listings, file resolution
from saved query responses, and loading a table ready for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from herdbook.operators import catalog as cat
from herdbook.operators import clean
from herdbook.session import job_dir, new_run_id
from herdbook.sinks.tables import write_table
from herdbook.sources import sharing
from herdbook.sources.parquet import read_table, scan_table as scan_files, table_path

# The study's sheet tables as a catalog, in listing order, under share
# "study" and schema "sheets".
SHEET_TABLES = ["animals", "gas_readings", "diet_nutrients", "checklist_entries"]
DEFAULT_SHARE = "study"
DEFAULT_SCHEMA = "sheets"


def sheet_catalog(
    spark: SparkSession, base_dir: str, tables: Sequence[str] = SHEET_TABLES,
    share: str = DEFAULT_SHARE, schema: str = DEFAULT_SCHEMA,
) -> list[cat.SharedTable]:
    """The sheet tables of a folder as catalog entries."""
    return cat.shared_tables(spark, [(share, schema, t, (table_path(base_dir, t),)) for t in tables])


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- catalog ----------------------------------------------------------------


def list_shared_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered catalog of (share, schema, table) from saved listings."""
    return sharing.list_shared_tables(_t(spark, base_dir, "share_listings"))


CATALOG_CTE = """sp AS (
  SELECT page_no, from_json(body, '{"items":[{"name":"VARCHAR"}]}').items AS items
  FROM share_listings WHERE kind = 'shares'
),
share_items AS (
  SELECT page_no, i, items[i].name AS share FROM sp, generate_series(1, len(items)) AS g(i)
),
shares AS (
  SELECT share, page_no AS share_page, i AS share_i FROM (
    SELECT *, row_number() OVER (PARTITION BY share ORDER BY page_no, i) AS rn
    FROM share_items WHERE share IS NOT NULL AND share <> '') WHERE rn = 1
),
tp AS (
  SELECT share AS listed_share, page_no,
         from_json(body, '{"items":[{"share":"VARCHAR","schema":"VARCHAR","name":"VARCHAR"}]}').items AS items
  FROM share_listings WHERE kind = 'tables'
),
table_items AS (
  SELECT listed_share, page_no, i, items[i] AS item FROM tp, generate_series(1, len(items)) AS g(i)
),
catalog AS (
  SELECT CAST(row_number() OVER (ORDER BY s.share_page, s.share_i, t.page_no, t.i) AS BIGINT) AS position,
         t.item.share AS share, t.item.schema AS schema, t.item.name AS name
  FROM table_items t JOIN shares s ON s.share = t.listed_share
)"""

LIST_SHARED_TABLES_SQL = f"""
WITH {CATALOG_CTE}
SELECT position, share, schema, name FROM catalog
"""


def export_stems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export stem of every listed table, Unicode and ASCII-only."""
    return cat.export_stems(list_shared_tables(spark, base_dir))


_STEM = r"regexp_replace(concat_ws('__', share, schema, name), '[^\p{L}\p{N}._-]', '_', 'g')"
_ASCII_STEM = r"regexp_replace(concat_ws('__', share, schema, name), '[^A-Za-z0-9._-]', '_', 'g')"

EXPORT_STEMS_SQL = f"""
WITH {CATALOG_CTE}
SELECT position, share, schema, name, {_STEM} AS stem, {_ASCII_STEM} AS ascii_stem FROM catalog
"""


def stem_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stems that two or more listed tables would export to."""
    return cat.stem_collisions(list_shared_tables(spark, base_dir))


STEM_COLLISIONS_SQL = f"""
WITH {CATALOG_CTE}
SELECT {_STEM} AS stem, CAST(count(DISTINCT (share, schema, name)) AS INTEGER) AS n_tables,
       list_sort(list(DISTINCT concat_ws('.', share, schema, name))) AS sources
FROM catalog GROUP BY 1 HAVING count(DISTINCT (share, schema, name)) >= 2
"""


# --- query responses --------------------------------------------------------


def resolve_table_files(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One row per data file url of each accepted query response; rejected
    responses are written with their reason to a side table."""
    files, rejected = sharing.resolve_table_files(_t(spark, base_dir, "query_responses"))
    write_table(rejected, out or job_dir(spark, "rejected_responses"))
    return files


RESPONSES_CTE = r"""resp AS (
  SELECT share, schema, name,
         list_filter(list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')), lambda x: x <> '') AS lines
  FROM query_responses
),
parsed AS (
  SELECT share, schema, name, lines, lines[3:] AS rest,
         CASE WHEN len(lines) < 2 THEN 'short'
              WHEN coalesce(list_bool_or(list_transform(lines[3:],
                   lambda x: NOT coalesce(json_valid(x) AND json_type(x::JSON) = 'OBJECT', false))), false)
              THEN 'invalid_json' END AS reason
  FROM resp
),
accepted AS (
  SELECT share, schema, name,
         list_filter(list_transform(rest, lambda x: {'url': json_extract_string(x, '$.file.url'),
                                               'size': TRY_CAST(json_extract_string(x, '$.file.size') AS BIGINT)}),
                     lambda f: f.url IS NOT NULL AND f.url <> '') AS files
  FROM parsed WHERE reason IS NULL
)"""

RESOLVE_TABLE_FILES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT share, schema, name, CAST(i AS INTEGER) AS file_no, files[i].url AS url
FROM accepted, generate_series(1, len(files)) AS g(i)
"""


def table_file_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted query response: number of data files and total bytes."""
    return sharing.table_file_sizes(_t(spark, base_dir, "query_responses"))


TABLE_FILE_SIZES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT share, schema, name, CAST(len(files) AS INTEGER) AS n_files,
       CAST(coalesce(list_sum(list_transform(files, lambda f: coalesce(f.size, 0))), 0) AS BIGINT) AS total_bytes
FROM accepted
"""


# Columns that :func:`load_table_by_name` gives by default.
MILK_COLUMNS = (
    "animal_id string, milked_at timestamp, milk_kg double, fat_pct double, protein_pct double, lactose_pct double, remarks string"
)


def load_table_by_name(
    spark: SparkSession, base_dir: str, share: str | None = None, schema: str | None = None, name: str = "Milk_data",
    columns: str | None = MILK_COLUMNS,
) -> DataFrame:
    """Load one shared table straight from its saved query response and the data files
    delivered with it, without listing or export.

    ``share`` and ``schema`` may be left open: then the first table with this ``name``
    is taken that has data files and all of them readable, or no rows come back.  A
    table that is named in full has to have a response, and no rejected one or
    unreadable file; without data files it is empty.  The result has the ``columns``
    asked for, NULL where a file lacks one, or with None all columns of its files;
    lineage columns are never among them."""
    wanted = StructType.fromDDL(columns) if columns else None
    responses = _t(spark, base_dir, "query_responses").where(F.col("name") == name)
    for part, value in (("share", share), ("schema", schema)):
        responses = responses.where(F.col(part) == value) if value is not None else responses
    table = ["share", "schema", "name"]
    files, rejected = sharing.resolve_table_files(responses)
    folder = f"{job_dir(spark, 'downloads')}/{new_run_id()}"
    stored = sharing.store_files(files.groupBy(*table, "url").agg(F.min("file_no").alias("file_no")), _t(spark, base_dir, "shared_files"), folder)
    alike = stored.groupBy(*table, "layout").agg(F.collect_list("path").alias("paths"), F.collect_list(F.when(F.col("path").isNull(), F.col("url"))).alias("missing"))
    known = alike.groupBy(*table).agg(F.collect_list(F.struct("layout", "paths", "missing")).alias("files"))
    answers = responses.select(*table).distinct().join(rejected.groupBy(*table).agg(F.max("reason").alias("reason")), table, "left").join(known, table, "left")
    found = answers.orderBy("share", "schema").collect()
    if share is None or schema is None:
        found = [t for t in found if t.reason is None and t.files and not any(part.missing for part in t.files)][:1]
    elif not found:
        raise ValueError(f"no query response for {share}.{schema}.{name}")
    for t in found:
        missing = [url for part in t.files or () for url in part.missing]
        if t.reason or missing:
            raise ValueError(f"{share}.{schema}.{name} can't be loaded: {t.reason or f'{len(missing)} data files are unreadable, e.g. {missing[0]}'}")
    return clean.drop_lineage(sharing.scan_layouts(spark, [(part.layout, part.paths) for t in found for part in t.files or ()], wanted))


def load_listed_table(spark: SparkSession, base_dir: str, stem: str | None = None) -> DataFrame:
    """One table of the saved listings, chosen by export stem, ready for analysis; the first
    listed one without a stem.  Only its own files are read.  An unknown stem is an error
    that names the listed ones, and so is a stem of several tables."""
    listed = cat.export_stems(list_shared_tables(spark, base_dir)).select("position", "share", "schema", "name", "stem")
    fitting = listed.where(F.col("stem") == stem) if stem is not None else listed.orderBy("position").limit(1)
    found = fitting.select("share", "schema", "name").distinct().collect()
    if not found:
        known = [row.stem for row in listed.select("stem").distinct().orderBy("stem").collect()]
        raise KeyError(f"no listed table with stem {stem!r}; listed stems: {', '.join(known) or 'none'}")
    if len(found) > 1:
        raise ValueError(f"{len(found)} listed tables have the stem {stem!r}")
    return clean.clean_table(load_table_by_name(spark, base_dir, *found[0], columns=None))


# --- loading and cleaning -----------------------------------------------------


def load_shared_table(spark: SparkSession, base_dir: str, stem: str | None = "study__sheets__gas_readings") -> DataFrame:
    """One catalog table, chosen by export stem, ready for analysis: lineage
    columns dropped and zoned timestamps as UTC wall-clock time.  No stem
    gives the first listed table; an unknown stem is an error naming the
    available stems."""
    t = cat.choose_table(sheet_catalog(spark, base_dir), stem)
    return clean.clean_table(scan_files(spark, t.paths))


LOAD_SHARED_TABLE_SQL = """
SELECT workbook_id, animal_id, unit_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       good_data_minutes, ch4_g_d, co2_g_d, o2_g_d, h2_g_d, airflow_l_s, timezone('UTC', ingested_at) AS ingested_at
FROM gas_readings
"""


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gas readings snapshot read under an explicit schema that widens
    ``unit_id`` to bigint."""
    stored = _t(spark, base_dir, "gas_readings").schema
    wider = StructType(
        [StructField(f.name, LongType(), True) if f.name == "unit_id" else f for f in stored.fields]
    )
    return scan_files(spark, [table_path(base_dir, "gas_readings")], wider)


SCAN_TABLE_SQL = """
SELECT * REPLACE (CAST(unit_id AS BIGINT) AS unit_id) FROM gas_readings
"""


def drop_lineage_animals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The animal sheet without lineage columns."""
    return clean.drop_lineage(_t(spark, base_dir, "animals"))


DROP_LINEAGE_SQL = """
SELECT workbook_id, animal_id, sex, breed, birth_date FROM animals
"""


def drop_lineage_legacy_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The animal sheet with only the six legacy lineage keys dropped."""
    return clean.drop_lineage(_t(spark, base_dir, "animals"), clean.LEGACY_LINEAGE_KEYS)


DROP_LINEAGE_LEGACY_KEYS_SQL = """
SELECT workbook_id, animal_id, sex, breed, birth_date, gateRunId, ingestRunId FROM animals
"""


def timestamps_to_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checklist with zoned timestamps as UTC wall-clock time."""
    return clean.timestamps_to_utc(_t(spark, base_dir, "checklist_entries"))


TIMESTAMPS_TO_UTC_SQL = """
SELECT workbook_id, sheet, status, notes, timezone('UTC', updated_at) AS updated_at FROM checklist_entries
"""

