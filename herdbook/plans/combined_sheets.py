"""Combining what all shared tables hold of one data sheet."""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from herdbook.functions.sheets import canonical_sheet
from herdbook.operators.clean import lineage_columns
from herdbook.session import job_dir
from herdbook.sinks.files import begin_output, remove_own_folder
from herdbook.sinks.tables import write_table
from herdbook.sources import sharing
from herdbook.sources.parquet import common_schema, conform, read_table, union_parts

TABLE = ["share", "schema", "name"]
FILE = StructField("_file", StringType())

# Sheets written at a time, so that small ones do not leave the cluster idle.
SHEETS_AT_ONCE = 4


def _usable_files(responses: DataFrame, contents: DataFrame, out: str, folder: str) -> DataFrame:
    """The stored data files of all tables that take part: ``sheet``, ``shared_by``,
    ``file``, ``layout`` and the ``folder`` of files with this layout.  Tables left out
    are written with the reason."""
    named = responses.withColumn("sheet", canonical_sheet("name"))
    files, rejected = sharing.resolve_table_files(named.where("sheet is not null"))
    wanted = files.groupBy(*TABLE, "url").agg(F.min("file_no").alias("file_no"))
    stored = write_table(sharing.store_files(wanted, contents, folder), f"{folder}/files")
    reasons = rejected.groupBy(*TABLE).agg(F.max("reason").alias("rejected"))
    missing = stored.groupBy(*TABLE).agg(F.max(F.col("path").isNull()).alias("missing"))
    reason = (
        F.when(F.col("sheet").isNull(), "no_data_sheet")
        .when(F.col("rejected").isNotNull(), F.col("rejected"))
        .when(F.col("missing"), "missing_file")
        .when(F.col("missing").isNull(), "empty")
    )
    tables = named.select(*TABLE, "sheet").distinct().join(reasons, TABLE, "left").join(missing, TABLE, "left")
    tables = write_table(tables.select(*TABLE, "sheet", reason.alias("reason")), f"{folder}/tables")
    write_table(tables.where("reason is not null").select(*TABLE, "reason"), f"{out}/left_out")
    used = stored.join(tables.where("reason is null"), TABLE).select(
        "sheet", F.struct(*TABLE).alias("shared_by"), "layout",
        F.regexp_extract("path", "[^/]+$", 0).alias("file"), F.regexp_extract("path", "^(.*)/[^/]+$", 1).alias("folder"),
    )
    return write_table(used, f"{folder}/used")


def _write_sheet(used: DataFrame, sheet: str, known: list[tuple[StructType, str]], path: str) -> list[tuple]:
    """Stack the files of one sheet, given their layouts and folders, at ``path``;
    returns name, type, rows and values of each column."""
    spark = used.sparkSession
    schema = common_schema(stored for stored, _ in known)
    schema = StructType([StructField(f.name.lower(), f.dataType) for f in schema])
    owners = used.where(F.col("sheet") == sheet).select("file", "shared_by")
    parts = []
    for stored, folder in known:
        rows = spark.read.schema(stored).parquet(folder).select("*", F.col("_metadata.file_name").alias(FILE.name))
        parts.append(conform(rows, StructType([*schema, FILE])))
    rows = union_parts(parts).join(owners, F.col(FILE.name) == F.col("file")).select("shared_by", *[f"`{name}`" for name in schema.names])
    counts = write_table(rows, path).agg(F.count("*"), *[F.count(f"`{name}`") for name in schema.names]).first()
    return [(sheet, f.name, f.dataType.simpleString(), counts[0], n) for f, n in zip(schema, counts[1:])]


def combine_sheets(responses: DataFrame, contents: DataFrame, out: str) -> DataFrame:
    """Stack the tables of each data sheet, whoever shares them, to one table per sheet
    at ``out/sheets/<sheet>``, and profile its columns.

    A table takes part if its name is that of a data sheet, all its responses are usable
    and every data file is readable; ``out/left_out`` names the others and the reason.
    ``shared_by`` tells each row's share, schema and table.  Lineage columns go.  A column
    has the common type of its files, with names compared in lower case.

    The profile has a row per sheet and column: ``sheet``, ``column_name``,
    ``column_type``, ``n_tables`` (tables with a file that has the column), ``n_rows`` of
    the sheet and ``n_values`` that are not NULL.

    Files with one schema lie in one folder and are read together, so there are as many
    scans as schemas, not as tables; a row finds its table by the name of its file.
    """
    spark = responses.sparkSession
    run_id = begin_output(spark, out, "combine_sheets")
    folder = f"{job_dir(spark, 'downloads')}/{run_id}"
    used = _usable_files(responses, contents, out, folder)
    layouts = defaultdict(list)
    for row in used.select("sheet", "layout", "folder").distinct().collect():
        stored = StructType.fromJson(json.loads(row.layout))
        lineage = lineage_columns(stored.names)
        layouts[row.sheet].append((StructType([f for f in stored if f.name not in lineage]), row.folder))
    with ThreadPoolExecutor(SHEETS_AT_ONCE) as pool:
        write = inheritable_thread_target(spark)(lambda item: _write_sheet(used, *item, f"{out}/sheets/{item[0]}"))
        found = [row for profile in pool.map(write, sorted(layouts.items())) for row in profile]
    held = [(sheet, path, name.lower()) for sheet, known in layouts.items() for stored, path in known for name in stored.names]
    holders = spark.createDataFrame(held, "sheet string, folder string, column_name string").join(used, ["sheet", "folder"])
    holders = holders.groupBy("sheet", "column_name").agg(F.count_distinct("shared_by").alias("n_tables"))
    profile = spark.createDataFrame(found, "sheet string, column_name string, column_type string, n_rows bigint, n_values bigint")
    profile = profile.join(holders, ["sheet", "column_name"]).select("sheet", "column_name", "column_type", "n_tables", "n_rows", "n_values")
    profile = write_table(profile, f"{out}/columns")
    remove_own_folder(folder, run_id)
    return profile


def combine_shared_sheets(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One table per data sheet from all saved query responses and data files."""
    responses, contents = (read_table(spark, base_dir, name) for name in ("query_responses", "shared_files"))
    return combine_sheets(responses, contents, out or job_dir(spark, "combined_sheets"))
