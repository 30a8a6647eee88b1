"""Turning received study workbooks into consolidated sheet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.functions.sheets import EXPECTED_SHEETS
from herdbook.operators import workbook_sheets as sheets
from herdbook.operators.submissions import official_workbooks
from herdbook.session import job_dir
from herdbook.sinks.files import begin_output
from herdbook.sinks.tables import write_table
from herdbook.sources.parquet import read_table
from herdbook.sources.workbooks import file_name, sheet_rows


def read_received_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of all sheets of the received workbook files, damaged files left
    out: ``(workbookPath, workbookFile, sheet, row_no, cells)``."""
    rows = sheet_rows(read_table(spark, base_dir, "workbook_files")).where("sheet is not null")
    return rows.select("workbookPath", file_name("workbookPath").alias("workbookFile"), "sheet", "row_no", "cells")


def ingest_workbook_files(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Consolidate the finished workbooks among the received files.

    Returns one row per file: ``path``, ``status`` (``unofficial``, ``damaged``,
    ``held`` for unfinished sheets, else ``ingested``), ``n_pending`` sheets and
    ``n_rows`` taken over.  Writes ``tables/<sheet>`` for each of the fifteen data
    sheets and ``damaged`` (path and reason) to ``out``, which the run replaces.
    Every file is parsed once, into ``sheet_rows``.
    """
    out = out or job_dir(spark, "workbook_intake")
    begin_output(spark, out, "ingest_workbook_files")
    files = read_table(spark, base_dir, "workbook_files")
    rows = write_table(sheet_rows(files), f"{out}/sheet_rows")
    faults = rows.where("sheet is null").select("workbookPath", F.col("cells")[0].alias("reason"))
    damaged = write_table(faults, f"{out}/damaged")

    official = official_workbooks(read_table(spark, base_dir, "workbooks")).select("workbook_id", F.lit(True).alias("official"))
    pending = sheets.pending_in_checklist(rows.where("sheet is not null"))
    judged = (
        files.select(F.col("path").alias("workbookPath"), "workbook_id")
        .join(official, "workbook_id", "left")
        .join(damaged, "workbookPath", "left")
        .join(pending, "workbookPath", "left")
        .withColumn("n_pending", F.when(F.col("reason").isNull(), F.coalesce("n_pending", F.lit(len(EXPECTED_SHEETS)))))
        .select(
            "workbookPath",
            F.when(F.col("official").isNull(), "unofficial")
            .when(F.col("reason").isNotNull(), "damaged")
            .when(F.col("n_pending") > 0, "held")
            .otherwise("ingested")
            .alias("status"),
            "n_pending",
        )
    )
    judged = write_table(judged, f"{out}/files")

    finished = judged.where("status = 'ingested'").select("workbookPath")
    data = sheets.data_rows(rows.join(finished, "workbookPath", "left_semi"))
    data.write.mode("overwrite").partitionBy("data_sheet").parquet(f"{out}/data_rows")
    data = spark.read.schema(data.schema).parquet(f"{out}/data_rows")
    for sheet, columns in sheets.sheet_columns(data).items():
        write_table(sheets.sheet_table(data, sheet, columns), f"{out}/tables/{sheet}")

    taken = data.groupBy("workbookPath").agg(F.count(F.lit(1)).alias("n_rows"))
    return judged.join(taken, "workbookPath", "left").select(
        F.col("workbookPath").alias("path"), "status", "n_pending", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
