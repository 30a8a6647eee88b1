"""Admission of sheet rows: only rows of official workbooks whose checklist is
complete go on to publication; every other row is held with a reason.

The sheet tables are large and skewed by workbook; the admission table has one
row per workbook.  It is written once to the shared work folder and read back,
so every table is joined to the same stored gate and Spark chooses each join
from the table's real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.operators.checklist import checklist_gate
from herdbook.operators.submissions import is_official
from herdbook.session import job_dir, new_run_id


def workbook_admission(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per registered workbook: ``official``, ``ready`` and ``admitted``."""
    gate = checklist_gate(workbooks, checklist).select("workbook_id", "ready")
    return (
        workbooks.select("workbook_id", is_official(F.col("channel")).alias("official"))
        .join(gate, "workbook_id")
        .withColumn("admitted", F.col("official") & F.col("ready"))
    )


def admitted_workbooks(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Ids of the workbooks whose rows are admitted."""
    return workbook_admission(workbooks, checklist).where("admitted").select("workbook_id")


def stored_admission(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """:func:`workbook_admission`, written to a new folder and read back."""
    spark = workbooks.sparkSession
    folder = f"{job_dir(spark, 'admission')}/{new_run_id()}"
    workbook_admission(workbooks, checklist).write.parquet(folder)
    return spark.read.parquet(folder)


def admitted_rows(rows: DataFrame, admission: DataFrame) -> DataFrame:
    """The rows of a sheet table whose workbook ``admission`` admits, unchanged
    and with repeats kept."""
    return rows.join(admission.where("admitted").select("workbook_id"), "workbook_id", "left_semi").select(*rows.columns)


def admit_rows(rows: DataFrame, workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """:func:`admitted_rows` under the current checklist."""
    return admitted_rows(rows, stored_admission(workbooks, checklist))


def rows_held(rows: DataFrame, admission: DataFrame) -> DataFrame:
    """The rows not admitted, with ``reason``: ``unknown_workbook``,
    ``unofficial`` or ``not_ready``.  Together with :func:`admitted_rows` every
    input row is counted exactly once."""
    adm = admission.select("workbook_id", F.col("official").alias("_official"), F.col("admitted").alias("_admitted"))
    reason = (
        F.when(F.col("_official").isNull(), F.lit("unknown_workbook"))
        .when(~F.col("_official"), F.lit("unofficial"))
        .otherwise(F.lit("not_ready"))
    )
    return (
        rows.join(adm, "workbook_id", "left")
        .where(~F.coalesce(F.col("_admitted"), F.lit(False)))
        .withColumn("reason", reason)
        .drop("_official", "_admitted")
    )


def held_rows(rows: DataFrame, workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """:func:`rows_held` under the current checklist."""
    return rows_held(rows, stored_admission(workbooks, checklist))
