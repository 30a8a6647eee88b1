"""Submission rules: naming, official channel, one workbook per agreed study,
the 30-day deadline and the agreed order of studies within a lab.

Workbook-level tables are small next to the sheet tables; their joins are
left to Spark, which broadcasts a side only when its measured size is under
the broadcast threshold and otherwise shuffles both sides by key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdbook.functions.text import trim_ws
from herdbook.functions.workbook_names import parse_workbook_name
from herdbook.operators.checklist import checklist_gate, gate_with_sheets

# Channels of the shared online environment, compared trimmed and lower-cased.
OFFICIAL_CHANNELS = ("sharepoint", "teams")

DEADLINE_DAYS = 30
DEFAULT_AS_OF = _dt.date(2026, 10, 31)


def is_official(channel) -> F.Column:
    return F.coalesce(F.lower(trim_ws(channel)).isin(*OFFICIAL_CHANNELS), F.lit(False))


def official_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks submitted through the shared online environment; downloads,
    e-mail, blank and NULL channels are not official submissions."""
    return workbooks.where(is_official(F.col("channel")))


def parse_workbook_names(workbooks: DataFrame) -> DataFrame:
    """Per workbook: ``valid`` name, ``global_no``, ``lab`` and ``internal_no``."""
    p = parse_workbook_name("workbook_file")
    return workbooks.select(
        "workbook_id",
        p.getField("valid").alias("valid"),
        p.getField("global_no").alias("global_no"),
        p.getField("lab").alias("lab"),
        p.getField("internal_no").alias("internal_no"),
    )


def reconcile_studies(agreement: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One row per agreed study or study named by a validly named workbook:
    ``ok`` (agreed, one workbook), ``missing`` (none), ``duplicate`` (two or
    more) or ``unexpected`` (not in the agreement)."""
    counted = (
        parse_workbook_names(workbooks)
        .where("valid")
        .groupBy(F.col("global_no").alias("study_seq"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_workbooks"))
    )
    agreed = agreement.select("study_seq", F.lit(True).alias("_agreed"))
    j = agreed.join(counted, "study_seq", "full")
    n = F.coalesce(F.col("n_workbooks"), F.lit(0)).cast("int")
    status = (
        F.when(F.col("_agreed").isNull(), F.lit("unexpected"))
        .when(n == 0, F.lit("missing"))
        .when(n == 1, F.lit("ok"))
        .otherwise(F.lit("duplicate"))
    )
    return j.select("study_seq", n.alias("n_workbooks"), status.alias("status"))


def deadline_status(workbooks: DataFrame, checklist: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Checklist completion against 30 days from receipt of the workbook
    links: ready workbooks are ``on_time`` (day 30 included) or ``late``,
    others ``overdue`` after the due date at ``as_of``, else ``open``."""
    gate = checklist_gate(workbooks, checklist)
    return _deadline(workbooks, gate, as_of).select("workbook_id", "due_on", "completed_on", "status")


def _deadline(workbooks: DataFrame, gate: DataFrame, as_of: _dt.date) -> DataFrame:
    due = F.date_add("links_received_on", DEADLINE_DAYS)
    j = workbooks.select("workbook_id", due.alias("due_on")).join(gate, "workbook_id")
    status = (
        F.when(F.col("ready") & (F.col("completed_on") <= F.col("due_on")), F.lit("on_time"))
        .when(F.col("ready"), F.lit("late"))
        .when(F.lit(as_of) > F.col("due_on"), F.lit("overdue"))
        .otherwise(F.lit("open"))
    )
    return j.withColumn("status", status)


def overdue_reminders(
    workbooks: DataFrame, checklist: DataFrame, agreement: DataFrame, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """A reminder per overdue workbook: its study's data manager (NULL when
    the name is invalid, the study unknown or the contact blank), days past
    the due date and the data sheets still to finish, in workbook order."""
    gate = gate_with_sheets(workbooks, checklist)
    d = _deadline(workbooks, gate, as_of).where(F.col("status") == "overdue")
    names = parse_workbook_names(workbooks).where("valid").select("workbook_id", "global_no")
    managers = agreement.select(
        F.col("study_seq").alias("global_no"),
        F.when(F.length(trim_ws("data_manager")) > 0, F.col("data_manager")).alias("data_manager"),
    )
    return (
        d.join(names, "workbook_id", "left")
        .join(managers, "global_no", "left")
        .select(
            "workbook_id",
            "data_manager",
            F.datediff(F.lit(as_of), F.col("due_on")).cast("int").alias("days_overdue"),
            "pending",
        )
    )


def study_completion(agreement: DataFrame, workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per agreed study: ``completed_on``, the earliest completion among its
    ready official workbooks with a valid name, NULL when unfinished."""
    gate = checklist_gate(workbooks, checklist).where("ready")
    named = parse_workbook_names(workbooks).where("valid").select("workbook_id", "global_no")
    official = official_workbooks(workbooks).select("workbook_id")
    done = (
        gate.join(official, "workbook_id", "left_semi")
        .join(named, "workbook_id")
        .groupBy(F.col("global_no").alias("study_seq"))
        .agg(F.min("completed_on").alias("completed_on"))
    )
    return agreement.select("study_seq", "lab", "pos").join(done, "study_seq", "left")


def completion_order(agreement: DataFrame, workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Flag studies completed before an earlier-listed study of the same lab:
    some study with a smaller ``pos`` is unfinished or completed strictly
    later.  Same-day completions and unfinished studies are not flagged.

    The window is partitioned by lab and ordered by ``pos``; its frame of all
    smaller positions is a running maximum, so even a lab holding most
    studies is processed in one streaming pass without buffering.
    """
    far_future = F.lit(_dt.date(9999, 12, 31))
    w = Window.partitionBy("lab").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    s = study_completion(agreement, workbooks, checklist)
    earlier_max = F.max(F.coalesce(F.col("completed_on"), far_future)).over(w)
    flagged = F.coalesce(F.col("completed_on").isNotNull() & (earlier_max > F.col("completed_on")), F.lit(False))
    return s.select("study_seq", "lab", "pos", "completed_on", flagged.alias("flagged"))


def lab_mismatches(workbooks: DataFrame, agreement: DataFrame) -> DataFrame:
    """Validly named workbooks whose lab differs from the agreement's lab for
    the study they name (both trimmed, case ignored)."""
    names = parse_workbook_names(workbooks).where("valid")
    labs = agreement.select(F.col("study_seq"), F.col("lab").alias("dua_lab"))
    j = names.join(labs, names.global_no == labs.study_seq)
    differs = F.lower(trim_ws("lab")) != F.lower(trim_ws("dua_lab"))
    return j.where(differs).select(
        "workbook_id", "study_seq", F.col("lab").alias("name_lab"), "dua_lab"
    )


def lab_progress(agreement: DataFrame, workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per lab: studies agreed, received (ok or duplicate), duplicated,
    completed and completed out of order."""
    rec = reconcile_studies(agreement, workbooks).select("study_seq", "status")
    order = completion_order(agreement, workbooks, checklist).select("study_seq", "completed_on", "flagged")
    j = agreement.select("study_seq", "lab").join(rec, "study_seq", "left").join(order, "study_seq", "left")
    return j.groupBy("lab").agg(
        F.count(F.lit(1)).alias("n_studies"),
        F.count(F.when(F.col("status").isin("ok", "duplicate"), 1)).alias("n_received"),
        F.count(F.when(F.col("status") == "duplicate", 1)).alias("n_duplicate"),
        F.count("completed_on").alias("n_completed"),
        F.count(F.when(F.col("flagged"), 1)).alias("n_flagged"),
    )
