"""The contributor's data-quality report: findings per workbook and rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.text import trim_ws
from herdbook.operators.checklist import checklist_gate
from herdbook.operators.lookups import resolve_breed
from herdbook.operators.submissions import is_official, parse_workbook_names, reconcile_studies

# Rules of the quality report, in report order.
RULES = [
    "invalid_name",
    "unofficial_channel",
    "checklist_pending",
    "duplicate_study",
    "unexpected_study",
    "lab_mismatch",
    "breed_unresolved",
    "orphan_reading",
]


def quality_findings(
    workbooks: DataFrame,
    agreement: DataFrame,
    checklist: DataFrame,
    animals: DataFrame,
    readings: DataFrame,
    breeds: DataFrame,
) -> DataFrame:
    """One row per registered workbook and rule with a count ``n`` above 0.

    Workbook-level rules come from one row per workbook; the two row-level
    rules (unresolved breeds, orphan readings) are counted per workbook with
    partial aggregation over distinct rows, then joined to the registry so
    unregistered workbook ids are ignored.
    """
    names = parse_workbook_names(workbooks)
    gate = checklist_gate(workbooks, checklist).select("workbook_id", "n_pending")
    rec = reconcile_studies(agreement, workbooks).select(F.col("study_seq").alias("global_no"), "status")
    labs = agreement.select(F.col("study_seq").alias("global_no"), F.col("lab").alias("dua_lab"))
    wb = (
        workbooks.select("workbook_id", is_official(F.col("channel")).alias("official"))
        .join(names, "workbook_id")
        .join(gate, "workbook_id")
        .join(rec, "global_no", "left")
        .join(labs, "global_no", "left")
    )
    mismatch = F.col("valid") & F.col("dua_lab").isNotNull() & (F.lower(trim_ws("lab")) != F.lower(trim_ws("dua_lab")))

    def one(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    per_wb = wb.select(
        "workbook_id",
        F.array(
            F.struct(F.lit("invalid_name").alias("rule"), one(~F.col("valid")).alias("n")),
            F.struct(F.lit("unofficial_channel").alias("rule"), one(~F.col("official")).alias("n")),
            F.struct(F.lit("checklist_pending").alias("rule"), F.col("n_pending").cast("bigint").alias("n")),
            F.struct(F.lit("duplicate_study").alias("rule"), one(F.col("valid") & (F.col("status") == "duplicate")).alias("n")),
            F.struct(F.lit("unexpected_study").alias("rule"), one(F.col("valid") & (F.col("status") == "unexpected")).alias("n")),
            F.struct(F.lit("lab_mismatch").alias("rule"), one(mismatch).alias("n")),
        ).alias("f"),
    ).select("workbook_id", F.explode("f").alias("f")).select("workbook_id", "f.rule", "f.n")

    unresolved = (
        resolve_breed(animals.select("workbook_id", "breed", "sequence"), "breed", breeds)
        .where(F.col("status").isin("unknown", "ambiguous"))
        .groupBy("workbook_id")
        .agg(F.count_distinct("sequence").alias("n"))
        .withColumn("rule", F.lit("breed_unresolved"))
    )
    known = animals.select("workbook_id", "animal_id").where(F.col("animal_id").isNotNull()).distinct()
    orphans = (
        readings.select("workbook_id", "animal_id", "sequence")
        .join(known, ["workbook_id", "animal_id"], "left_anti")
        .groupBy("workbook_id")
        .agg(F.count_distinct("sequence").alias("n"))
        .withColumn("rule", F.lit("orphan_reading"))
    )
    registered = workbooks.select("workbook_id")
    row_level = unresolved.unionByName(orphans).join(registered, "workbook_id", "left_semi")
    return per_wb.unionByName(row_level.select("workbook_id", "rule", "n")).where(F.col("n") > 0)


def quality_report(workbooks: DataFrame, findings: DataFrame) -> DataFrame:
    """Per registered workbook: rules with findings, total findings, and
    ``verified`` exactly when there are none."""
    per = findings.groupBy("workbook_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rules"), F.sum("n").alias("n_findings")
    )
    j = workbooks.select("workbook_id").join(per, "workbook_id", "left")
    n = F.coalesce(F.col("n_findings"), F.lit(0)).cast("bigint")
    return j.select(
        "workbook_id",
        F.coalesce(F.col("n_rules"), F.lit(0)).cast("int").alias("n_rules"),
        n.alias("n_findings"),
        (n == 0).alias("verified"),
    )
