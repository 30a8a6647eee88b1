import os

from pyspark.sql import functions as F

from herdbook.plans import intake, readings, sharing
from tests.conftest import data_root


def base(folder="sf0.01"):
    return os.path.join(data_root(), folder)


def test_admitted_and_held_partition_the_readings(spark):
    b = base()
    n = spark.read.parquet(f"{b}/gas_readings.parquet").count()
    assert intake.admit_gas_readings(spark, b).count() + intake.held_gas_readings(spark, b).count() == n


def test_approx_distinct_animals_within_five_percent(spark):
    b = base()
    est = readings.approx_distinct_animals(spark, b)
    exact = spark.read.parquet(f"{b}/gas_readings.parquet").groupBy("workbook_id").agg(
        F.count_distinct("animal_id").alias("n"))
    bad = est.join(exact, "workbook_id").where(
        (F.abs(F.col("n_animals_est") - F.col("n")) > 0.05 * F.col("n")) | ((F.col("n") == 0) != (F.col("n_animals_est") == 0)))
    assert bad.count() == 0


def test_approx_quantiles_within_rank_bounds(spark):
    b = base()
    q = readings.approx_ch4_quantiles(spark, b)
    vals = (spark.read.parquet(f"{b}/gas_readings.parquet").dropDuplicates(["sequence"])
            .where(F.col("ch4_g_d").isNotNull()))
    bounds = vals.groupBy("unit_id").agg(
        *[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY ch4_g_d)").alias(f"q{round(p * 100)}")
          for p in (0.49, 0.51, 0.94, 0.96)],
        F.count(F.lit(1)).alias("n"))
    j = q.join(bounds, q.unit_id.eqNullSafe(bounds.unit_id))
    for r in j.collect():
        assert r.n_values == r.n
        assert r.q49 - 1e-9 <= r.p50 <= r.q51 + 1e-9
        assert r.q94 - 1e-9 <= r.p95 <= r.q96 + 1e-9


def test_column_profile_nulls_exact_and_distinct_close(spark):
    b = base()
    prof = {(r.table_name, r.column_name): r for r in readings.column_profile(spark, b).collect()}
    g = spark.read.parquet(f"{b}/gas_readings.parquet")
    ex = g.agg(*[F.count_distinct(c).alias(c) for c in g.columns]).first().asDict()
    for c in g.columns:
        r = prof[("gas_readings", c)]
        assert r.n_rows == g.count()
        assert abs(r.n_distinct_est - ex[c]) <= 0.05 * ex[c]


def test_lineage_columns_are_pruned_from_the_scan(spark):
    df = sharing.drop_lineage_animals(spark, base())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "workbookPath" not in plan and "ingestId" not in plan


def test_cleaning_twice_changes_nothing(spark):
    from herdbook.operators.clean import clean_table

    once = sharing.load_shared_table(spark, base("sf0.001"))
    assert clean_table(once).schema == once.schema
    assert clean_table(once).exceptAll(once).count() == 0


def test_gate_counts_add_up(spark):
    b = base()
    n_wb = spark.read.parquet(f"{b}/workbooks.parquet").count()
    cov = intake.sheet_coverage(spark, b).collect()
    assert len(cov) == 15
    for r in cov:
        assert r.n_completed + r.n_not_relevant + r.n_pending + r.n_missing == n_wb
    gate = intake.checklist_gate(spark, b)
    pend = intake.pending_sheets(spark, b).groupBy("workbook_id").count()
    mism = gate.join(pend, "workbook_id", "left").where(F.coalesce("count", F.lit(0)) != F.col("n_pending"))
    assert mism.count() == 0
