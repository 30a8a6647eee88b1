"""GreenFeed gas readings: per-animal and per-unit summaries and the checks
that keep bad visits out of them.

Readings are the largest table, skewed by workbook and by unit.  Every
summary aggregates with partial (map-side) aggregation, so a hot workbook or
unit is reduced on the executors before the shuffle.  "Exact repeats once" is
done by ingest ``sequence``, which identifies a row: rows equal in sequence
are copies, and hashing on it spreads rows evenly whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdbook.functions.times import MICROS_PER_DAY, utc_date, utc_month
from herdbook.operators.admission import admit_rows
from herdbook.operators.ranking import number_rows
from herdbook.sinks.tables import write_table


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per ingest ``sequence`` (copies of a sheet row share it)."""
    return df.dropDuplicates(["sequence"])


def daily_ch4_per_animal(readings: DataFrame, workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Admitted visits per workbook, animal and UTC day: visit count and mean
    methane and carbon dioxide flux."""
    adm = admit_rows(
        readings.select("workbook_id", "animal_id", "start_time", "ch4_g_d", "co2_g_d", "sequence"),
        workbooks,
        checklist,
    )
    return daily_fluxes(adm)


def daily_fluxes(readings: DataFrame) -> DataFrame:
    """Visits per workbook, animal and UTC day: their number and mean methane
    and carbon dioxide flux."""
    return (
        distinct_rows(readings.select("workbook_id", "animal_id", "start_time", "ch4_g_d", "co2_g_d", "sequence"))
        .groupBy("workbook_id", "animal_id", utc_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_visits"),
            F.avg("ch4_g_d").alias("mean_ch4_g_d"),
            F.avg("co2_g_d").alias("mean_co2_g_d"),
        )
    )


def unit_visit_counts(readings: DataFrame) -> DataFrame:
    """Visits per unit and UTC month with the animals and workbooks served."""
    r = distinct_rows(readings.select("unit_id", "start_time", "workbook_id", "animal_id", "sequence"))
    return r.groupBy("unit_id", utc_month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("workbook_id", "animal_id").alias("n_animals"),
        F.count_distinct("workbook_id").alias("n_workbooks"),
    )


def late_ingested_readings(readings: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per workbook with late readings (ingested more than ``lag_days`` after
    the visit): late rows, all rows and the largest delay in whole days."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("start_time")
    r = distinct_rows(readings.select("workbook_id", "start_time", "ingested_at", "sequence")).select(
        "workbook_id", lag.alias("lag")
    )
    return (
        r.groupBy("workbook_id")
        .agg(
            F.count(F.when(F.col("lag") > F.lit(lag_days * MICROS_PER_DAY), 1)).alias("n_late"),
            F.count(F.lit(1)).alias("n_rows"),
            F.floor(F.max("lag") / F.lit(MICROS_PER_DAY)).cast("int").alias("max_lag_days"),
        )
        .where(F.col("n_late") > 0)
    )


def invalid_visit_times(readings: DataFrame) -> DataFrame:
    """Visits whose end time is missing or before the start, repeats kept."""
    problem = (
        F.when(F.col("end_time").isNull(), F.lit("missing_end"))
        .when(F.col("end_time") < F.col("start_time"), F.lit("end_before_start"))
    )
    return (
        readings.select("workbook_id", "sequence", "start_time", "end_time", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def orphan_gas_readings(readings: DataFrame, animals: DataFrame) -> DataFrame:
    """Readings whose animal is not in the same workbook's animal sheet
    (exact text; NULL is always an orphan), per workbook and animal.

    The animal side is reduced to distinct (workbook, animal) keys before the
    anti join, which is keyed by both columns so a large workbook still
    spreads over many partitions.
    """
    known = animals.select("workbook_id", "animal_id").where(F.col("animal_id").isNotNull()).distinct()
    r = readings.select("workbook_id", "animal_id", "sequence")
    orphans = r.join(known, ["workbook_id", "animal_id"], "left_anti")
    return orphans.groupBy("workbook_id", "animal_id").agg(F.count_distinct("sequence").alias("n_rows"))


def unknown_units(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Readings from units missing from the device registry (or NULL), per
    unit."""
    reg = units.select("unit_id").distinct()
    r = readings.select("unit_id", "workbook_id", "start_time", "sequence").join(reg, "unit_id", "left_anti")
    return r.groupBy("unit_id").agg(
        F.count_distinct("sequence").alias("n_rows"),
        F.count_distinct("workbook_id").alias("n_workbooks"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def approx_distinct_animals(readings: DataFrame, size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL animals per workbook, from a sketch of
    ``2**size`` cells (standard error below 1%) that counts small numbers
    exactly; 0 when a workbook has none."""
    return readings.groupBy("workbook_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("animal_id", size)), F.lit(0)).cast("double").alias("n_animals_est")
    )


def approx_ch4_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of methane flux per unit from mergeable
    quantile sketches (rank error 1/accuracy), over distinct rows with a
    value; ``n_values`` is exact."""
    r = distinct_rows(readings.select("unit_id", "ch4_g_d", "sequence")).where(F.col("ch4_g_d").isNotNull())
    return r.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("ch4_g_d", 0.5, accuracy).alias("p50"),
        F.percentile_approx("ch4_g_d", 0.95, accuracy).alias("p95"),
    )


def suspect_values(
    measured: DataFrame, folder: str, spreads: float = 8.0, min_values: int = 10, group_rows: int = 1_000_000
) -> DataFrame:
    """The values of ``measured`` (``workbook_id``, ``column_name``, ``value`` and others)
    that lie more than ``spreads`` spreads from the median of their workbook's column,
    with ``median`` and ``spread``, the median distance from it.

    Columns of a workbook with fewer than ``min_values`` values, or half of them equal,
    have none.  Medians are exact.  Up to ``group_rows`` values of a group are gathered in
    one task, which takes one shuffle for both medians; larger groups are put in order over
    the cluster (:func:`_suspect_in_order`).  ``folder`` keeps the values."""
    group = ["workbook_id", "column_name"]
    measured = write_table(measured, f"{folder}/measured")
    large = measured.groupBy(*group).count().where(F.col("count") > group_rows).select(*group)
    large = F.broadcast(write_table(large, f"{folder}/large"))
    own = Window.partitionBy(*group)
    known = measured.join(large, group, "left_anti").withColumn("median", F.median("value").over(own)).withColumn("_values", F.count("value").over(own))
    known = known.where(F.col("_values") >= min_values).withColumn("_distance", F.abs(F.col("value") - F.col("median")))
    known = known.withColumn("spread", F.median("_distance").over(own))
    found = known.where((F.col("spread") > 0) & (F.col("_distance") > F.lit(spreads) * F.col("spread"))).select(*measured.columns, "median", "spread")
    if large.isEmpty():
        return found
    return found.union(_suspect_in_order(measured.join(large, group, "left_semi").select(*measured.columns), folder, spreads, min_values))


def _suspect_in_order(measured: DataFrame, folder: str, spreads: float, min_values: int) -> DataFrame:
    """:func:`suspect_values` for groups of any size: values are numbered in order, so
    that no task holds a whole workbook, and the middle ones averaged."""
    keyed = measured.withColumn("_key", F.struct("workbook_id", "column_name"))

    def middle(rows: DataFrame, value: str, name: str) -> tuple[DataFrame, DataFrame]:
        ordered = number_rows(rows, "_key", [value], f"{folder}/{name}")
        in_middle = F.col("_row").between(F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2))
        return ordered, ordered.where(in_middle).groupBy(F.col("_key").alias("_own")).agg(F.avg(value).alias(name), F.max("_total").alias("_values"))

    ordered, medians = middle(keyed, "value", "median")
    known = ordered.select(*keyed.columns).join(medians.where(F.col("_values") >= min_values), F.col("_key").eqNullSafe(F.col("_own")))
    known = known.select(*keyed.columns, "median").withColumn("_distance", F.abs(F.col("value") - F.col("median")))
    ordered, distances = middle(known, "_distance", "spread")
    far = ordered.join(distances.where("spread > 0").select("_own", "spread"), F.col("_key").eqNullSafe(F.col("_own")))
    return far.where(F.col("_distance") > F.lit(spreads) * F.col("spread")).select(*measured.columns, "median", "spread")

