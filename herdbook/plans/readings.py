"""Jobs over the GreenFeed gas readings and the sheet-table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators import profiling, readings
from herdbook.plans._sql import ADMITTED_CTES, utc_date
from herdbook.session import job_dir, new_run_id
from herdbook.sinks.files import remove_own_folder
from herdbook.sinks.tables import write_table
from herdbook.sources.parquet import read_table, union_parts

SHEET_TABLES = ["animals", "gas_readings", "diet_nutrients", "checklist_entries"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def daily_ch4_per_animal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admitted visits per animal and UTC day with mean CH4 and CO2 flux."""
    return readings.daily_ch4_per_animal(
        _t(spark, base_dir, "gas_readings"), _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries")
    )


DAILY_CH4_PER_ANIMAL_SQL = f"""
WITH {ADMITTED_CTES}
SELECT workbook_id, animal_id, {utc_date('start_time')} AS day, count(*) AS n_visits,
       avg(ch4_g_d) AS mean_ch4_g_d, avg(co2_g_d) AS mean_co2_g_d
FROM (SELECT DISTINCT * FROM gas_readings) r
WHERE workbook_id IN (SELECT workbook_id FROM admitted)
GROUP BY ALL
"""


def unit_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per GreenFeed unit and UTC month, with animals and workbooks served."""
    return readings.unit_visit_counts(_t(spark, base_dir, "gas_readings"))


UNIT_VISIT_COUNTS_SQL = f"""
SELECT unit_id, CAST(date_trunc('month', {utc_date('start_time')}) AS DATE) AS month, count(*) AS n_visits,
       count(DISTINCT CASE WHEN animal_id IS NOT NULL THEN (workbook_id, animal_id) END) AS n_animals,
       count(DISTINCT workbook_id) AS n_workbooks
FROM (SELECT DISTINCT * FROM gas_readings)
GROUP BY ALL
"""


def late_ingested_readings(spark: SparkSession, base_dir: str, lag_days: int = 30) -> DataFrame:
    """Per workbook: readings ingested more than ``lag_days`` after the visit."""
    return readings.late_ingested_readings(_t(spark, base_dir, "gas_readings"), lag_days)


LATE_INGESTED_READINGS_SQL = """
WITH r AS (
  SELECT workbook_id, epoch_us(ingested_at) - epoch_us(start_time) AS lag FROM (SELECT DISTINCT * FROM gas_readings)
)
SELECT workbook_id, count(*) FILTER (WHERE lag > 30 * 86400000000) AS n_late, count(*) AS n_rows,
       CAST(floor(max(lag) / 86400000000) AS INTEGER) AS max_lag_days
FROM r GROUP BY workbook_id
HAVING count(*) FILTER (WHERE lag > 30 * 86400000000) > 0
"""


def invalid_visit_times(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine visits whose end time is missing or before the start; the
    rows are written to the quarantine table and read back."""
    out = out or job_dir(spark, "quarantine/invalid_visit_times")
    return write_table(readings.invalid_visit_times(_t(spark, base_dir, "gas_readings")), out)


INVALID_VISIT_TIMES_SQL = """
SELECT workbook_id, sequence, start_time, end_time,
       CASE WHEN end_time IS NULL THEN 'missing_end' ELSE 'end_before_start' END AS problem
FROM gas_readings WHERE end_time IS NULL OR end_time < start_time
"""


def orphan_gas_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose animal is not in the workbook's animal sheet."""
    return readings.orphan_gas_readings(_t(spark, base_dir, "gas_readings"), _t(spark, base_dir, "animals"))


ORPHAN_GAS_READINGS_SQL = """
SELECT workbook_id, animal_id, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM gas_readings) r
WHERE NOT EXISTS (SELECT 1 FROM animals a WHERE a.workbook_id = r.workbook_id AND a.animal_id = r.animal_id)
GROUP BY ALL
"""


def unknown_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings from units missing from the device registry."""
    return readings.unknown_units(_t(spark, base_dir, "gas_readings"), _t(spark, base_dir, "greenfeed_units"))


UNKNOWN_UNITS_SQL = """
SELECT unit_id, count(*) AS n_rows, count(DISTINCT workbook_id) AS n_workbooks,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM (SELECT DISTINCT * FROM gas_readings) r
WHERE unit_id IS NULL OR unit_id NOT IN (SELECT unit_id FROM greenfeed_units WHERE unit_id IS NOT NULL)
GROUP BY unit_id
"""


def approx_distinct_animals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct animals measured per workbook."""
    return readings.approx_distinct_animals(_t(spark, base_dir, "gas_readings"))


def approx_ch4_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of methane flux per unit."""
    return readings.approx_ch4_quantiles(_t(spark, base_dir, "gas_readings"))


def _sheet_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, base_dir, name) for name in SHEET_TABLES}


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every sheet-table column."""
    return profiling.column_profile(_sheet_tables(spark, base_dir))


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and non-lineage column counts of each sheet table."""
    return profiling.table_shapes(_sheet_tables(spark, base_dir))


TABLE_SHAPES_SQL = """
SELECT 'animals' AS table_name, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_cols FROM animals
UNION ALL SELECT 'gas_readings', count(*), 12 FROM gas_readings
UNION ALL SELECT 'diet_nutrients', count(*), 5 FROM diet_nutrients
UNION ALL SELECT 'checklist_entries', count(*), 5 FROM checklist_entries
"""

# Sheet tables identify a row by ingest sequence (equal sequences are copies);
# the checklist has no row key, so whole rows are compared.
ROW_IDENTITY = {"animals": ["sequence"], "gas_readings": ["sequence"], "diet_nutrients": ["sequence"]}


def duplicate_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks whose sheet or checklist rows were delivered more than once."""
    return profiling.duplicate_sheet_rows(_sheet_tables(spark, base_dir), ROW_IDENTITY)


DUPLICATE_SHEET_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, workbook_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct,
       count(*) - count(DISTINCT r) AS n_extra
FROM (SELECT workbook_id, {t} AS r FROM {t}) GROUP BY workbook_id HAVING count(*) > count(DISTINCT r)"""
    for t in SHEET_TABLES
)


def workbook_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registered workbook's rows in every sheet table and the checklist."""
    return profiling.workbook_row_counts(
        _t(spark, base_dir, "workbooks"),
        {
            "n_animals": _t(spark, base_dir, "animals"),
            "n_readings": _t(spark, base_dir, "gas_readings"),
            "n_nutrients": _t(spark, base_dir, "diet_nutrients"),
            "n_checklist": _t(spark, base_dir, "checklist_entries"),
        },
    )


WORKBOOK_ROW_COUNTS_SQL = """
SELECT w.workbook_id,
  (SELECT count(*) FROM animals x WHERE x.workbook_id = w.workbook_id) AS n_animals,
  (SELECT count(*) FROM gas_readings x WHERE x.workbook_id = w.workbook_id) AS n_readings,
  (SELECT count(*) FROM diet_nutrients x WHERE x.workbook_id = w.workbook_id) AS n_nutrients,
  (SELECT count(*) FROM checklist_entries x WHERE x.workbook_id = w.workbook_id) AS n_checklist
FROM workbooks w
"""


# Measured columns of the sheet tables.
MEASURED = {
    "gas_readings": ["ch4_g_d", "co2_g_d", "o2_g_d", "h2_g_d"],
    "intake_per_day": ["dmi_kg"],
    "milk": ["milk_kg", "fat_pct", "protein_pct", "lactose_pct"],
    "body_weight": ["weight_kg"],
}


def suspect_measurements(spark: SparkSession, base_dir: str, spreads: float = 8.0, min_values: int = 10) -> DataFrame:
    """Measurements far from the rest of their workbook, for contributors to check, in
    every measurement sheet and whatever the workbook's state."""
    parts = []
    for name, columns in MEASURED.items():
        rows = readings.distinct_rows(_t(spark, base_dir, name).select("sequence", "workbook_id", *columns))
        long = rows.unpivot(["sequence", "workbook_id"], columns, "column_name", "value")
        parts.append(long.select(F.lit(name).alias("table_name"), "sequence", "column_name", "workbook_id", "value"))
    measured = union_parts(parts).where("value is not null and not isnan(value) and abs(value) < double('infinity')")
    run_id = new_run_id()
    folder = f"{job_dir(spark, 'suspect_measurements')}/{run_id}"
    found = readings.suspect_values(measured, f"{folder}/steps-{run_id}", spreads, min_values)
    found = write_table(found, f"{folder}/found")
    remove_own_folder(f"{folder}/steps-{run_id}", run_id)
    return found


SUSPECT_MEASUREMENTS_SQL = f"""
WITH measured AS ({" UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS table_name, sequence, '{column}' AS column_name, workbook_id, {column} AS value FROM {name}"
    for name, columns in MEASURED.items() for column in columns)}),
present AS (SELECT * FROM measured WHERE isfinite(value)),
middle AS (
  SELECT workbook_id, column_name, median(value) AS median FROM present GROUP BY ALL HAVING count(*) >= 10
),
distances AS (SELECT p.*, m.median, abs(p.value - m.median) AS distance FROM present p JOIN middle m USING (workbook_id, column_name)),
spreads AS (SELECT workbook_id, column_name, median(distance) AS spread FROM distances GROUP BY ALL)
SELECT table_name, sequence, column_name, workbook_id, value, median, spread
FROM distances JOIN spreads USING (workbook_id, column_name) WHERE spread > 0 AND distance > 8 * spread
"""
