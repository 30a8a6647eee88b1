"""Jobs resolving breeds and fiber fractions against the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.operators import admission, lookups
from herdbook.operators.clean import drop_lineage
from herdbook.operators.readings import distinct_rows
from herdbook.plans._sql import ADMITTED_CTES, fold, trim_ws
from herdbook.plans.intake import BREED_KEYS_CTE
from herdbook.session import job_dir
from herdbook.sinks.tables import write_table
from herdbook.sources.parquet import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def clean_breed_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The breed lookup with placeholder codes as NULL."""
    return lookups.clean_breed_codes(_t(spark, base_dir, "breed_codes"))


def _clean_sql(c: str) -> str:
    t = trim_ws(c)
    return f"CASE WHEN {t} IN ('', '-') THEN NULL ELSE {t} END AS {c}"


CLEAN_BREED_CODES_SQL = f"""
SELECT {_clean_sql('breed')}, {_clean_sql('code3')}, {_clean_sql('code2')}, {_clean_sql('annex')} FROM breed_codes
"""


def read_breeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The breed lookup read from its distributed CSV files."""
    return lookups.read_breeds(_t(spark, base_dir, "lookup_files"))


def resolve_breeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each animal's raw breed resolved to one breed, or ambiguous or unknown."""
    return lookups.resolve_breeds(_t(spark, base_dir, "animals"), _t(spark, base_dir, "breed_codes"))


RESOLVED_CTE = f"""{BREED_KEYS_CTE},
resolved AS (
  SELECT a.*,
         CASE WHEN len(k.candidates) = 1 THEN 'matched' WHEN len(k.candidates) >= 2 THEN 'ambiguous'
              ELSE 'unknown' END AS status,
         CASE WHEN len(k.candidates) = 1 THEN k.candidates[1] END AS breed_name,
         coalesce(k.candidates, []::VARCHAR[]) AS candidates
  FROM animals a LEFT JOIN bkeys k ON k.key = {fold('a.breed')}
)"""

RESOLVE_BREEDS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT workbook_id, animal_id, breed, status, breed_name, candidates FROM resolved
"""


def breed_ambiguities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw breed values that resolve to no breed or to several."""
    return lookups.breed_ambiguities(_t(spark, base_dir, "animals"), _t(spark, base_dir, "breed_codes"))


BREED_AMBIGUITIES_SQL = f"""
WITH {RESOLVED_CTE}
SELECT breed, any_value(status) AS status, any_value(candidates) AS candidates,
       count(DISTINCT sequence) AS n_rows, count(DISTINCT workbook_id) AS n_workbooks
FROM resolved WHERE status IN ('ambiguous', 'unknown')
GROUP BY breed
"""


def classify_fiber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each diet nutrient row with its fiber fraction classification."""
    return lookups.classify_diet_fibers(_t(spark, base_dir, "diet_nutrients"))


FIBER_VALUES = "(VALUES " + ", ".join(
    f"('{f}', '{'NDF' if 'NDF' in f else 'ADF'}', {str(f.startswith('a')).lower()}, "
    f"{str(f.endswith('om')).lower()}, {str(f.startswith('a') and f.endswith('om')).lower()})"
    for f in lookups.FIBER_FRACTIONS
) + ") AS fib(fraction, family, amylase_treated, ash_free, is_standard)"

CLASSIFY_FIBER_SQL = f"""
SELECT d.workbook_id, d.diet_code, d.nutrient, d.value, fib.fraction, fib.family,
       fib.amylase_treated, fib.ash_free, fib.is_standard
FROM diet_nutrients d LEFT JOIN {FIBER_VALUES} ON lower(fib.fraction) = lower({trim_ws('d.nutrient')})
"""


def unknown_fiber_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nutrient labels that look like fiber fractions but match none."""
    return lookups.unknown_fiber_codes(_t(spark, base_dir, "diet_nutrients"))


UNKNOWN_FIBER_CODES_SQL = f"""
SELECT d.nutrient, count(DISTINCT d.sequence) AS n_rows, count(DISTINCT d.workbook_id) AS n_workbooks
FROM diet_nutrients d LEFT JOIN {FIBER_VALUES} ON lower(fib.fraction) = lower({trim_ws('d.nutrient')})
WHERE fib.fraction IS NULL AND (lower(d.nutrient) LIKE '%ndf%' OR lower(d.nutrient) LIKE '%adf%')
GROUP BY d.nutrient
"""


def admitted_animals_with_breeds(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The admitted animal sheet, lineage removed, breeds resolved; written as
    the published animal table (replacing the previous one) and read back."""
    animals = admission.admit_rows(
        _t(spark, base_dir, "animals"), _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries")
    )
    resolved = lookups.resolve_breed(drop_lineage(animals), "breed", _t(spark, base_dir, "breed_codes"))
    result = resolved.select(
        "workbook_id", "animal_id", "sex", "breed", "birth_date",
        F.col("status").alias("breed_status"), "breed_name",
    )
    return write_table(result, out or job_dir(spark, "published/animals"))


ADMITTED_ANIMALS_WITH_BREEDS_SQL = f"""
WITH {ADMITTED_CTES}, {RESOLVED_CTE}
SELECT workbook_id, animal_id, sex, breed, birth_date, status AS breed_status, breed_name
FROM resolved WHERE workbook_id IN (SELECT workbook_id FROM admitted)
"""


def admitted_diet_fibers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiber fraction values of admitted diet rows with their classification."""
    diet = admission.admit_rows(
        _t(spark, base_dir, "diet_nutrients"), _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries")
    )
    c = lookups.classify_fiber(diet.select("workbook_id", "diet_code", "nutrient", "value", "basis"))
    return c.where(F.col("fraction").isNotNull()).select(
        "workbook_id", "diet_code", "fraction", "family", "amylase_treated", "ash_free", "is_standard", "value", "basis"
    )


ADMITTED_DIET_FIBERS_SQL = f"""
WITH {ADMITTED_CTES}
SELECT d.workbook_id, d.diet_code, fib.fraction, fib.family, fib.amylase_treated, fib.ash_free, fib.is_standard,
       d.value, d.basis
FROM diet_nutrients d JOIN {FIBER_VALUES} ON lower(fib.fraction) = lower({trim_ws('d.nutrient')})
WHERE d.workbook_id IN (SELECT workbook_id FROM admitted)
"""


def match_reading_animals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The animal of each gas reading, even if its identifier was typed differently."""
    readings = distinct_rows(read_table(spark, base_dir, "gas_readings").select("sequence", "workbook_id", "animal_id"))
    return lookups.match_animals(readings, read_table(spark, base_dir, "animals"))


_LETTERS = r"regexp_replace(lower(animal_id), '[^\p{L}\p{N}]', '', 'g')"

MATCH_READING_ANIMALS_SQL = f"""
WITH known AS (SELECT DISTINCT workbook_id, animal_id, {_LETTERS} AS letters FROM animals),
visits AS (SELECT DISTINCT sequence, workbook_id, animal_id, {_LETTERS} AS letters FROM gas_readings),
alike AS (
  SELECT workbook_id, letters, count(*) AS n, min(animal_id) AS one FROM known WHERE letters <> '' GROUP BY workbook_id, letters
)
SELECT v.sequence, v.workbook_id, v.animal_id,
       CASE WHEN k.animal_id IS NOT NULL THEN 'exact' WHEN a.n = 1 THEN 'repaired' WHEN a.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
       CASE WHEN k.animal_id IS NOT NULL THEN k.animal_id WHEN a.n = 1 THEN a.one END AS matched_id
FROM visits v LEFT JOIN known k ON k.workbook_id = v.workbook_id AND k.animal_id = v.animal_id
LEFT JOIN alike a ON a.workbook_id = v.workbook_id AND a.letters = v.letters
"""
