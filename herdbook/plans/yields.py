"""Analysis jobs over the animals of all admitted studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdbook.operators import readings, yields
from herdbook.operators.admission import admitted_rows, stored_admission
from herdbook.plans._sql import ADMITTED_CTES
from herdbook.plans.lookups import RESOLVED_CTE
from herdbook.plans.readings import DAILY_CH4_PER_ANIMAL_SQL
from herdbook.sources.parquet import read_table


def _admitted(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Daily fluxes, then the rows of the named sheets, of admitted workbooks."""
    status = stored_admission(read_table(spark, base_dir, "workbooks"), read_table(spark, base_dir, "checklist_entries"))
    visits, *sheets = (admitted_rows(read_table(spark, base_dir, name), status) for name in ("gas_readings", *names))
    return [readings.daily_fluxes(visits), *sheets]


def methane_yield_per_animal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily methane per kilogram of dry matter intake of each admitted animal."""
    return yields.methane_yield(*_admitted(spark, base_dir, "intake_per_day"))


YIELD_CTES = f"""daily AS ({DAILY_CH4_PER_ANIMAL_SQL}),
fed AS (
  SELECT workbook_id, animal_id, day, sum(dmi_kg) AS dmi_kg FROM (SELECT DISTINCT * FROM intake_per_day) GROUP BY ALL
),
yields AS (
  SELECT workbook_id, animal_id, day, d.mean_ch4_g_d AS ch4_g_d, f.dmi_kg, d.mean_ch4_g_d / f.dmi_kg AS ch4_g_per_kg_dmi
  FROM daily d JOIN fed f USING (workbook_id, animal_id, day)
  WHERE d.mean_ch4_g_d IS NOT NULL AND f.dmi_kg > 0
)"""

METHANE_YIELD_PER_ANIMAL_SQL = f"WITH {YIELD_CTES} SELECT * FROM yields"


def methane_by_breed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Methane production and yield compared between breeds."""
    daily, intake = _admitted(spark, base_dir, "intake_per_day")
    animals, breeds = read_table(spark, base_dir, "animals"), read_table(spark, base_dir, "breed_codes")
    return yields.methane_by_breed(daily, yields.methane_yield(daily, intake), animals, breeds)


METHANE_BY_BREED_SQL = f"""
WITH {RESOLVED_CTE}, {YIELD_CTES},
named AS (
  SELECT workbook_id, animal_id, any_value(breed_name) AS breed_name FROM resolved
  WHERE breed_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT breed_name) = 1
),
production AS (
  SELECT workbook_id, animal_id, avg(mean_ch4_g_d) AS ch4 FROM daily GROUP BY ALL HAVING avg(mean_ch4_g_d) IS NOT NULL
),
per_feed AS (SELECT workbook_id, animal_id, avg(ch4_g_per_kg_dmi) AS per_kg FROM yields GROUP BY ALL)
SELECT breed_name, count(*) AS n_animals, avg(ch4) AS mean_ch4_g_d, stddev_samp(ch4) AS sd_ch4_g_d,
       count(per_kg) AS n_yield_animals, avg(per_kg) AS mean_ch4_g_per_kg_dmi
FROM production JOIN named USING (workbook_id, animal_id) LEFT JOIN per_feed USING (workbook_id, animal_id)
GROUP BY breed_name
"""


def animal_day_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fluxes, feed, milk and weight of each admitted animal side by side."""
    return yields.animal_day_panel(*_admitted(spark, base_dir, "intake_per_day", "milk", "body_weight"))


ANIMAL_DAY_PANEL_SQL = f"""
WITH {ADMITTED_CTES}, {YIELD_CTES},
milked AS (SELECT workbook_id, animal_id, day, sum(milk_kg) AS milk_kg FROM (SELECT DISTINCT * FROM milk) GROUP BY ALL),
weighed AS (
  SELECT workbook_id, animal_id, weighed_on, avg(weight_kg) AS weight_kg FROM (SELECT DISTINCT * FROM body_weight)
  WHERE weight_kg IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT workbook_id, animal_id, day FROM daily UNION SELECT workbook_id, animal_id, day FROM fed
  UNION SELECT workbook_id, animal_id, day FROM milked
)
SELECT k.workbook_id, k.animal_id, k.day, coalesce(d.n_visits, 0) AS n_visits, d.mean_ch4_g_d, d.mean_co2_g_d, f.dmi_kg, m.milk_kg,
       (SELECT arg_max(w.weight_kg, w.weighed_on) FROM weighed w
        WHERE w.workbook_id = k.workbook_id AND w.animal_id = k.animal_id AND w.weighed_on <= k.day) AS weight_kg
FROM days k
LEFT JOIN daily d ON (d.workbook_id, d.animal_id, d.day) = (k.workbook_id, k.animal_id, k.day)
LEFT JOIN fed f ON (f.workbook_id, f.animal_id, f.day) = (k.workbook_id, k.animal_id, k.day)
LEFT JOIN milked m ON (m.workbook_id, m.animal_id, m.day) = (k.workbook_id, k.animal_id, k.day)
WHERE k.animal_id IS NOT NULL AND k.day IS NOT NULL AND k.workbook_id IN (SELECT workbook_id FROM admitted)
"""


def ch4_prediction_equation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The methane prediction equation over the days of all admitted animals."""
    return yields.ch4_prediction(animal_day_panel(spark, base_dir))

