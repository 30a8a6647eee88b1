import os

import pytest

from herdbook.plans import lookups, publish, readings, yields
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (readings.daily_ch4_per_animal, readings.DAILY_CH4_PER_ANIMAL_SQL),
    (readings.unit_visit_counts, readings.UNIT_VISIT_COUNTS_SQL),
    (readings.late_ingested_readings, readings.LATE_INGESTED_READINGS_SQL),
    (readings.invalid_visit_times, readings.INVALID_VISIT_TIMES_SQL),
    (readings.orphan_gas_readings, readings.ORPHAN_GAS_READINGS_SQL),
    (readings.unknown_units, readings.UNKNOWN_UNITS_SQL),
    (readings.table_shapes, readings.TABLE_SHAPES_SQL),
    (readings.duplicate_sheet_rows, readings.DUPLICATE_SHEET_ROWS_SQL),
    (readings.workbook_row_counts, readings.WORKBOOK_ROW_COUNTS_SQL),
    (readings.suspect_measurements, readings.SUSPECT_MEASUREMENTS_SQL),
    (lookups.match_reading_animals, lookups.MATCH_READING_ANIMALS_SQL),
    (publish.export_in_sequence_order, publish.EXPORT_IN_SEQUENCE_ORDER_SQL),
    (lookups.clean_breed_codes, lookups.CLEAN_BREED_CODES_SQL),
    (lookups.resolve_breeds, lookups.RESOLVE_BREEDS_SQL),
    (lookups.breed_ambiguities, lookups.BREED_AMBIGUITIES_SQL),
    (lookups.classify_fiber, lookups.CLASSIFY_FIBER_SQL),
    (lookups.unknown_fiber_codes, lookups.UNKNOWN_FIBER_CODES_SQL),
    (lookups.admitted_animals_with_breeds, lookups.ADMITTED_ANIMALS_WITH_BREEDS_SQL),
    (lookups.admitted_diet_fibers, lookups.ADMITTED_DIET_FIBERS_SQL),
    (yields.methane_yield_per_animal, yields.METHANE_YIELD_PER_ANIMAL_SQL),
    (yields.methane_by_breed, yields.METHANE_BY_BREED_SQL),
    (yields.animal_day_panel, yields.ANIMAL_DAY_PANEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base), base, sql)
