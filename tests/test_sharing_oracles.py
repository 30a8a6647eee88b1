import os

import pytest

from herdbook.plans import sharing
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (sharing.list_shared_tables, sharing.LIST_SHARED_TABLES_SQL),
    (sharing.export_stems, sharing.EXPORT_STEMS_SQL),
    (sharing.stem_collisions, sharing.STEM_COLLISIONS_SQL),
    (sharing.resolve_table_files, sharing.RESOLVE_TABLE_FILES_SQL),
    (sharing.table_file_sizes, sharing.TABLE_FILE_SIZES_SQL),
    (sharing.load_shared_table, sharing.LOAD_SHARED_TABLE_SQL),
    (sharing.scan_table, sharing.SCAN_TABLE_SQL),
    (sharing.drop_lineage_animals, sharing.DROP_LINEAGE_SQL),
    (sharing.drop_lineage_legacy_keys, sharing.DROP_LINEAGE_LEGACY_KEYS_SQL),
    (sharing.timestamps_to_utc, sharing.TIMESTAMPS_TO_UTC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base), base, sql)


def test_unknown_stem_names_available_stems(spark):
    base = os.path.join(data_root(), "sf0.001")
    with pytest.raises(KeyError, match="study__sheets__animals"):
        sharing.load_shared_table(spark, base, "nope")


def test_no_stem_gives_first_table(spark):
    base = os.path.join(data_root(), "sf0.001")
    df = sharing.load_shared_table(spark, base, None)
    assert df.columns == ["workbook_id", "animal_id", "sex", "breed", "birth_date"]
