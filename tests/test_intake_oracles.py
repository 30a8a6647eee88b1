import pytest

from herdbook.plans import intake
from tests.oracle import assert_same_rows

CASES = [
    (intake.official_workbooks, intake.OFFICIAL_WORKBOOKS_SQL),
    (intake.parse_workbook_names, intake.PARSE_WORKBOOK_NAMES_SQL),
    (intake.checklist_gate, intake.CHECKLIST_GATE_SQL),
    (intake.current_checklist_status, intake.CURRENT_CHECKLIST_STATUS_SQL),
    (intake.sheet_coverage, intake.SHEET_COVERAGE_SQL),
    (intake.pending_sheets, intake.PENDING_SHEETS_SQL),
    (intake.normalize_sheet_names, intake.NORMALIZE_SHEET_NAMES_SQL),
    (intake.html_escape_notes, intake.HTML_ESCAPE_NOTES_SQL),
    (intake.reconcile_studies, intake.RECONCILE_STUDIES_SQL),
    (intake.deadline_status, intake.DEADLINE_STATUS_SQL),
    (intake.overdue_reminders, intake.OVERDUE_REMINDERS_SQL),
    (intake.completion_order, intake.COMPLETION_ORDER_SQL),
    (intake.lab_mismatches, intake.LAB_MISMATCHES_SQL),
    (intake.lab_progress, intake.LAB_PROGRESS_SQL),
    (intake.admit_gas_readings, intake.ADMIT_GAS_READINGS_SQL),
    (intake.held_gas_readings, intake.HELD_GAS_READINGS_SQL),
    (intake.quality_findings, intake.QUALITY_FINDINGS_SQL),
    (intake.quality_report, intake.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    from tests.conftest import data_root
    import os

    base = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base), base, sql)
