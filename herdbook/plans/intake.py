"""Intake jobs over a folder of study tables: naming, channel, checklist gate,
deadlines, study reconciliation, admission and the quality report.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the tests compare
both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from herdbook.operators import admission, checklist, quality, submissions
from herdbook.plans._sql import (
    ADMITTED_CTES,
    GATE_CTES,
    NAMES_CTE,
    STATE_CTES,
    fold,
    norm,
    official,
    sheets_values,
    trim_ws,
)
from herdbook.sources.parquet import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- naming and channel -----------------------------------------------------


def official_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks submitted through the shared online environment."""
    return submissions.official_workbooks(_t(spark, base_dir, "workbooks"))


OFFICIAL_WORKBOOKS_SQL = f"""
SELECT * FROM workbooks WHERE {official('channel')}
"""


def parse_workbook_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global study number, lab and internal number of each workbook name."""
    return submissions.parse_workbook_names(_t(spark, base_dir, "workbooks"))


PARSE_WORKBOOK_NAMES_SQL = f"""
WITH {NAMES_CTE}
SELECT workbook_id, valid, global_no, lab, internal_no FROM names
"""


# --- checklist --------------------------------------------------------------


def checklist_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readiness of each workbook: all fifteen data sheets final."""
    return checklist.checklist_gate(_t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries"))


CHECKLIST_GATE_SQL = f"""
WITH {GATE_CTES}
SELECT workbook_id, ready, n_pending, completed_on FROM gate
"""


def current_checklist_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state and number of distinct saves of each data sheet."""
    return checklist.current_checklist_status(_t(spark, base_dir, "checklist_entries"))


CURRENT_CHECKLIST_STATUS_SQL = f"""
WITH {STATE_CTES},
counts AS (
  SELECT c.workbook_id, s.sheet, count(*) AS n_saves
  FROM (SELECT DISTINCT * FROM checklist_entries) c JOIN {sheets_values('s')} ON s.norm = {norm('c.sheet')}
  GROUP BY c.workbook_id, s.sheet
)
SELECT st.workbook_id, st.sheet, st.last_saved_at, st.hi <= 1 AS is_final, CAST(c.n_saves AS INTEGER) AS n_saves
FROM state st JOIN counts c ON c.workbook_id = st.workbook_id AND c.sheet = st.sheet
"""


def sheet_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data sheet: workbooks with it completed, not relevant, pending or missing."""
    return checklist.sheet_coverage(_t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries"))


SHEET_COVERAGE_SQL = f"""
WITH {STATE_CTES},
grid AS (
  SELECT w.workbook_id, x.sheet, x.pos FROM workbooks w CROSS JOIN {sheets_values('x')}
)
SELECT g.sheet,
       count(*) FILTER (WHERE st.hi = 0) AS n_completed,
       count(*) FILTER (WHERE st.hi = 1 AND st.lo = 1) AS n_not_relevant,
       count(*) FILTER (WHERE st.hi IS NOT NULL AND NOT (st.hi = 0 OR (st.hi = 1 AND st.lo = 1))) AS n_pending,
       count(*) FILTER (WHERE st.hi IS NULL) AS n_missing
FROM grid g LEFT JOIN state st ON st.workbook_id = g.workbook_id AND st.sheet = g.sheet
GROUP BY g.sheet, g.pos
"""


def pending_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data sheets that keep each workbook from being processed."""
    return checklist.pending_sheets(_t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries"))


PENDING_SHEETS_SQL = f"""
WITH {STATE_CTES}
SELECT w.workbook_id, x.sheet, CASE WHEN st.hi IS NULL THEN 'missing' ELSE 'pending' END AS reason
FROM workbooks w CROSS JOIN {sheets_values('x')}
LEFT JOIN state st ON st.workbook_id = w.workbook_id AND st.sheet = x.sheet
WHERE st.hi IS NULL OR st.hi > 1
"""


def normalize_sheet_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw sheet spelling with its normalised and canonical name."""
    return checklist.normalize_sheet_names(_t(spark, base_dir, "checklist_entries"))


NORMALIZE_SHEET_NAMES_SQL = f"""
SELECT c.sheet, {norm('c.sheet')} AS normalized, any_value(s.sheet) AS canonical, count(*) AS n_rows
FROM checklist_entries c LEFT JOIN {sheets_values('s')} ON s.norm = {norm('c.sheet')}
GROUP BY c.sheet
"""


def html_escape_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checklist notes escaped for the published HTML pages."""
    return checklist.html_escape_notes(_t(spark, base_dir, "checklist_entries"))


HTML_ESCAPE_NOTES_SQL = """
SELECT workbook_id, sheet, updated_at,
       replace(replace(replace(notes, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS notes_html
FROM checklist_entries
"""


# --- agreement and deadlines -----------------------------------------------


def reconcile_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One workbook per agreed study: ok, missing, duplicate or unexpected."""
    return submissions.reconcile_studies(_t(spark, base_dir, "dua_studies"), _t(spark, base_dir, "workbooks"))


RECONCILE_CTE = f"""{NAMES_CTE},
counted AS (SELECT global_no AS study_seq, count(*) AS n FROM names WHERE valid GROUP BY global_no),
reconcile AS (
  SELECT coalesce(d.study_seq, c.study_seq) AS study_seq,
         CAST(coalesce(c.n, 0) AS INTEGER) AS n_workbooks,
         CASE WHEN d.study_seq IS NULL THEN 'unexpected'
              WHEN coalesce(c.n, 0) = 0 THEN 'missing'
              WHEN c.n = 1 THEN 'ok' ELSE 'duplicate' END AS status
  FROM dua_studies d FULL OUTER JOIN counted c ON c.study_seq = d.study_seq
)"""

RECONCILE_STUDIES_SQL = f"""
WITH {RECONCILE_CTE}
SELECT study_seq, n_workbooks, status FROM reconcile
"""


def deadline_status(spark: SparkSession, base_dir: str, as_of: _dt.date = submissions.DEFAULT_AS_OF) -> DataFrame:
    """Checklist completion against the 30-day deadline."""
    return submissions.deadline_status(_t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries"), as_of)


DEADLINE_CTE = f"""{GATE_CTES},
deadline AS (
  SELECT w.workbook_id, CAST(w.links_received_on + INTERVAL 30 DAY AS DATE) AS due_on, g.completed_on, g.ready, g.n_pending
  FROM workbooks w JOIN gate g ON g.workbook_id = w.workbook_id
),
status AS (
  SELECT *, CASE WHEN ready AND completed_on <= due_on THEN 'on_time'
                 WHEN ready THEN 'late'
                 WHEN DATE '2026-10-31' > due_on THEN 'overdue'
                 ELSE 'open' END AS status
  FROM deadline
)"""

DEADLINE_STATUS_SQL = f"""
WITH {DEADLINE_CTE}
SELECT workbook_id, due_on, completed_on, status FROM status
"""


def overdue_reminders(spark: SparkSession, base_dir: str, as_of: _dt.date = submissions.DEFAULT_AS_OF) -> DataFrame:
    """A reminder per overdue workbook: data manager, days late, sheets left."""
    return submissions.overdue_reminders(
        _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries"), _t(spark, base_dir, "dua_studies"), as_of
    )


OVERDUE_REMINDERS_SQL = f"""
WITH {DEADLINE_CTE}, {NAMES_CTE},
pend AS (
  SELECT w.workbook_id, list(x.sheet ORDER BY x.pos) AS pending
  FROM workbooks w CROSS JOIN {sheets_values('x')}
  LEFT JOIN state st ON st.workbook_id = w.workbook_id AND st.sheet = x.sheet
  WHERE st.hi IS NULL OR st.hi > 1
  GROUP BY w.workbook_id
)
SELECT s.workbook_id,
       CASE WHEN length({trim_ws('d.data_manager')}) > 0 THEN d.data_manager END AS data_manager,
       CAST(DATE '2026-10-31' - s.due_on AS INTEGER) AS days_overdue,
       p.pending
FROM status s
JOIN names n ON n.workbook_id = s.workbook_id
LEFT JOIN dua_studies d ON n.valid AND d.study_seq = n.global_no
LEFT JOIN pend p ON p.workbook_id = s.workbook_id
WHERE s.status = 'overdue'
"""


def completion_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Studies completed before an earlier-listed study of the same lab."""
    return submissions.completion_order(
        _t(spark, base_dir, "dua_studies"), _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries")
    )


COMPLETION_CTE = f"""{GATE_CTES}, {NAMES_CTE},
done AS (
  SELECT n.global_no AS study_seq, min(g.completed_on) AS completed_on
  FROM gate g JOIN names n ON n.workbook_id = g.workbook_id
  JOIN workbooks w ON w.workbook_id = g.workbook_id
  WHERE g.ready AND n.valid AND {official('w.channel')}
  GROUP BY n.global_no
),
studies AS (
  SELECT d.study_seq, d.lab, d.pos, done.completed_on
  FROM dua_studies d LEFT JOIN done ON done.study_seq = d.study_seq
),
flags AS (
  SELECT s.*, coalesce(s.completed_on IS NOT NULL AND EXISTS (
      SELECT 1 FROM studies e WHERE e.lab = s.lab AND e.pos < s.pos
        AND (e.completed_on IS NULL OR e.completed_on > s.completed_on)), false) AS flagged
  FROM studies s
)"""

COMPLETION_ORDER_SQL = f"""
WITH {COMPLETION_CTE}
SELECT study_seq, lab, pos, completed_on, flagged FROM flags
"""


def lab_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks whose name gives another lab than the agreement."""
    return submissions.lab_mismatches(_t(spark, base_dir, "workbooks"), _t(spark, base_dir, "dua_studies"))


LAB_MISMATCHES_SQL = f"""
WITH {NAMES_CTE}
SELECT n.workbook_id, d.study_seq, n.lab AS name_lab, d.lab AS dua_lab
FROM names n JOIN dua_studies d ON d.study_seq = n.global_no
WHERE n.valid AND lower({trim_ws('n.lab')}) <> lower({trim_ws('d.lab')})
"""


def lab_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake progress per contributing lab."""
    return submissions.lab_progress(
        _t(spark, base_dir, "dua_studies"), _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries")
    )


LAB_PROGRESS_SQL = f"""
WITH {COMPLETION_CTE},
{RECONCILE_CTE.replace(NAMES_CTE + ",", "")}
SELECT d.lab,
       count(*) AS n_studies,
       count(*) FILTER (WHERE r.status IN ('ok', 'duplicate')) AS n_received,
       count(*) FILTER (WHERE r.status = 'duplicate') AS n_duplicate,
       count(f.completed_on) AS n_completed,
       count(*) FILTER (WHERE f.flagged) AS n_flagged
FROM dua_studies d
LEFT JOIN reconcile r ON r.study_seq = d.study_seq
LEFT JOIN flags f ON f.study_seq = d.study_seq
GROUP BY d.lab
"""


# --- admission --------------------------------------------------------------


def admit_gas_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gas readings of official workbooks whose checklist is complete."""
    return admission.admit_rows(
        _t(spark, base_dir, "gas_readings"), _t(spark, base_dir, "workbooks"), _t(spark, base_dir, "checklist_entries")
    )


ADMIT_GAS_READINGS_SQL = f"""
WITH {ADMITTED_CTES}
SELECT r.* FROM gas_readings r WHERE r.workbook_id IN (SELECT workbook_id FROM admitted)
"""


def held_gas_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gas readings held back by intake, with the reason."""
    held = admission.held_rows(
        _t(spark, base_dir, "gas_readings").select("workbook_id", "sequence"),
        _t(spark, base_dir, "workbooks"),
        _t(spark, base_dir, "checklist_entries"),
    )
    return held.select("workbook_id", "sequence", "reason")


HELD_GAS_READINGS_SQL = f"""
WITH {GATE_CTES}
SELECT r.workbook_id, r.sequence,
       CASE WHEN w.workbook_id IS NULL THEN 'unknown_workbook'
            WHEN NOT {official('w.channel')} THEN 'unofficial'
            ELSE 'not_ready' END AS reason
FROM gas_readings r
LEFT JOIN workbooks w ON w.workbook_id = r.workbook_id
LEFT JOIN gate g ON g.workbook_id = r.workbook_id
WHERE w.workbook_id IS NULL OR NOT {official('w.channel')} OR NOT g.ready
"""


# --- quality ----------------------------------------------------------------


def _quality_inputs(spark: SparkSession, base_dir: str):
    return (
        _t(spark, base_dir, "workbooks"),
        _t(spark, base_dir, "dua_studies"),
        _t(spark, base_dir, "checklist_entries"),
        _t(spark, base_dir, "animals"),
        _t(spark, base_dir, "gas_readings"),
        _t(spark, base_dir, "breed_codes"),
    )


def quality_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data-quality finding per workbook and rule."""
    return quality.quality_findings(*_quality_inputs(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook: number of findings and whether it is fully verified."""
    wb, *_ = ins = _quality_inputs(spark, base_dir)
    return quality.quality_report(wb, quality.quality_findings(*ins))


def _breed_keys_cte() -> str:
    return f"""bkeys AS (
  SELECT k AS key, list_sort(list(DISTINCT {trim_ws('breed')})) AS candidates
  FROM (SELECT breed, unnest([{fold('breed')}, {fold('code3')}, {fold('code2')}]) AS k FROM breed_codes)
  WHERE k IS NOT NULL AND k <> ''
  GROUP BY k
)"""


BREED_KEYS_CTE = _breed_keys_cte()

FINDINGS_CTE = f"""{GATE_CTES}, {RECONCILE_CTE}, {BREED_KEYS_CTE},
wbrules AS (
  SELECT w.workbook_id, n.valid, {official('w.channel')} AS official, g.n_pending, r.status, d.lab AS dua_lab, n.lab
  FROM workbooks w JOIN names n ON n.workbook_id = w.workbook_id
  JOIN gate g ON g.workbook_id = w.workbook_id
  LEFT JOIN reconcile r ON n.valid AND r.study_seq = n.global_no
  LEFT JOIN dua_studies d ON n.valid AND d.study_seq = n.global_no
),
findings_all AS (
  SELECT workbook_id, 'invalid_name' AS rule, CAST(CASE WHEN NOT valid THEN 1 ELSE 0 END AS BIGINT) AS n FROM wbrules
  UNION ALL SELECT workbook_id, 'unofficial_channel', CASE WHEN NOT official THEN 1 ELSE 0 END FROM wbrules
  UNION ALL SELECT workbook_id, 'checklist_pending', n_pending FROM wbrules
  UNION ALL SELECT workbook_id, 'duplicate_study', CASE WHEN status = 'duplicate' THEN 1 ELSE 0 END FROM wbrules
  UNION ALL SELECT workbook_id, 'unexpected_study', CASE WHEN status = 'unexpected' THEN 1 ELSE 0 END FROM wbrules
  UNION ALL SELECT workbook_id, 'lab_mismatch',
      CASE WHEN dua_lab IS NOT NULL AND lower({trim_ws('lab')}) <> lower({trim_ws('dua_lab')}) THEN 1 ELSE 0 END FROM wbrules
  UNION ALL SELECT a.workbook_id, 'breed_unresolved', count(*)
      FROM (SELECT DISTINCT * FROM animals) a LEFT JOIN bkeys k ON k.key = {fold('a.breed')}
      WHERE k.key IS NULL OR len(k.candidates) <> 1 GROUP BY a.workbook_id
  UNION ALL SELECT o.workbook_id, 'orphan_reading', count(*)
      FROM (SELECT DISTINCT * FROM gas_readings) o
      WHERE NOT EXISTS (SELECT 1 FROM animals a WHERE a.workbook_id = o.workbook_id AND a.animal_id = o.animal_id)
      GROUP BY o.workbook_id
),
findings AS (
  SELECT f.workbook_id, f.rule, f.n FROM findings_all f
  WHERE f.n > 0 AND f.workbook_id IN (SELECT workbook_id FROM workbooks)
)"""

QUALITY_FINDINGS_SQL = f"""
WITH {FINDINGS_CTE}
SELECT workbook_id, rule, n FROM findings
"""

QUALITY_REPORT_SQL = f"""
WITH {FINDINGS_CTE}
SELECT w.workbook_id, CAST(count(f.rule) AS INTEGER) AS n_rules,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS n_findings, coalesce(sum(f.n), 0) = 0 AS verified
FROM workbooks w LEFT JOIN findings f ON f.workbook_id = w.workbook_id
GROUP BY w.workbook_id
"""

