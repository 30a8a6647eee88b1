"""Fragments for the reference SQL (DuckDB dialect) that the jobs are tested
against.  Each job module composes them into one top-level SQL constant per
job."""

from __future__ import annotations

from herdbook.functions.sheets import EXPECTED_SHEETS
from herdbook.functions.text import normalize_name_str


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def norm(x: str) -> str:
    return f"regexp_replace(lower({x}), '[^a-z0-9]', '', 'g')"


def fold(x: str) -> str:
    return f"regexp_replace(lower(strip_accents({x})), '[^a-z0-9]', '', 'g')"


def utc_date(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def utc_ntz(x: str) -> str:
    return f"timezone('UTC', {x})"


def kind(x: str) -> str:
    t = f"lower({trim_ws(x)})"
    return f"CASE WHEN {t} = 'completed' THEN 0 WHEN {t} = 'not relevant' THEN 1 ELSE 2 END"


def official(x: str) -> str:
    return f"coalesce(lower({trim_ws(x)}) IN ('sharepoint', 'teams'), false)"


def sheets_values(alias: str = "sheets") -> str:
    """The expected sheets as a VALUES table ``(pos, sheet, norm)``."""
    rows = ", ".join(f"({i + 1}, '{s}', '{normalize_name_str(s)}')" for i, s in enumerate(EXPECTED_SHEETS))
    return f"(VALUES {rows}) AS {alias}(pos, sheet, norm)"

NAME_PATTERN = r"(?s)^([0-9]+)_(.+)_([0-9]+)(?:\.[xX][lL][sS][xX])?\z"

# Parsed workbook names: workbook_id, valid, global_no, lab, internal_no.
NAMES_CTE = f"""names AS (
  SELECT workbook_id,
         coalesce(regexp_matches(workbook_file, '{NAME_PATTERN}'), false) AS valid,
         CASE WHEN regexp_matches(workbook_file, '{NAME_PATTERN}')
              THEN TRY_CAST(regexp_extract(workbook_file, '{NAME_PATTERN}', 1) AS BIGINT) END AS global_no,
         CASE WHEN regexp_matches(workbook_file, '{NAME_PATTERN}')
              THEN regexp_extract(workbook_file, '{NAME_PATTERN}', 2) END AS lab,
         CASE WHEN regexp_matches(workbook_file, '{NAME_PATTERN}')
              THEN TRY_CAST(regexp_extract(workbook_file, '{NAME_PATTERN}', 3) AS INTEGER) END AS internal_no
  FROM workbooks
)"""

# Current state per workbook and expected sheet: last_saved_at, hi and lo kind
# of the saves at that time.
STATE_CTES = f"""saves AS (
  SELECT DISTINCT c.workbook_id, s.sheet, s.pos, c.updated_at, {kind('c.status')} AS kind
  FROM checklist_entries c JOIN {sheets_values('s')} ON s.norm = {norm('c.sheet')}
),
latest AS (
  SELECT workbook_id, sheet, pos, max(updated_at) AS last_saved_at FROM saves GROUP BY workbook_id, sheet, pos
),
state AS (
  SELECT l.workbook_id, l.sheet, l.pos, l.last_saved_at, max(s.kind) AS hi, min(s.kind) AS lo
  FROM latest l JOIN saves s
    ON s.workbook_id = l.workbook_id AND s.sheet = l.sheet AND s.updated_at = l.last_saved_at
  GROUP BY l.workbook_id, l.sheet, l.pos, l.last_saved_at
)"""

GATE_CTES = f"""{STATE_CTES},
per_wb AS (
  SELECT workbook_id, count(*) FILTER (WHERE hi <= 1) AS n_final, max(last_saved_at) AS last_at
  FROM state GROUP BY workbook_id
),
gate AS (
  SELECT w.workbook_id,
         coalesce(p.n_final, 0) = 15 AS ready,
         CAST(15 - coalesce(p.n_final, 0) AS INTEGER) AS n_pending,
         CASE WHEN coalesce(p.n_final, 0) = 15 THEN {utc_date('p.last_at')} END AS completed_on
  FROM workbooks w LEFT JOIN per_wb p ON p.workbook_id = w.workbook_id
)"""

ADMITTED_CTES = f"""{GATE_CTES},
admitted AS (
  SELECT w.workbook_id FROM workbooks w JOIN gate g ON g.workbook_id = w.workbook_id
  WHERE g.ready AND {official('w.channel')}
)"""
