"""Scalar column functions: names, text, times, workbook names and sheets."""

from herdbook.functions.sheets import EXPECTED_SHEETS, canonical_sheet, status_kind
from herdbook.functions.text import (
    export_stem,
    fold_text,
    html_escape,
    normalize_name,
    trim_ws,
)
from herdbook.functions.times import utc_date, utc_month, utc_wall_clock
from herdbook.functions.workbook_names import parse_workbook_name

__all__ = [
    "EXPECTED_SHEETS",
    "canonical_sheet",
    "export_stem",
    "fold_text",
    "html_escape",
    "normalize_name",
    "parse_workbook_name",
    "status_kind",
    "trim_ws",
    "utc_date",
    "utc_month",
    "utc_wall_clock",
]
