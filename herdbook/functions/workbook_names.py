"""Workbook file names: ``<global study no>_<lab>_<internal study no>[.xlsx]``.

The lab is everything between the first ``_`` after the leading digits and
the last ``_`` before the trailing digits, so it may itself hold ``_`` and
spaces.  Leading zeros are ignored and ``.xlsx`` is optional in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdbook.functions._columns import as_col

# Whole-name pattern; \z anchors at the very end (Java's $ also matches before
# a trailing line break).
WORKBOOK_NAME_PATTERN = r"(?s)^([0-9]+)_(.+)_([0-9]+)(?:\.[xX][lL][sS][xX])?\z"


def parse_workbook_name(c) -> Column:
    """Struct ``(valid, global_no, lab, internal_no)``; invalid or NULL names
    give ``valid = false`` and NULL parts, never an error."""
    name = as_col(c)
    valid = F.coalesce(name.rlike(WORKBOOK_NAME_PATTERN), F.lit(False))

    def part(i: int) -> Column:
        return F.when(valid, F.regexp_extract(name, WORKBOOK_NAME_PATTERN, i))

    return F.struct(
        valid.alias("valid"),
        part(1).try_cast("bigint").alias("global_no"),
        part(2).alias("lab"),
        part(3).try_cast("int").alias("internal_no"),
    )
