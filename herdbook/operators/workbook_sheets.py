"""Consolidating the sheets of many study workbooks.

The input is long sheet rows ``(workbookPath, sheet, row_no, cells)`` as read
from the files.  A workbook's own ``Checklist`` sheet says which data sheets are
finished; the rows of a data sheet are stacked across workbooks, with columns
matched by the names in each sheet's header row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.functions.sheets import EXPECTED_SHEETS, KIND_NOT_RELEVANT, canonical_sheet, status_kind
from herdbook.functions.text import normalize_name, trim_ws
from herdbook.sources.workbooks import file_name

# Columns that say where a consolidated row comes from.
ORIGIN = ("workbookPath", "workbookFile", "sheetRow")


def _filled(cells: str) -> Column:
    return F.exists(cells, lambda c: F.coalesce(trim_ws(c) != "", F.lit(False)))


def pending_in_checklist(rows: DataFrame) -> DataFrame:
    """``workbookPath`` and ``n_pending``, the expected sheets without a final
    status in the workbook's Checklist sheet: names in its first row, statuses
    below them in the row that starts with ``Status``.  A sheet named twice is
    final when all its statuses are.  Workbooks without a Checklist are absent."""
    checklist = rows.where(normalize_name("sheet") == "checklist").groupBy("workbookPath").agg(
        F.min_by("cells", "row_no").alias("names"),
        F.min_by("cells", F.when(F.lower(trim_ws(F.get("cells", F.lit(0)))) == "status", F.col("row_no"))).alias("statuses"),
    )
    named = checklist.select("workbookPath", "statuses", F.posexplode_outer("names").alias("at", "name"))
    per_sheet = named.groupBy("workbookPath", canonical_sheet("name").alias("sheet")).agg(
        (F.max(status_kind(F.get("statuses", F.col("at")))) <= KIND_NOT_RELEVANT).alias("is_final")
    )
    final = F.count_if(F.col("sheet").isNotNull() & F.col("is_final"))
    return per_sheet.groupBy("workbookPath").agg((F.lit(len(EXPECTED_SHEETS)) - final).cast("int").alias("n_pending"))


def _column_names(header: Column) -> Column:
    """Normalised header names; one that the sheet (or :data:`ORIGIN`) has
    already gets a number, so that no cell is lost.  Blank names are NULL."""
    taken = F.array(*[F.lit(name.lower()) for name in ORIGIN])
    names = F.transform(header, lambda c: F.coalesce(normalize_name(c), F.lit("")))

    def numbered(name: Column, at: Column) -> Column:
        earlier = F.size(F.filter(F.concat(taken, F.slice(names, F.lit(1), at)), lambda other: other == name))
        return F.when(name != "", F.when(earlier == 0, name).otherwise(F.concat_ws("_", name, earlier + 1)))

    return F.transform(names, numbered)


def data_rows(rows: DataFrame) -> DataFrame:
    """The data rows of all expected sheets: ``data_sheet`` (its canonical name),
    :data:`ORIGIN`, ``names`` (of the columns) and ``cells``.  The first row of a
    sheet that is not empty is its header; later empty rows are left out.

    Headers are one row per sheet and file, so the rows themselves are joined to
    them and never sorted."""
    filled = rows.withColumn("data_sheet", canonical_sheet("sheet")).where(F.col("data_sheet").isNotNull() & _filled("cells"))
    headers = filled.groupBy("workbookPath", "sheet").agg(
        F.min("row_no").alias("header_row"), _column_names(F.min_by("cells", "row_no")).alias("names")
    )
    return filled.join(headers, ["workbookPath", "sheet"]).where("row_no > header_row").select(
        "data_sheet", "workbookPath", file_name("workbookPath").alias("workbookFile"), F.col("row_no").alias("sheetRow"),
        "names", "cells",
    )


def sheet_columns(data: DataFrame) -> dict[str, list[str]]:
    """The columns of every consolidated sheet, in the order in which its headers
    have them.  Only distinct header names reach the driver."""
    headers = data.select("data_sheet", "names").distinct()
    names = headers.select("data_sheet", F.posexplode("names").alias("at", "name")).where("name is not null")
    found = names.groupBy("data_sheet", "name").agg(F.min("at").alias("at")).orderBy("data_sheet", "at", "name").collect()
    columns: dict[str, list[str]] = {sheet: [] for sheet in EXPECTED_SHEETS}
    for row in found:
        columns[row.data_sheet].append(row.name)
    return columns


def sheet_table(data: DataFrame, sheet: str, columns: Sequence[str]) -> DataFrame:
    """One data sheet of all workbooks as a table: :data:`ORIGIN` and ``columns``
    as text, NULL where a workbook's sheet lacks a column."""
    cell = {name: F.get("cells", (F.array_position("names", F.lit(name)) - 1).cast("int")) for name in columns}
    return data.where(F.col("data_sheet") == sheet).select(*ORIGIN, *[value.alias(name) for name, value in cell.items()])
