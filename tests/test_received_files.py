"""Jobs on files as they were received, against plain Python versions."""

import glob
import io
import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from herdbook.operators import workbook_sheets

ORIGIN = 3
LINEAGE = {"sequence", "workbookFile", "ingestRunId"}


def _key(name):
    return re.sub("[^a-z0-9]", "", (name or "").lower())


def _fresh():
    return tempfile.mkdtemp(prefix="received-") + "/out"


def test_odd_sheets_keep_every_cell(spark):
    # Made-up sheets: an empty row before the header, names given twice, a name
    # that the library uses itself, a short row and a blank header cell.
    rows = [
        ("/a.xlsx", "Milk", 1, [None, " "]),
        ("/a.xlsx", "Milk", 3, ["Kg", "kg", "Workbook Path", None]),
        ("/a.xlsx", "Milk", 4, ["1", "2", "x", "lost"]),
        ("/a.xlsx", "Milk", 5, [None, None]),
        ("/a.xlsx", "Milk", 6, ["3"]),
        ("/a.xlsx", "Notes", 1, ["kg"]),
    ]
    rows = spark.createDataFrame(rows, "workbookPath string, sheet string, row_no int, cells array<string>")
    data = workbook_sheets.data_rows(rows)
    columns = workbook_sheets.sheet_columns(data)["Milk"]
    assert columns == ["kg", "kg_2", "workbookpath_2"]
    milk = workbook_sheets.sheet_table(data, "Milk", columns).orderBy("sheetRow").collect()
    assert [tuple(r) for r in milk] == [("/a.xlsx", "a.xlsx", 4, "1", "2", "x"), ("/a.xlsx", "a.xlsx", 6, "3", None, None)]
    assert workbook_sheets.pending_in_checklist(rows).count() == 0


def test_a_checklist_without_statuses_is_pending(spark):
    rows = [("/a.xlsx", "Check list", 1, [None, "Milk"]), ("/b.xlsx", "Checklist", 1, [None, "Milk", "MILK", "Digestibility"]),
            ("/b.xlsx", "Checklist", 2, ["Status", "Completed", "open", "Not relevant"])]
    rows = spark.createDataFrame(rows, "workbookPath string, sheet string, row_no int, cells array<string>")
    assert {tuple(r) for r in workbook_sheets.pending_in_checklist(rows).collect()} == {("/a.xlsx", 15), ("/b.xlsx", 14)}


def _shared(spark, tables, bodies, contents):
    """A made-up share ``s`` that lists ``tables`` under the schema ``t``."""
    shares = json.dumps({"items": [{"name": "s"}]})
    items = json.dumps({"items": [{"share": "s", "schema": "t", "name": n} for n in tables]})
    listings = spark.createDataFrame([("shares", None, 1, shares), ("tables", "s", 1, items)], "kind string, share string, page_no int, body string")
    responses = spark.createDataFrame([("s", "t", n, b) for n, b in bodies], "share string, schema string, name string, body string")
    return listings, responses, spark.createDataFrame(contents, "url string, content binary")
