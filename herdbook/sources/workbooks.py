"""Reading study workbooks (xlsx) into long sheet rows.

Files are listed and read by Spark's ``binaryFile`` source, so each task
parses its own workbooks on an executor; nothing passes through the driver.
"""

from __future__ import annotations

import zipfile
import zlib
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from herdbook.sinks import xlsx

SHEET_ROWS = StructType(
    [
        StructField("workbookPath", StringType()),
        StructField("sheet", StringType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


def _rows_or_fault(data: bytes):
    """The rows of a workbook; if it can't be read, one row without a sheet
    that holds the reason."""
    try:
        yield from xlsx.read_sheets(data)
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, TypeError, EOFError) as fault:
        yield None, None, [f"{type(fault).__name__}: {fault}"]


def _parse(batches):
    for batch in batches:
        paths, contents = batch.column("path").to_pylist(), batch.column("content").to_pylist()
        out_p, out_s, out_r, out_c = [], [], [], []
        for path, data in zip(paths, contents):
            for sheet, row_no, cells in _rows_or_fault(data):
                out_p.append(path)
                out_s.append(sheet)
                out_r.append(row_no)
                out_c.append(cells)
                if len(out_p) >= 10_000:
                    yield _batch(out_p, out_s, out_r, out_c)
                    out_p, out_s, out_r, out_c = [], [], [], []
        if out_p:
            yield _batch(out_p, out_s, out_r, out_c)


def _batch(p, s, r, c):
    return pa.RecordBatch.from_arrays(
        [pa.array(p, pa.string()), pa.array(s, pa.string()), pa.array(r, pa.int32()),
         pa.array(c, pa.list_(pa.string()))],
        names=["workbookPath", "sheet", "row_no", "cells"],
    )


def sheet_rows(files: DataFrame) -> DataFrame:
    """Every row of every sheet of the xlsx files in ``files`` (``path``,
    ``content``) as ``(workbookPath, sheet, row_no, cells)``.  A damaged file
    adds one row without a sheet whose only cell is the reason."""
    return files.select("path", "content").mapInArrow(_parse, SHEET_ROWS)


def file_name(path: str) -> Column:
    """The last part of a path column."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def _all_rows(spark: SparkSession, path: str) -> DataFrame:
    return sheet_rows(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path))


def unreadable_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """``workbookPath`` and ``reason`` of the workbooks at ``path`` that are
    damaged and missing, in whole or in part, from :func:`read_workbooks`."""
    return _all_rows(spark, path).where("sheet is null").select("workbookPath", F.col("cells")[0].alias("reason"))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every row of every sheet of the xlsx workbooks at ``path`` (a folder or
    glob) as ``(workbookPath, workbookFile, sheet, row_no, cells)``; cells are
    text, NULL where a cell is empty, and row 1 is the header row.  Damaged
    workbooks are listed by :func:`unreadable_workbooks`."""
    rows = _all_rows(spark, path).where("sheet is not null")
    return rows.select("workbookPath", file_name("workbookPath").alias("workbookFile"), "sheet", "row_no", "cells")
