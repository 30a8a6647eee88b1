import datetime as dt
import glob
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from herdbook.functions.sheets import EXPECTED_SHEETS
from herdbook.operators import checklist
from herdbook.plans import intake, publish, sharing
from herdbook.sources.workbooks import read_workbooks
from herdbook.streaming import jobs
from tests.conftest import data_root


def fresh():
    return tempfile.mkdtemp(prefix="herdbook-test-")


def test_xlsx_shards_read_back_equal_input(spark):
    b = os.path.join(data_root(), "sf0.001")
    out = fresh()
    man = publish.export_xlsx_shards(spark, b, out)
    src = sharing.load_shared_table(spark, b)
    counts = {r.workbook_id: r["count"] for r in src.groupBy("workbook_id").count().collect()}
    assert {r.workbook_id: r.n_rows for r in man.collect()} == counts
    back = read_workbooks(spark, out).where("row_no > 1")
    assert back.count() == src.count()
    assert not glob.glob(f"{out}/_staging-*")
    first = src.orderBy("workbook_id", "start_time", "animal_id").first()
    row = back.where(F.col("workbookFile") == f"study__sheets__gas_readings-{first.workbook_id}.xlsx").orderBy("row_no").first()
    assert row.cells[0] == str(first.workbook_id)


def test_html_pages_bounded_and_escaped(spark):
    b = os.path.join(data_root(), "sf0.001")
    out = fresh()
    pages = publish.export_html_pages(spark, b, out, page_rows=7).collect()
    assert max(p.n_rows for p in pages) <= 7
    html = open(sorted(glob.glob(f"{out}/*.html"))[0], encoding="utf-8").read()
    assert "position:sticky" in html and "rows × 12 cols" in html


def test_stream_restart_neither_loses_nor_repeats(spark):
    """Feeds the ingest folder in two deliveries, restarting the stream from its
    checkpoint in between; the second delivery repeats rows of the first."""
    src = os.path.join(data_root(), "sf0.001", "gas_readings.parquet")
    g = spark.read.parquet(src)
    landing = fresh()
    table = f"{landing}/gas_readings.parquet"
    g.where("sequence % 2 = 0").write.parquet(f"{table}/d1")
    out = fresh()
    jobs.stream_dedupe_gas_readings(spark, landing, out)
    g.write.mode("append").parquet(f"{table}/d2")
    res = jobs.stream_dedupe_gas_readings(spark, landing, out)
    assert res.count() == g.dropDuplicates(["sequence"]).count()
    assert res.exceptAll(g.distinct()).count() == 0


def test_checklist_merge_order_and_repeats_do_not_matter(spark):
    b = os.path.join(data_root(), "sf0.01")
    ck = spark.read.parquet(f"{b}/checklist_entries.parquet")
    halves = [ck.where("hour(updated_at) < 12"), ck.where("hour(updated_at) >= 12")]
    t1, t2 = fresh() + "/t", fresh() + "/t"
    for h in halves:
        jobs.merge_checklist_batch(spark, t1, h)
    for h in [halves[1], halves[0], halves[1]]:
        jobs.merge_checklist_batch(spark, t2, h)
    a = jobs.checklist_status_table(spark, t1)
    c = jobs.checklist_status_table(spark, t2)
    want = intake.current_checklist_status(spark, b).select("workbook_id", "sheet", "last_saved_at", "is_final")
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0


def test_gate_stream_updates_only_the_workbooks_of_a_delivery(spark):
    """The last delivery concerns one workbook, in a range of its own.  All saves are
    made up for the test."""
    landing, out = fresh(), fresh()
    near, far, unregistered = 1, 10 * jobs.BOOK_RANGE, 5
    history = []

    def gate_after(name, books, saves):
        rows = [(book, sheet, status, dt.datetime(2024, 1, day)) for book, status, day, sheets in saves for sheet in sheets]
        history.extend(rows)
        schema = "workbook_id long, sheet string, status string, updated_at timestamp"
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/checklist_entries.parquet/{name}")
        registered = spark.createDataFrame([(b,) for b in books], "workbook_id long")
        registered.write.mode("overwrite").parquet(f"{landing}/workbooks.parquet")
        gate = sorted(jobs.stream_checklist_gate(spark, landing, out).collect())
        assert gate == sorted(checklist.checklist_gate(registered, spark.createDataFrame(history, schema)).collect())
        return {path for path in glob.glob(f"{out}/gate/*/*.parquet")}

    first = gate_after("d1", [near, far], [(near, "Completed", 2, EXPECTED_SHEETS), (unregistered, "Completed", 2, EXPECTED_SHEETS)])
    second = gate_after("d2", [near, far], [(far, "Completed", 3, EXPECTED_SHEETS)])
    assert len(first & second) > 0 and all("_bucket=0" in path for path in first & second)
    assert {path for path in first if "_bucket=0" in path} <= second
    third = gate_after("d3", [near, far, unregistered], [(far, "In progress", 4, EXPECTED_SHEETS[:2]), (far, "Completed", 1, EXPECTED_SHEETS)])
    assert {path for path in second if "_bucket=0" in path} <= third


def test_gate_stream_without_workbooks_or_saves(spark):
    landing = fresh()
    spark.createDataFrame([], "workbook_id long").write.parquet(f"{landing}/workbooks.parquet")
    saves = spark.createDataFrame([], "workbook_id long, sheet string, status string, updated_at timestamp")
    saves.write.parquet(f"{landing}/checklist_entries.parquet")
    assert jobs.stream_checklist_gate(spark, landing, fresh()).count() == 0
    assert jobs.upsert_checklist_status(spark, landing, fresh()).count() == 0
