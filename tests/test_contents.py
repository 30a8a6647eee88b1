"""What is on disk after an export, and rules that the given tables do not
exercise."""

import csv
import datetime as dt
import glob
import html
import io
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from herdbook.functions.sheets import EXPECTED_SHEETS
from herdbook.operators import checklist, lookups, readings
from herdbook.plans import sharing
from herdbook.sinks.files import FileSpec, begin_output, export_files
from herdbook.sources import workbooks
from herdbook.sources.parquet import read_table
from herdbook.sources.sharing import resolve_table_files
from herdbook.streaming import jobs as streams
from tests.conftest import data_root


def _fresh():
    return tempfile.mkdtemp(prefix="contents-") + "/out"


def _html_cells(path):
    text = open(path, encoding="utf-8").read()
    return [tuple(html.unescape(c) for c in re.findall("<td>(.*?)</td>", row)) for row in re.findall("<tr>(<td>.*?)</tr>", text)]


def test_shards_with_like_names_have_files_of_their_own(spark):
    labs = ["North Lab", "North_Lab", "North/Lab", "unassigned", None]
    rows = spark.createDataFrame([(lab, i) for i, lab in enumerate(labs)], "lab string, n int")
    out = _fresh()
    run = begin_output(spark, out, "labs")
    spec = FileSpec("html", "report", ("n",), 10, title=lambda shard, page, n: f"{shard}")
    files = export_files(rows, out, run, spec, shard_by="lab").collect()
    assert {f.shard: _html_cells(f.path) for f in files} == {lab: [(str(i),)] for i, lab in enumerate(labs)}


def test_a_sheet_saved_with_both_final_statuses_at_once_is_final(spark):
    at = dt.datetime(2024, 5, 1, 12)
    saves = [(1, sheet, "Completed", at) for sheet in EXPECTED_SHEETS] + [(1, EXPECTED_SHEETS[0], "Not relevant", at)]
    saves = spark.createDataFrame(saves, "workbook_id long, sheet string, status string, updated_at timestamp")
    books = spark.createDataFrame([(1,)], "workbook_id long")
    assert checklist.checklist_gate(books, saves).first()[:3] == (1, True, 0)
    assert checklist.gate_from_states(books, checklist.sheet_states(saves)).first().ready
    assert checklist.pending_sheets(books, saves).count() == 0
    assert checklist.sheet_coverage(books, saves).where("n_pending = 1").count() == 1


def test_response_lines_must_be_json_objects_with_text_urls(spark):
    head = '{"protocol":{}}\n{"metaData":{}}\n'
    bodies = {
        "good": head + '{"file":{"url":"a"}}\n{"file":{"url":5}}\n{"file":{"url":""}}',
        "junk": head + '{"file":{"url":"a"}} and more',
        "two": head + '{"file":{"url":"a"}},{"file":{"url":"b"}}',
        "cut": head + '{"file":{"ur',
        "short": '{"protocol":{}}',
    }
    responses = spark.createDataFrame([("s", "t", k, v) for k, v in bodies.items()], "share string, schema string, name string, body string")
    files, rejected = resolve_table_files(responses)
    assert [(f.name, f.url) for f in files.collect()] == [("good", "a")]
    assert {r.name: r.reason for r in rejected.collect()} == {"junk": "invalid_json", "two": "invalid_json", "cut": "invalid_json", "short": "short"}


def test_few_animals_are_counted_exactly(spark):
    rows = spark.range(3000).select(F.col("id").alias("workbook_id"), F.explode(F.sequence(F.lit(1), F.col("id") % 30 + 3)).alias("n"))
    rows = rows.select("workbook_id", F.concat_ws("-", "workbook_id", "n").alias("animal_id"))
    assert readings.approx_distinct_animals(rows).where("n_animals_est != workbook_id % 30 + 3").count() == 0


def test_breed_files_equal_a_csv_reader(spark):
    files = read_table(spark, os.path.join(data_root(), "sf0.01"), "lookup_files")
    expected = []
    for path, content in files.select("path", "content").collect():
        table = list(csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline="")))[1:]
        expected += [(path, *(None if v.strip() in ("", "-") else v.strip() for v in row)) for row in table if row]
    found = [tuple(r) for r in lookups.read_breeds(files).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_workbooks_written_by_others_are_read(spark):
    files = read_table(spark, os.path.join(data_root(), "sf0.01"), "workbook_files").select("path", "content").collect()
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for i, (_, content) in enumerate(files):
        with open(f"{folder}/{i}.xlsx", "wb") as file:
            file.write(bytes(content))
    damaged = workbooks.unreadable_workbooks(spark, folder).count()
    rows = workbooks.read_workbooks(spark, folder).cache()
    assert damaged >= 1
    sheets = rows.groupBy("workbookPath").agg(F.count_distinct("sheet").alias("n"))
    assert sheets.count() == len(files) - damaged and sheets.where("n < 15").count() == 0
    measured = rows.where("lower(replace(sheet, ' ', '')) = 'bodyweight' and row_no = 2").select(F.explode("cells").alias("c"))
    assert measured.where(r"c rlike '^\\d{4}-\\d\\d-\\d\\d'").count() > 0


def test_a_merge_leaves_other_months_alone(spark):
    readings_df = read_table(spark, os.path.join(data_root(), "sf0.001"), "gas_readings")
    target = _fresh()
    streams.merge_readings_batch(spark, target, readings_df)
    before = set(glob.glob(f"{target}/_bucket=*/*.parquet"))
    streams.merge_readings_batch(spark, target, readings_df.limit(1))
    after = set(glob.glob(f"{target}/_bucket=*/*.parquet"))
    assert len({os.path.dirname(p) for p in before}) > 1
    assert len({os.path.dirname(p) for p in before - after}) == 1
    merged = spark.read.parquet(target)
    assert merged.count() == merged.select("sequence").distinct().count() == readings_df.select("sequence").distinct().count()


def test_a_table_loaded_by_name_has_the_rows_of_all_its_files(spark):
    base = os.path.join(data_root(), "sf0.1")
    table = sharing.load_table_by_name(spark, base)
    files, rejected = resolve_table_files(read_table(spark, base, "query_responses"))
    contents = {r.url: bytes(r.content) for r in read_table(spark, base, "shared_files").collect()}
    tables = {}
    for f in files.where("name = 'Milk_data'").collect():
        tables.setdefault((f.share, f.schema, f.name), set()).add(f.url)
    bad = {tuple(r)[:3] for r in rejected.collect()}
    first = min(name for name, urls in tables.items() if urls <= contents.keys() and name not in bad)
    assert table.count() == sum(pq.read_metadata(io.BytesIO(contents[url])).num_rows for url in tables[first])
    assert table.columns == ["animal_id", "milked_at", "milk_kg", "fat_pct", "protein_pct", "lactose_pct", "remarks"]
    assert sharing.load_table_by_name(spark, base, *first, columns="sequence long, milk_kg double, extra int").columns == ["milk_kg", "extra"]
    assert sharing.load_table_by_name(spark, base, name="no such table").count() == 0
    with pytest.raises(ValueError, match="no query response"):
        sharing.load_table_by_name(spark, base, "a", "b", "no such table")
    name = rejected.orderBy("share", "schema", "name").first()
    with pytest.raises(ValueError, match=name.reason):
        sharing.load_table_by_name(spark, base, *name[:3])


def test_pages_of_one_large_shard_are_in_order_and_spread(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 5 > 0, "big").when(F.col("id") % 10 == 0, "small").alias("lab"), (F.col("id") * 7919 % 5000).alias("n"))
    out = _fresh()
    run = begin_output(spark, out, "labs")
    spec = FileSpec("html", "report", ("n",), 300, title=lambda shard, page, n: f"{shard} {page} {n}")
    files = export_files(rows.repartition(7), out, run, spec, shard_by="lab", order_by=["n"]).orderBy("part").collect()
    for lab in ("big", "small", None):
        expected = sorted(r.n for r in rows.where(F.col("lab").eqNullSafe(F.lit(lab))).collect())
        pages = [f for f in files if f.shard == lab]
        assert [int(c) for f in pages for (c,) in _html_cells(f.path)] == expected
        assert [f.part for f in pages] == list(range(1, len(pages) + 1)) and {f.n_rows for f in pages[:-1]} <= {300}
        assert all(f"<h1>{lab} {f.part} {f.n_rows}</h1>" in open(f.path).read() for f in pages)
