import datetime as dt

import pytest
from pyspark.sql import functions as F

from herdbook.functions import export_stem, fold_text, html_escape, normalize_name, parse_workbook_name, utc_wall_clock
from herdbook.functions.text import fold_text_str, normalize_name_str
from herdbook.operators.clean import LEGACY_LINEAGE_KEYS, drop_lineage, timestamps_to_utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_normalize_name(spark):
    assert one(spark, normalize_name("v"), "Work Book_Path") == "workbookpath"
    assert one(spark, normalize_name("v"), "gateRunId") == "gaterunid"
    assert one(spark, normalize_name("v"), "Été 2/x.y-z") == "t2xyz"
    assert normalize_name_str("Été 2/x.y-z") == "t2xyz"


def test_fold_text_matches_python_rule(spark):
    samples = ["Montbéliard", " MONTBELIARD ", "Ærø", "İstanbul", "Kelvin K", "é", "-", "", "Ayrshire"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r.f for r in df.select(fold_text("v").alias("f")).collect()]
    assert got == [fold_text_str(s) for s in samples]


def test_export_stem(spark):
    df = spark.createDataFrame([("Été 2", "x", "y-z")], "a string, b string, c string")
    r = df.select(export_stem("a", "b", "c").alias("u"), export_stem("a", "b", "c", ascii_only=True).alias("a")).first()
    assert r.u == "Été_2__x__y-z"
    assert r.a == "_t__2__x__y-z"
    again = spark.createDataFrame([(r.u,)], "v string").select(
        F.regexp_replace("v", r"[^\p{L}\p{N}._-]", "_").alias("v")).first().v
    assert again == r.u


def test_html_escape(spark):
    assert one(spark, html_escape("v"), "<b>&\"'") == "&lt;b&gt;&amp;\"'"
    assert one(spark, html_escape("v"), None) is None


@pytest.mark.parametrize(
    "name,expected",
    [
        ("001_LabName_1", (True, 1, "LabName", 1)),
        ("012_North_Lab_3.xlsx", (True, 12, "North_Lab", 3)),
        ("1000_A_12", (True, 1000, "A", 12)),
        ("007_Lab 2_4.XLSX", (True, 7, "Lab 2", 4)),
        ("Lab_1", (False, None, None, None)),
        ("001__1", (False, None, None, None)),
        ("001_Lab_x", (False, None, None, None)),
        ("001_Lab_1\n", (False, None, None, None)),
        (None, (False, None, None, None)),
    ],
)
def test_parse_workbook_name(spark, name, expected):
    r = one(spark, parse_workbook_name("v"), name)
    assert (r.valid, r.global_no, r.lab, r.internal_no) == expected


UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_wall_clock_ignores_session_zone(spark, zone):
    instants = [
        dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
        dt.datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
        dt.datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i,) for i in instants] + [(None,)], "t timestamp")
        got = [r.u for r in df.select(utc_wall_clock("t").alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [i.replace(tzinfo=None) for i in instants] + [None]


def test_timestamps_to_utc_is_idempotent_and_keeps_others(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1), 1)],
                               "a timestamp, b timestamp_ntz, c int")
    once = timestamps_to_utc(df)
    assert [f.dataType.simpleString() for f in once.schema] == ["timestamp_ntz", "timestamp_ntz", "int"]
    assert timestamps_to_utc(once).collect() == once.collect()


def test_drop_lineage_rules(spark):
    df = spark.createDataFrame([(1, 2, "p", "g", "i", 3, 4)],
                               "`a.b` int, sequence long, `Workbook Path` string, gateRunId string, ingest_run_id string, ingestId long, sequenceNumber long")
    assert drop_lineage(df).columns == ["a.b", "sequenceNumber"]
    assert drop_lineage(drop_lineage(df)).columns == ["a.b", "sequenceNumber"]
    assert drop_lineage(df, LEGACY_LINEAGE_KEYS).columns == ["a.b", "gateRunId", "ingest_run_id", "sequenceNumber"]
    only = df.select("sequence", "ingestId")
    assert drop_lineage(only).columns == [] and drop_lineage(only).count() == 1
