"""Tables whose files differ, versions of published output, and declared tables.  All
rows, shares and responses are made up for the tests."""

import datetime as dt
import glob
import io
import json
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdbook.operators import readings, yields
from herdbook.plans import combined_sheets, sharing
from herdbook.sources.parquet import common_type
from herdbook.sources.sharing import load_declared_table
from tests.test_received_files import _shared

RESPONSE = "share string, schema string, name string, body string"


def _fresh():
    return tempfile.mkdtemp(prefix="shared-") + "/out"


def _file(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def _body(*urls):
    return "{}\n{}\n" + "\n".join(json.dumps({"file": {"url": u}}) for u in urls)


AT = pa.array([dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc)])
FILES = [
    ("small", _file(kg=pa.array([1, 2], pa.int32()), sequence=pa.array([1, 2]))),
    ("big", _file(kg=pa.array([2**40], pa.int64()), Note=["x"])),
    ("half", _file(kg=pa.array([0.5]))),
    ("text", _file(kg=["heavy"], at=AT)),
    ("day", _file(at=pa.array([dt.date(2024, 1, 2)]))),
    ("torn", b"PAR1"),
]


def test_common_types():
    byte, short, long, text = T.ByteType(), T.ShortType(), T.LongType(), T.StringType()
    assert common_type([byte, short]) == short and common_type([short, long, byte]) == long
    assert common_type([long, T.FloatType()]) == common_type([T.DecimalType(5, 2), T.DecimalType(9, 2)]) == T.DoubleType()
    assert common_type([long, T.DateType()]) == common_type([T.TimestampType(), T.DateType()]) == common_type([T.NullType()]) == text
    assert common_type([T.DateType(), T.NullType()]) == T.DateType()


def test_sheets_are_combined_across_shares(spark):
    rows = [("a", "t", "Milk", _body("small", "small", "big")), ("b", "t", "MILK", _body("half")), ("c", "t", "m_i-l k", _body("text")),
            ("d", "t", "Milk", _body("torn")), ("e", "t", "Milk", "{}"), ("f", "t", "Milk", "{}\n{}"), ("a", "t", "Milk v2", _body("half")),
            ("g", "t", "Body weight", _body("big"))]
    out = _fresh()
    responses = spark.createDataFrame(rows, RESPONSE)
    contents = spark.createDataFrame(FILES, "url string, content binary")
    profile = [tuple(r) for r in combined_sheets.combine_sheets(responses, contents, out).orderBy("sheet", "column_name").collect()]
    assert profile == [
        ("BodyWeight", "kg", "bigint", 1, 1, 1), ("BodyWeight", "note", "string", 1, 1, 1),
        ("Milk", "at", "timestamp", 1, 5, 1), ("Milk", "kg", "string", 3, 5, 5), ("Milk", "note", "string", 1, 5, 1),
    ]
    milk = spark.read.parquet(f"{out}/sheets/Milk")
    assert {(r.shared_by.share, r.kg) for r in milk.collect()} == {("a", "1"), ("a", "2"), ("a", str(2**40)), ("b", "0.5"), ("c", "heavy")}
    left = {(r.share, r.reason) for r in spark.read.parquet(f"{out}/left_out").collect()}
    assert left == {("d", "missing_file"), ("e", "short"), ("f", "empty"), ("a", "no_data_sheet")}
    assert combined_sheets.combine_sheets(responses.limit(0), contents, out).count() == 0 and not glob.glob(f"{out}/sheets/*")


def _declared(fields, by, files):
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields]).json()
    lines = [{"protocol": {}}, {"metaData": {"schemaString": schema, "partitionColumns": by}}]
    lines += [{"file": {"url": url, "partitionValues": values}} for url, values in files]
    return [("s", "t", "n", "\r\n".join(map(json.dumps, lines)))]


def test_declared_tables(spark, tmp_path):
    pq.write_table(pa.table({"kg": pa.array([1, 2], pa.int32()), "other": ["x", "y"]}), tmp_path / "a b+%41.parquet")
    pq.write_table(pa.table({"lab": ["L"], "kg": pa.array([2**40], pa.int64())}), tmp_path / "b.parquet")
    one, two = f"{tmp_path}/a b+%41.parquet", f"file://{tmp_path}/b.parquet"
    fields = [("day", T.DateType()), ("kg", T.LongType()), ("at", T.TimestampType()), ("lab", T.StringType()), ("unit", T.IntegerType())]

    def load(files, by=("unit", "day", "at"), **more):
        return load_declared_table(spark.createDataFrame(_declared(fields, list(by), files), RESPONSE), **more)

    empty = load([])
    assert [(f.name, f.dataType) for f in empty.schema] == fields and empty.count() == 0
    values = [(one, {"unit": "7", "day": "2024-02-29", "at": "2024-03-10 02:30:00"}), (two, {"unit": None, "day": "", "at": "2024-03-10T02:30:00Z"})]
    table = load([*values, values[0]])
    assert table.columns == [name for name, _ in fields]
    found = {(str(r.day), r.kg, r.micros, r.lab, r.unit) for r in table.withColumn("micros", F.unix_micros("at")).collect()}
    at = 1710037800000000
    assert found == {("2024-02-29", 1, at, None, 7), ("2024-02-29", 2, at, None, 7), ("None", 2**40, at, "L", None)}
    assert load(values, partitions="unit = 7").count() == 2 and len(load(values, partitions="unit = 7").inputFiles()) == 1
    with pytest.raises(Exception, match="not a partition value of type int: 7.5"):
        load([(one, {"unit": "7.5", "day": None, "at": None})]).collect()
    with pytest.raises(Exception, match="no value for the partition column unit"):
        load([(one, {"day": None, "at": None})]).collect()


def test_suspect_values_take_one_shuffle(spark, tmp_path):
    rows = [(w, c, float(i * i % 17 + (1000 if i == 5 else 0)), i) for w in (1, 2, None) for c, n in (("a", 40), ("b", 11), ("c", 9)) for i in range(n)]
    measured = spark.createDataFrame(rows, "workbook_id long, column_name string, value double, i int")
    found = readings.suspect_values(measured, f"{tmp_path}/whole")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {tuple(r) for r in found.collect()}
    assert {r[:2] + r[3:4] for r in found} == {(w, c, 5) for w in (1, 2, None) for c in "ab"}
    assert {tuple(r) for r in readings.suspect_values(measured, f"{tmp_path}/parts", group_rows=20).collect()} == found


def test_slopes_equal_those_with_a_constant_per_group(spark):
    rng = np.random.default_rng(4)
    group = rng.integers(0, 6, 200)
    x = rng.normal(size=(200, 3)) + group[:, None]
    y = x @ [3.0, -1.0, 0.5] + 10 * group + rng.normal(size=200)
    rows = spark.createDataFrame([(int(g), *map(float, v), float(t)) for g, v, t in zip(group, x, y)], "g int, a double, b double, c double, y double")
    design = np.column_stack([x, group[:, None] == np.arange(6)])
    solution, left, *_ = np.linalg.lstsq(design, y)
    errors = np.sqrt(left[0] / (200 - 9) * np.diag(np.linalg.inv(design.T @ design)))
    found = yields.fixed_effects_slopes(rows, "g", "y", ["a", "b", "c"]).collect()
    assert [r.term for r in found] == ["a", "b", "c"] and {(r.n_rows, r.n_groups) for r in found} == {(200, 6)}
    assert np.allclose([r.slope for r in found], solution[:3]) and np.allclose([r.std_error for r in found], errors[:3])
    double = yields.fixed_effects_slopes(rows.withColumn("c", F.col("a") * 2), "g", "y", ["a", "b", "c"]).collect()
    assert all(r.slope is None and r.std_error is None for r in double)
    assert [tuple(r)[1:] for r in yields.fixed_effects_slopes(rows.limit(0), "g", "y", ["a"]).collect()] == [(None, None, 0, 0)]


def test_listed_tables_are_loaded_by_stem(spark, tmp_path):
    bodies = [("b c", _body("small", "text")), ("a", _body("half")), ("x y", _body("half")), ("x_y", _body("half")), ("gone", _body("torn"))]
    for name, table in zip(("share_listings", "query_responses", "shared_files"), _shared(spark, [name for name, _ in bodies], bodies, FILES)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    first = sharing.load_listed_table(spark, str(tmp_path))
    assert dict(first.dtypes) == {"kg": "string", "at": "timestamp_ntz"} and first.count() == 3
    assert [r.kg for r in sharing.load_listed_table(spark, str(tmp_path), "s__t__a").collect()] == [0.5]
    with pytest.raises(KeyError, match="s__t__a, s__t__b_c, s__t__gone, s__t__x_y"):
        sharing.load_listed_table(spark, str(tmp_path), "nope")
    with pytest.raises(ValueError, match="2 listed tables"):
        sharing.load_listed_table(spark, str(tmp_path), "s__t__x_y")
    with pytest.raises(ValueError, match="unreadable"):
        sharing.load_listed_table(spark, str(tmp_path), "s__t__gone")
