"""Reading table snapshots stored as Parquet."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DoubleType, IntegerType, LongType, NullType, NumericType, ShortType, StringType, StructField, StructType, TimestampType,
)

from herdbook.functions.times import utc_wall_clock

WHOLE_NUMBERS = [ByteType(), ShortType(), IntegerType(), LongType()]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return scan_table(spark, [table_path(base_dir, name)], schema)


def scan_table(spark: SparkSession, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read every Parquet file of one table's current snapshot.

    With an explicit ``schema`` the files are read under it: a wider type
    (``int`` stored, ``bigint`` asked) is widened on read and columns absent
    from a file are NULL for its rows.  Without a schema, file schemas are
    merged so columns added by later files do not vanish.  No files gives an
    empty table with ``schema``.
    """
    paths = list(paths)
    if not paths:
        if schema is None:
            raise ValueError("an empty snapshot needs a schema")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)


def union_parts(parts: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Stack the parts of one table by column name, keeping duplicates.

    Columns missing from a part are NULL for its rows (unless
    ``allow_missing`` is false, which makes a missing column an error).  The
    result has the columns of the first part, then any columns only later
    parts have.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("no parts to stack")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=allow_missing)
    return out


def common_type(types: Iterable[DataType]) -> DataType:
    """The type that holds a column whose files differ: the widest of several whole
    number types, double for other mixes of numbers, text for any further mix."""
    known = list({t.simpleString(): t for t in types if t != NullType()}.values())
    if len(known) < 2:
        return known[0] if known else StringType()
    if all(t in WHOLE_NUMBERS for t in known):
        return max(known, key=WHOLE_NUMBERS.index)
    return DoubleType() if all(isinstance(t, NumericType) for t in known) else StringType()


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """All columns of the schemas in order of appearance, each with its common type.
    Names that differ in case only are one column."""
    names: dict[str, str] = {}
    types: defaultdict[str, list[DataType]] = defaultdict(list)
    for schema in schemas:
        for field in schema:
            names.setdefault(field.name.lower(), field.name)
            types[field.name.lower()].append(field.dataType)
    return StructType([StructField(name, common_type(types[key])) for key, name in names.items()])


def _converted(column: Column, stored: DataType, wanted: DataType) -> Column:
    if isinstance(stored, TimestampType) and isinstance(wanted, StringType):
        return F.concat(utc_wall_clock(column).cast("string"), F.lit("Z"))
    return column.cast(wanted)


def conform(df: DataFrame, schema: StructType, *more: Column) -> DataFrame:
    """``df`` with the columns of ``schema``, found by name with case ignored, and
    ``more``: values are converted, absent columns are NULL and others left out.  Zoned
    timestamps become text as UTC time with a ``Z``, whatever the session's zone."""
    stored = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        own = stored.get(field.name.lower())
        value = _converted(F.col(f"`{own.name}`"), own.dataType, field.dataType) if own else F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns, *more)


def scan_files(
    spark: SparkSession, layouts: Sequence[tuple[StructType, Sequence[str]]], schema: StructType | None = None, *more: Column
) -> DataFrame:
    """One table from Parquet files whose schemas are known, as pairs of a schema and
    the paths of its files.

    The result has the columns of ``schema``, by default those of
    :func:`common_schema`.  Files that store them in the wanted types, in whatever order
    and with columns missing, are read in one scan; only files with a column of another
    type are read by themselves and converted.  ``more`` columns can tell of the files
    (``_metadata``).
    """
    wanted = schema or common_schema(layout for layout, _ in layouts)
    types = {field.name.lower(): field.dataType.simpleString() for field in wanted}
    scans: defaultdict[tuple, list[tuple[StructType, Sequence[str]]]] = defaultdict(list)
    for layout, paths in layouts:
        other = tuple(sorted((f.name.lower(), f.dataType.simpleString()) for f in layout if types.get(f.name.lower(), "") != f.dataType.simpleString() and f.name.lower() in types))
        scans[other].append((layout, paths))
    parts = []
    for alike in scans.values():
        own = common_schema(layout for layout, _ in alike)
        stored = StructType([field for field in own if field.name.lower() in types])
        parts.append(conform(spark.read.schema(stored).parquet(*(path for _, paths in alike for path in paths)), wanted, *more))
    return union_parts(parts) if parts else spark.createDataFrame([], wanted)
