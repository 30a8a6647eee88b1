"""Saved sharing-protocol messages: paged listings and table query responses.

Listings are JSON pages of shares and of tables; a table query response is
newline-delimited JSON: a protocol line, a metadata line, then one
``{"file": {"url": ...}}`` line per data file.  Both are parsed with Spark's
JSON functions on the executors; a response is handled within its own row
(array functions over its lines), so parsing needs no shuffle however many
responses there are.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType, TimestampType

from herdbook.session import qualified
from herdbook.sinks.files import filesystem
from herdbook.sinks.tables import write_table
from herdbook.sources.parquet import scan_files

# Signed types in which Spark reads unsigned columns.
UNSIGNED = {pa.uint8(): pa.int16(), pa.uint16(): pa.int32(), pa.uint32(): pa.int64(), pa.uint64(): pa.decimal128(20, 0)}

_SHARES_PAGE = "struct<items: array<struct<name: string>>, nextPageToken: string>"
_TABLES_PAGE = "struct<items: array<struct<share: string, schema: string, name: string>>, nextPageToken: string>"


def list_shared_tables(listings: DataFrame) -> DataFrame:
    """The ordered catalog ``(position, share, schema, name)``.

    Share pages (kind ``shares``, by page_no) give share names in item order;
    each name's first occurrence is kept and empty names are dropped.  Each
    kept share's table pages (kind ``tables``, by page_no) give its tables in
    item order; repeated items are kept.  ``position`` numbers the catalog
    from 1.  The catalog is metadata (one row per shared table), so the final
    numbering runs as one ordered window.
    """
    shares = (
        listings.where(F.col("kind") == "shares")
        .select("page_no", F.posexplode(F.from_json("body", _SHARES_PAGE).getField("items")).alias("i", "item"))
        .select("page_no", "i", F.col("item.name").alias("share"))
        .where(F.col("share").isNotNull() & (F.col("share") != ""))
        .groupBy("share")
        .agg(F.min(F.struct("page_no", "i")).alias("first"))
        .select("share", F.col("first.page_no").alias("share_page"), F.col("first.i").alias("share_i"))
    )
    tables = (
        listings.where(F.col("kind") == "tables")
        .select(
            F.col("share").alias("listed_share"),
            "page_no",
            F.posexplode(F.from_json("body", _TABLES_PAGE).getField("items")).alias("i", "item"),
        )
    )
    j = tables.join(shares, tables.listed_share == shares.share)
    order = Window.orderBy("share_page", "share_i", "page_no", "i")
    return j.select(
        F.row_number().over(order).cast("bigint").alias("position"),
        F.col("item.share").alias("share"),
        F.col("item.schema").alias("schema"),
        F.col("item.name").alias("name"),
    )


def _response_lines(body):
    lines = F.transform(F.split(body, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    return F.filter(lines, lambda l: l != "")


def _is_text(line, path: str):
    """Whether the value at ``path`` of a JSON line is a string."""
    value = F.try_variant_get(F.try_parse_json(line), path, "variant")
    return F.schema_of_variant(value) == "STRING"


def _is_object(line):
    """Whether a line is one JSON object and nothing else: as the content of an
    array it must parse and be the only element.  An object that gives a key twice
    doesn't parse, as it leaves open which value holds."""
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return alone & F.json_object_keys(line).isNotNull()


def _file_of(line):
    return F.struct(
        F.when(_is_text(line, "$.file.url"), F.get_json_object(line, "$.file.url")).alias("url"),
        F.get_json_object(line, "$.file.size").try_cast("bigint").alias("size"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Per response: ``rest`` (the lines after the first two), ``reason``
    (``short``, ``invalid_json`` or NULL when accepted) and ``files``, the
    kept file objects ``struct(url, size)`` in order."""
    lines = _response_lines(F.col("body"))
    rest = F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(0)))
    bad_json = F.exists(rest, lambda l: ~_is_object(l))
    reason = (
        F.when(F.size(lines) < 2, F.lit("short"))
        .when(bad_json, F.lit("invalid_json"))
    )
    files = F.filter(
        F.transform(rest, _file_of),
        lambda f: f.getField("url").isNotNull() & (f.getField("url") != ""),
    )
    return responses.select(
        "share", "schema", "name", reason.alias("reason"),
        F.when(reason.isNull(), files).alias("files"),
    )


def resolve_table_files(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(files, rejected)``: one row per kept file url of each accepted
    response with its 1-based ``file_no``; and the rejected responses with
    share, schema, name and reason.  Responses for the same table are handled
    separately."""
    p = parse_responses(responses)
    files = (
        p.where(F.col("reason").isNull())
        .select("share", "schema", "name", F.posexplode("files").alias("pos", "f"))
        .select(
            "share", "schema", "name",
            (F.col("pos") + 1).cast("int").alias("file_no"),
            F.col("f.url").alias("url"),
        )
    )
    rejected = p.where(F.col("reason").isNotNull()).select("share", "schema", "name", "reason")
    return files, rejected


def table_file_sizes(responses: DataFrame) -> DataFrame:
    """Per accepted response: number of kept file urls and their total size
    in bytes (NULL sizes skipped, 0 when none)."""
    p = parse_responses(responses).where(F.col("reason").isNull())
    total = F.aggregate(
        "files", F.lit(0).cast("bigint"), lambda acc, f: acc + F.coalesce(f.getField("size"), F.lit(0).cast("bigint"))
    )
    return p.select("share", "schema", "name", F.size("files").cast("int").alias("n_files"), total.alias("total_bytes"))


def _readable_schema(content: pa.Buffer) -> tuple[StructType, int] | None:
    """Schema of a Parquet file as Spark reads it and its number of rows; None unless
    all pages can be read and every column has a type that Spark knows."""
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        for _ in file.iter_batches():
            pass
        schema = file.schema_arrow
        for i in range(len(file.schema)):
            leaf = file.schema.column(i)
            if leaf.physical_type == "INT96" and leaf.path in schema.names:  # an instant, though it says nothing of a zone
                at = schema.get_field_index(leaf.path)
                schema = schema.set(at, pa.field(leaf.path, pa.timestamp("us", "UTC")))
        for at, field in enumerate(schema):
            if field.type in UNSIGNED:
                schema = schema.set(at, pa.field(field.name, UNSIGNED[field.type]))
        return from_arrow_schema(schema, prefer_timestamp_ntz=True), file.metadata.num_rows
    except (pa.ArrowException, OSError, PySparkTypeError):
        return None


def store_files(files: DataFrame, contents: DataFrame, folder: str) -> DataFrame:
    """Write the content behind the ``url`` of each row of ``files`` to
    ``folder`` as a Parquet file of its own, and add its ``path``, ``layout`` (its
    schema as JSON) and ``n_rows``: NULL where ``contents`` (``url``, ``content``) has no
    readable table for the url.  Files with one layout share a folder."""
    spark = files.sparkSession
    folder = qualified(spark, folder)

    def write(batches):
        store, root = filesystem(folder)
        for batch in batches:
            rows = []
            for url, content in zip(batch.column("url").to_pylist(), batch.column("content")):
                found = _readable_schema(content.as_buffer()) if content.is_valid else None
                if found is None:
                    rows.append((url, None, None, None))
                    continue
                layout = found[0].json()
                part = f"layout-{_digest(layout)}"
                store.create_dir(f"{root}/{part}", recursive=True)
                with store.open_output_stream(f"{root}/{part}/{_digest(url)}.parquet") as out:
                    out.write(content.as_buffer())
                rows.append((url, f"{folder}/{part}/{_digest(url)}.parquet", layout, found[1]))
            kinds = {"url": pa.string(), "path": pa.string(), "layout": pa.string(), "n_rows": pa.int64()}
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, kinds.values())], list(kinds))

    # Small files take time, not space, so their number decides how many tasks share them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = files.select("url").distinct().hint("shuffle_hash").join(contents.select("url", "content").repartition(parts, "url"), "url", "left")
    stored = write_table(wanted.mapInArrow(write, "url string, path string, layout string, n_rows bigint"), f"{folder}/stored")
    return files.join(stored, "url", "left")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def scan_layouts(spark: SparkSession, layouts: Iterable[tuple[str, Sequence[str]]], schema: StructType | None = None) -> DataFrame:
    """:func:`scan_files` for stored files, given as layout and paths."""
    return scan_files(spark, [(StructType.fromJson(json.loads(layout)), paths) for layout, paths in layouts], schema)


def _partition_value(text: Column, kind: DataType) -> Column:
    """A partition value in its declared type.  Times without a zone are UTC, and empty
    text stands for NULL, except in text columns.  Any other text that doesn't fit is an
    error."""
    if isinstance(kind, StringType):
        return text
    zoned = F.when(text.rlike("(Z|[+-][0-9:]+)$") & text.contains(":"), text).otherwise(F.concat(text, F.lit("Z")))
    value = (F.when(text.contains(":"), zoned).otherwise(F.concat(text, F.lit(" 00:00:00Z"))) if isinstance(kind, TimestampType) else text).try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"not a partition value of type {kind.simpleString()}: "), text)).cast(kind)
    return F.when(text.isNull() | (text == ""), F.lit(None)).when(value.isNull(), wrong).otherwise(value)


def load_declared_table(responses: DataFrame, partitions: str | None = None) -> DataFrame:
    """Load a table as its query response declares it: names, types and order of the
    columns from the metadata line, partition columns from the values given per file.

    A declared column that a file lacks is NULL, a narrower stored type widens, and
    columns that are not declared are left out.  Without files the table is empty but
    has its columns.  File urls must be paths that Spark can read.  ``partitions``, a SQL
    condition on partition columns, picks the files to read.

    Urls and partition values reach the driver, which needs them to start the scan;
    rows get their values by a join with this list, which is broadcast, so that the rows
    of a large file need not meet in one task.
    """
    spark = responses.sparkSession
    lines = responses.select(_response_lines(F.col("body")).alias("lines"))
    head = F.get(F.col("lines"), F.lit(1))
    heads = lines.select(
        F.get_json_object(head, "$.metaData.schemaString").alias("schema"), F.get_json_object(head, "$.metaData.partitionColumns").alias("by")
    ).distinct().collect()
    if len(heads) != 1 or heads[0].schema is None:
        raise ValueError("a table is loaded from responses that declare one schema")
    if (bad := parse_responses(responses).where("reason is not null").first()) is not None:
        raise ValueError(f"a response of {bad.share}.{bad.schema}.{bad.name} is unusable: {bad.reason}")
    declared = StructType([StructField(f.name, f.dataType) for f in StructType.fromJson(json.loads(heads[0].schema))])
    by = {name.lower() for name in json.loads(heads[0].by or "[]")}
    listed = lines.select(F.explode(F.slice("lines", 3, F.greatest(F.size("lines") - 2, F.lit(0)))).alias("line"))
    listed = listed.select(F.from_json("line", "file struct<url: string, partitionValues: map<string, string>>").getField("file").alias("file"))
    given = F.col("file.partitionValues")
    values = [
        F.when(F.map_contains_key(given, F.lit(f.name)), _partition_value(F.try_element_at(given, F.lit(f.name)), f.dataType))
        .otherwise(F.raise_error(F.lit(f"a file has no value for the partition column {f.name}")).cast(f.dataType)).alias(f.name)
        for f in declared if f.name.lower() in by
    ]
    files = listed.where("file.url != ''").select(F.col("file.url").alias("_url"), *values).dropDuplicates(["_url"])
    files = files.where(partitions) if partitions else files
    rows = [(re.sub("^file:/+", "/", qualified(spark, row._url)), *row[1:]) for row in files.collect()]
    if not rows:
        return spark.createDataFrame([], declared)
    stored = StructType([f for f in declared if f.name.lower() not in by])
    at = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^file:/+", "/"), F.lit("+"), F.lit("%2B")))
    table = spark.read.schema(stored).parquet(*(row[0] for row in rows)).select("*", at.alias("_at"))
    joined = table.join(F.broadcast(spark.createDataFrame(rows, files.schema)), F.col("_at") == F.col("_url"), "left")
    lost = F.raise_error(F.concat(F.lit("no partition values for "), F.col("_at")))
    known = joined.withColumn("_known", F.when(F.col("_url").isNull(), lost).otherwise(F.lit(True))).where("_known") if by else table
    return known.select(*[F.col(f"`{name}`") for name in declared.names])
