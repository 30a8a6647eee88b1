"""Web archives: writing captures as WARC records, reading them back and
assembling each capture's transaction.

A capture is three records: the request, the response (or a revisit of an
earlier response with the same payload) and metadata.  Request and metadata
name the response in ``WARC-Concurrent-To``.  Archives are written with Spark's
text writer, so any store that Spark can write holds them, and a lost task
leaves no partial file.  They are read as streams: a task holds one record and a
batch of finished ones, however large its file is.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.session import ensure_checkpoint_dir, new_run_id, qualified, work_dir
from herdbook.sinks.files import filesystem, remove_own_folder
from herdbook.sources.parquet import read_table

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Payloads of so many bytes or more are stored once.
MIN_REVISITED = 100

# Records per file, bytes that the reader takes at a time, and bytes of records that it
# hands on at a time.
FILE_RECORDS = 30_000
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20

RECORD_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "concurrent_to": pa.list_(pa.string()),
    "refers_to": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)
MAIN_TYPES = ("response", "revisit", "resource")


def _record_id(kind: str, key: str = "key") -> Column:
    """A UUID made of a capture's key; null without one."""
    digits = F.md5(F.concat(F.lit(f"{kind}/"), key))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, block: Column, **headers: Column | str) -> Column:
    """A record without the two line breaks that end it; null headers are left
    out."""
    own = {"WARC-Type": kind, "WARC-Date": F.col("date"), "WARC-Target-URI": F.col("uri")}
    own |= {f"WARC-{name.replace('_', '-')}": value for name, value in headers.items() if name != "Content_Type"}
    own |= {"Content-Type": headers["Content_Type"], "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in own.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a capture per row of ``pages`` (page_id, url, html) to a new
    ``folder``.

    A null page counts as empty.  Of pages with equal payloads of at least 100
    bytes, that with the smallest id is stored and the others revisit it; pages
    without an id are always stored.  Equal rows are captures of their own.  Other
    columns are ignored.
    """
    spark, run = pages.sparkSession, new_run_id()
    folder = qualified(spark, folder)
    shared, repeated = f"{folder}-shared-{run}", f"{folder}-repeated-{run}"
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captures = pages.select(F.col("page_id").cast("string").alias("id"), "page_id", uri.alias("uri"), payload.alias("payload"))
    captures = captures.withColumn("digest", F.sha2("payload", 256)).withColumn("key", F.md5(F.to_json(F.struct("id", "uri", "digest"))))
    storable = (F.octet_length("payload") >= MIN_REVISITED) & F.col("page_id").isNotNull()
    by_row = captures.groupBy("digest", "key").agg(F.min(F.when(storable, F.col("page_id"))).alias("page_id"), F.count("*").alias("rows"))
    by_payload = by_row.groupBy(F.col("digest").alias("of")).agg(
        F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "key")))["key"].alias("first"), F.sum("rows").alias("n"), F.max("rows").alias("equal_rows")
    )
    # Written first, so that Spark knows its size when it picks the join.
    by_payload.where("n > 1").write.parquet(shared)
    known = spark.read.parquet(shared)
    captures = captures.join(known, F.col("digest") == F.col("of"), "left").withColumn("copy", F.lit(None).cast("long"))
    if not known.where("equal_rows > 1").isEmpty():
        # Numbers tell equal rows apart; they are stored, as a task run again may give others.
        captures.where("equal_rows > 1").withColumn("copy", F.monotonically_increasing_id()).write.parquet(repeated)
        again = spark.read.parquet(repeated)
        lowest = again.groupBy(F.col("key").alias("same")).agg(F.min("copy").alias("lowest"))
        again = again.join(lowest, F.col("key") == F.col("same")).withColumn("copy", F.when(F.col("copy") > F.col("lowest"), F.col("copy")))
        captures = captures.where("coalesce(equal_rows, 1) = 1").unionByName(again.select(captures.columns))
    captures = captures.withColumn("key", F.concat_ws("/", "key", F.col("copy").cast("string")))
    revisit = F.coalesce((F.col("first") != F.col("key")) & F.col("id").isNotNull(), F.lit(False))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    captures = captures.withColumns({"revisit": revisit, "date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")})
    main = _record_id("main")
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(CRLF * 2),
        F.when(F.col("revisit"), "").otherwise(F.col("payload")),
    )
    request = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}"))
    records = [
        _record("request", request, Record_ID=_record_id("request"), Concurrent_To=main, Content_Type="application/http; msgtype=request"),
        _record(
            F.when(F.col("revisit"), "revisit").otherwise("response"),
            answer,
            Record_ID=main,
            Refers_To=F.when(F.col("revisit"), _record_id("main", "first")),
            Profile=F.when(F.col("revisit"), REVISIT_PROFILE),
            Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
            Content_Type="application/http; msgtype=response",
        ),
        _record(
            "metadata",
            F.concat(F.lit("page-id: "), F.coalesce(F.url_encode("id"), F.lit("")), F.lit(CRLF)),
            Record_ID=_record_id("metadata"),
            Concurrent_To=main,
            Content_Type="application/warc-fields",
        ),
    ]
    text = captures.select(F.explode(F.array(*records)).alias("value"))
    text.write.options(lineSep=CRLF * 2, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)
    remove_own_folder(shared, run)
    remove_own_folder(repeated, run)


def _read_record(file: io.BufferedIOBase, with_pages: bool) -> dict | None:
    """The next record of a stream, or None at its end.  A payload that is not
    wanted is measured and digested piece by piece."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers: list[tuple[str, str]] = []
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers.append((name.strip().lower(), value.strip()))
    first = dict(reversed(headers))
    left = int(first["content-length"])
    if first.get("content-type", "").startswith("application/http"):
        while left and (line := file.readline(left)):
            left -= len(line)
            if line == b"\r\n":
                break
    wanted = with_pages or first.get("warc-type") not in MAIN_TYPES
    digest, size, parts = hashlib.sha256(), left, []
    while left:
        part = file.read(min(left, READ_BYTES))
        if not part:
            raise ValueError(f"an archive ends within record {first.get('warc-record-id')}")
        left -= len(part)
        digest.update(part)
        if wanted:
            parts.append(part)
    return {
        "record_id": first.get("warc-record-id"),
        "record_type": first.get("warc-type"),
        "target_uri": first.get("warc-target-uri"),
        "concurrent_to": [value for name, value in headers if name == "warc-concurrent-to"],
        "refers_to": first.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest.hexdigest(),
        "payload": b"".join(parts) if wanted else None,
    }


def _open_archive(path: str) -> io.BufferedIOBase:
    """A stream over an archive, compressed or not."""
    store, name = filesystem(re.sub("^file:/+", "/", path))
    file = io.BufferedReader(store.open_input_file(name), READ_BYTES)
    return io.BufferedReader(gzip.GzipFile(fileobj=file), READ_BYTES) if file.peek(2)[:2] == b"\x1f\x8b" else file


def read_archives(spark: SparkSession, folder: str, with_pages: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, compressed or not.  Without
    ``with_pages`` the payloads of responses are measured and digested, but not
    handed on.  Each file is read by one task, as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(records: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[f] for r in records], kind) for f, kind in RECORD_FIELDS.items()], list(RECORD_FIELDS))

        for path in (value.as_py() for batch in batches for value in batch.column(0)):
            with _open_archive(path) as file:
                records, size = [], 0
                while record := _read_record(file, with_pages):
                    records.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield batch_of(records)
                        records, size = [], 0
                yield batch_of(records)

    return spark.read.format("binaryFile").load(folder).select("path").mapInArrow(read, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the fields of its response, revisit or resource,
    and ``requests`` and ``metadata``, arrays of the records concurrent to it.

    A record may name the response, be named by it, or name a request that does.
    Records that belong to no capture are left out; a record stored twice counts
    once.
    """
    records = records.dropDuplicates(["record_id"])
    mains = records.where(F.col("record_type").isin(*MAIN_TYPES))
    others = records.where(~F.col("record_type").isin(*MAIN_TYPES))
    named = others.select("record_id", F.explode("concurrent_to").alias("to"))
    naming = mains.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("to"))
    direct = named.join(mains.select(F.col("record_id").alias("main")), F.col("to") == F.col("main"), "left_semi").union(naming)
    through = named.alias("n").join(direct.alias("d"), F.col("n.to") == F.col("d.record_id")).select("n.record_id", "d.to")
    owners = direct.union(through).distinct().select(F.col("record_id").alias("of"), "to")
    part = F.struct("record_id", "target_uri", "payload")
    parts = others.join(owners, F.col("record_id") == F.col("of")).groupBy(F.col("to").alias("owner"))
    parts = parts.agg(*[F.collect_list(F.when(F.col("record_type") == kind, part)).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return mains.join(parts, F.col("record_id") == F.col("owner"), "left").drop("owner")


def page_archives(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archives all ``pages`` in a new ``folder``, reads the archives back and
    gives per page its payload's size and digest, the type of its record and,
    for a revisit, the page that it refers to."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    ensure_checkpoint_dir(spark)
    run = new_run_id()
    folder = qualified(spark, folder) if folder else f"{work_dir(spark)}/archives-{run}"
    write_archives(pages, folder)
    records = f"{folder}-records-{run}"
    read_archives(spark, folder, with_pages=False).write.parquet(records)
    kind = pages.schema["page_id"].dataType
    fields = F.col("metadata")[0]["payload"].cast("string")
    page_id = F.url_decode(F.regexp_extract(fields, "page-id: ([^\r\n]*)", 1))
    captures = assemble(spark.read.parquet(records)).withColumn("page_id", F.when(page_id != "", page_id).cast(kind))
    captures = captures.select("record_id", "record_type", "refers_to", "page_id", "payload_bytes", "payload_digest").checkpoint()
    remove_own_folder(records, run)
    first = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("of"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")
    )
    joined = captures.join(first, F.col("refers_to") == F.col("of"), "left")
    return joined.select(
        "page_id",
        F.coalesce("bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("first").alias("refers_to"),
    )
