"""Exporting a DataFrame as many files (xlsx workbooks, HTML pages) written by
the executors.

Rows are hash-partitioned by file, or by their shard key (a study workbook, say)
where its number of files is not known beforehand, and sorted within each
partition, so every task streams its files one after another and memory does not
grow with the data.  A task writes each file
under a staging name unique to its attempt, then renames it into place:
a retried or speculative attempt rewrites the same final file whole, and a
failed attempt leaves only staging files, which the job removes at the end.

Files are written with ``pyarrow.fs`` so the same code writes to a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from herdbook.functions.text import html_escape, html_escape_str
from herdbook.operators.ranking import number_rows
from herdbook.session import job_dir, new_run_id, qualified
from herdbook.sinks import xlsx
from herdbook.sinks.tables import write_table


# Bytes of a file gathered before they go to its file system.
BUFFER_BYTES = 1 << 20


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path and the path on it; Spark's names for an
    object store are understood too."""
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def begin_output(spark: SparkSession, out: str, job: str) -> str:
    """Start a run that replaces everything at ``out``.

    The run record (job, run id, start time) is written to ``out`` with
    Spark's overwrite mode, which replaces the previous run's folder through
    Spark's committer; the run's files are then added beside it.
    """
    run_id = new_run_id()
    rec = spark.createDataFrame(
        [(job, run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "job string, run_id string, started_at timestamp_ntz",
    )
    rec.coalesce(1).write.mode("overwrite").parquet(out)
    return run_id


def end_output(out: str, run_id: str) -> None:
    """Remove this run's staging folder."""
    remove_own_folder(f"{out}/_staging-{run_id}", run_id)


def remove_own_folder(folder: str, run_id: str) -> None:
    """Remove a working folder that this run made, which its name shows."""
    if not folder.endswith(run_id):
        raise ValueError(f"{folder} was not made by run {run_id}")
    f, root = filesystem(folder)
    if f.get_file_info(root).type != pafs.FileType.NotFound:
        f.delete_dir(root)


@dataclass(frozen=True)
class FileSpec:
    """How one export is laid out.

    ``kind`` is ``xlsx`` or ``html``.  ``max_rows`` bounds the data rows of a
    file; ``overflow`` says whether a shard beyond it is an ``error`` or is
    ``split`` into numbered parts.  ``title`` gives an HTML page title from
    (shard, page number, rows on the page); the number of rows is only known, and
    not None, for sharded pages and numbered files.  ``numbered`` files are named for
    their number, ``sharded`` ones for their shard, others for the partition that
    wrote them.
    """

    kind: str
    stem: str
    columns: tuple[str, ...]
    max_rows: int
    overflow: str = "split"
    title: Callable[[object, int, int | None], str] | None = None
    sharded: bool = False
    numbered: bool = False


def _safe(shard) -> str:
    """A file name part of its own for every shard: where characters had to be
    replaced, a digest of the shard tells it from others."""
    if shard is None:
        return "unassigned"
    name = re.sub(r"[^\w.-]", "_", str(shard))
    changed = name != str(shard) or name == "unassigned"
    return f"{name}-{hashlib.sha256(str(shard).encode()).hexdigest()[:12]}" if changed else name


def _name(spec: FileSpec, shard, part: int, pid: int) -> str:
    ext = spec.kind
    if spec.numbered:
        return f"{spec.stem}-{part:05d}.{ext}"
    if not spec.sharded:
        return f"{spec.stem}-part{pid:05d}-{part:04d}.{ext}"
    if spec.kind == "html":
        return f"{spec.stem}-{_safe(shard)}-p{part:05d}.{ext}"
    return f"{spec.stem}-{_safe(shard)}.{ext}" if part == 1 else f"{spec.stem}-{_safe(shard)}-{part:04d}.{ext}"


def _html_head(title: str, columns: Sequence[str]) -> bytes:
    head = "".join(f"<th>{html_escape_str(str(c))}</th>" for c in columns)
    t = html_escape_str(title)
    return (
        "<!DOCTYPE html>\n<html lang=\"en\"><head><meta charset=\"utf-8\">"
        f"<title>{t}</title><style>"
        "table{border-collapse:collapse;font-family:sans-serif;font-size:13px}"
        "th{position:sticky;top:0;background:#f0f0f0}"
        "td,th{border:1px solid #ccc;padding:2px 6px;white-space:nowrap}"
        f"</style></head><body><h1>{t}</h1><table><thead><tr>{head}</tr></thead><tbody>\n"
    ).encode("utf-8")


_HTML_TAIL = b"</tbody></table></body></html>\n"


class HtmlWriter:
    """Writes one page of rendered rows to a binary stream, row by row."""

    def __init__(self, stream, title: str, columns: Sequence[str]):
        self._stream = stream
        self.rows = 0
        stream.write(_html_head(title, columns))

    def write_row(self, row: str) -> None:
        self._stream.write(f"{row}\n".encode("utf-8"))
        self.rows += 1

    def close(self) -> None:
        self._stream.write(_HTML_TAIL)


class _TaskWriter:
    """Writes the files of one task; returns one manifest entry per file."""

    def __init__(self, spec: FileSpec, out: str, run_id: str):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        self.pid = ctx.partitionId() if ctx else 0
        self.attempt = ctx.attemptNumber() if ctx else 0
        self.spec = spec
        self.fs, self.root = filesystem(out)
        self.staging = f"{self.root}/_staging-{run_id}"
        self.fs.create_dir(self.staging, recursive=True)
        self.done: list[tuple[object, int, str, int]] = []

    def open(self, shard, part: int, size: int | None) -> None:
        """Start the file of a part, which has ``size`` rows if that is known."""
        self.shard, self.part = shard, part
        self.name = _name(self.spec, shard, part, self.pid)
        self._tmp = f"{self.staging}/{self.name}.{self.pid}.{self.attempt}"
        self._stream = self.fs.open_output_stream(self._tmp, buffer_size=BUFFER_BYTES)
        if self.spec.kind == "xlsx":
            self._writer = xlsx.XlsxWriter(self._stream, self.spec.columns)
            self.write = self._writer.write_cells
        else:
            self._writer = HtmlWriter(self._stream, self.spec.title(shard, part, size), self.spec.columns)
            self.write = self._writer.write_row

    @property
    def rows(self) -> int:
        return self._writer.rows

    def close(self) -> None:
        self._writer.close()
        self._stream.close()
        final = f"{self.root}/{self.name}"
        self.fs.move(self._tmp, final)
        self.done.append((self.shard, self.part, final, self.rows))


def _task(spec: FileSpec, out: str, run_id: str, shard_idx: int | None, value_idx: list[int], page_idx: int | None):
    """Writes the rows of a partition, sorted by shard.  Rows that know their
    page carry its number at ``page_idx`` and its size after that; else a file
    is full at ``spec.max_rows``."""
    key_idx = {shard_idx} if page_idx is None else {shard_idx, page_idx, page_idx + 1}

    def run(batches):
        w = _TaskWriter(spec, out, run_id)
        current = None
        is_open = False
        for batch in batches:
            keys = {i: batch.column(i).to_pylist() for i in key_idx if i is not None}
            values = [batch.column(i).to_pylist() if spec.kind == "html" else xlsx.column_cells(batch.column(i)) for i in value_idx]
            rows = values[0] if spec.kind == "html" else list(zip(*values))
            for r in range(batch.num_rows):
                shard = keys[shard_idx][r] if shard_idx is not None else None
                page, size = (keys[page_idx][r], keys[page_idx + 1][r]) if page_idx is not None else (None, None)
                full = is_open and page is None and w.rows >= spec.max_rows
                if full and (shard,) == current[:1] and spec.overflow == "error":
                    raise ValueError(f"{spec.kind} file for {shard!r} would exceed {spec.max_rows} data rows")
                if not is_open or (shard, page) != current or full:
                    part = page or (w.part + 1 if full and (shard, page) == current else 1)
                    if is_open:
                        w.close()
                    w.open(shard, part, size)
                    current, is_open = (shard, page), True
                w.write(rows[r])
        if is_open:
            w.close()
        if w.done:
            shards, parts, paths, ns = zip(*w.done)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if s is None else str(s) for s in shards], pa.string()),
                 pa.array(parts, pa.int64()), pa.array(paths, pa.string()), pa.array(ns, pa.int64())],
                names=["shard", "part", "path", "n_rows"],
            )

    return run


MANIFEST = StructType(
    [
        StructField("shard", StringType()),
        StructField("part", LongType()),
        StructField("path", StringType()),
        StructField("n_rows", LongType()),
    ]
)


def html_cell(column: str) -> F.Column:
    """The ``<td>`` of a column, rendered by Spark: text, escaped, NULL as an empty cell."""
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(F.col(f"`{column}`").cast("string")), F.lit("")), F.lit("</td>"))


def html_rows(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """One ``<tr>`` per row of :func:`html_cell`."""
    cells = [html_cell(c) for c in columns]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")) if cells else F.lit("<tr></tr>")


def number_pages(rows: DataFrame, shard: str, order: Sequence[str], page_rows: int, folder: str) -> DataFrame:
    """Adds ``_page`` (from 1), ``_page_rows`` and ``_row``, the place of a row in
    its shard's ``order``, so that the pages of one large shard can be written by
    many tasks.  Rows are stored once in ``folder`` (:func:`number_rows`)."""
    numbered = number_rows(rows, shard, order, folder)
    full_pages = F.floor(F.col("_row") / F.lit(page_rows)) if page_rows < 2**31 else F.lit(0)
    return numbered.withColumn("_page", (full_pages + 1).cast("bigint")).withColumn(
        "_page_rows", F.least(F.lit(page_rows), F.col("_total") - (F.col("_page") - 1) * F.lit(page_rows))
    )


def export_files(
    df: DataFrame,
    out: str,
    run_id: str,
    spec: FileSpec,
    shard_by: str | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as files under ``out`` and return the manifest
    ``(shard, part, path, n_rows)``, one row per file, stored as a table in
    ``out/manifest``.

    With ``shard_by`` each shard value gets its own files; without, each
    partition writes its own.  HTML pages of one shard are spread over tasks; an
    xlsx shard, which is one file, is not.  An empty input writes one header-only
    file.
    """
    spark = df.sparkSession
    out = qualified(spark, out)
    spec = replace(spec, sharded=shard_by is not None)
    columns = list(spec.columns)
    order = [c for c in order_by if c != shard_by]
    shard_col = page_col = None
    if spec.kind == "html":
        value_cols = ["_tr"]
        keys = [F.col(f"`{c}`").alias(f"_by{i}") for i, c in enumerate(order)]
        order = [f"_by{i}" for i in range(len(order))]
        body = df.select(*([F.col(shard_by).alias("_shard")] if shard_by else []), *keys, html_rows(df, columns).alias("_tr"))
        if shard_by:
            shard_col, page_col = "_shard", "_page"
            body = number_pages(body, shard_col, order, spec.max_rows, f"{job_dir(spark, 'pages')}/{run_id}")
            body = body.select("_shard", "_page", "_page_rows", "_row", "_tr").repartition("_shard", "_page")
            body = body.sortWithinPartitions("_shard", "_page", "_row")
    else:
        value_cols = columns
        shard_col = shard_by
        body = df.select(*[F.col(f"`{c}`") for c in columns])
        if shard_by:
            body = body.repartition(shard_by).sortWithinPartitions(shard_by, *order)
    if not shard_by and order:
        body = body.sortWithinPartitions(*order)
    manifest = _write_files(body, out, run_id, spec, value_cols, shard_col, page_col)
    if page_col:
        remove_own_folder(f"{job_dir(spark, 'pages')}/{run_id}", run_id)
    return manifest


def _write_files(
    body: DataFrame, out: str, run_id: str, spec: FileSpec, value_cols: Sequence[str], shard_col: str | None, page_col: str | None
) -> DataFrame:
    """Write rows that are partitioned and sorted by file; returns the manifest."""
    spark = body.sparkSession
    names = body.columns
    shard_idx = names.index(shard_col) if shard_col else None
    value_idx = [names.index(c) for c in value_cols]
    page_idx = names.index(page_col) if page_col else None
    manifest_path = f"{out}/manifest"
    body.mapInArrow(_task(spec, out, run_id, shard_idx, value_idx, page_idx), MANIFEST).write.mode("overwrite").parquet(
        manifest_path
    )
    manifest = spark.read.parquet(manifest_path)
    if manifest.isEmpty():
        spark.createDataFrame([_write_empty(spec, out)], MANIFEST).write.mode("overwrite").parquet(manifest_path)
        manifest = spark.read.parquet(manifest_path)
    end_output(out, run_id)
    return manifest


def export_in_order(df: DataFrame, out: str, run_id: str, specs: Sequence[FileSpec], order_by: str) -> DataFrame:
    """Write ``df`` in the order of one of its columns as numbered files, in the format
    of each of ``specs`` to a folder of its own (``out/xlsx``, ``out/html``).

    File 1 holds the first ``max_rows`` rows, file 2 the next ones, and so on; the
    column itself is only written if a spec names it.  Rows are put in order once, by
    range over the cluster, and numbered without gathering them (:func:`number_pages`).
    Returns a row per number: ``part``, ``n_rows``, ``first`` and ``last`` (value of
    ``order_by`` in its first and last row).  An empty table gives one file with a header
    only.
    """
    spark = df.sparkSession
    out = qualified(spark, out)
    (part_rows,) = {spec.max_rows for spec in specs}
    folder = f"{job_dir(spark, 'ordered')}/{run_id}"
    rows = number_pages(df.withColumn("_all", F.lit(0)), "_all", [order_by], part_rows, folder)
    for spec in specs:
        spec = replace(spec, numbered=True)
        values = [html_rows(rows, spec.columns).alias("_tr")] if spec.kind == "html" else [F.col(f"`{c}`") for c in spec.columns]
        body = rows.select("_page", "_page_rows", "_row", *values).repartition("_page").sortWithinPartitions("_page", "_row")
        _write_files(body, f"{out}/{spec.kind}", run_id, spec, body.columns[3:], None, "_page")
    bounds = rows.groupBy(F.col("_page").alias("part")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(order_by).alias("first"), F.max(order_by).alias("last")
    )
    parts = write_table(bounds, f"{out}/parts")
    if parts.isEmpty():
        parts = write_table(spark.createDataFrame([(1, 0, None, None)], parts.schema), f"{out}/parts")
    remove_own_folder(folder, run_id)
    return parts


def _write_empty(spec: FileSpec, out: str):
    f, root = filesystem(out)
    name = _name(spec, None, 1, 0) if spec.numbered else f"{spec.stem}.{spec.kind}"
    path = f"{root}/{name}"
    with f.open_output_stream(path) as s:
        if spec.kind == "xlsx":
            xlsx.write_rows(s, spec.columns, [])
        else:
            HtmlWriter(s, spec.title(None, 1, 0), spec.columns).close()
    return (None, 1, path, 0)
