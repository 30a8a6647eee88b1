"""Exporting many small tables in one job.

A Spark job takes longer than writing a small table does, so a job per table would make
the time grow with the number of tables.  Here the rows of many tables are dealt to
tasks by table, and every task writes the files of its tables one after another, as a
stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.session import new_run_id, qualified
from herdbook.sinks.files import BUFFER_BYTES, HtmlWriter, end_output, filesystem, html_cell
from herdbook.sinks.xlsx import XlsxWriter, column_cells


class _TableFiles:
    """Writes one table, a file per format.  ``columns`` are its names and their places
    in the rows; the HTML cells of a row follow after ``width`` values."""

    def __init__(self, store, root: str, staging: str, stem: str, columns: Sequence[tuple[str, int]], formats: Sequence[str], title: str, width: int):
        self._store, self._columns, self._width = store, columns, width
        names = [name for name, _ in columns]
        self._files = []
        self._writers = {}
        self._parquet = None  # the file, which can only be started once the types are known
        for kind in formats:
            store.create_dir(f"{root}/{stem}/{kind}", recursive=True)
            stream = store.open_output_stream(f"{staging}/{stem}.{kind}", buffer_size=BUFFER_BYTES)
            self._files.append((stream, f"{staging}/{stem}.{kind}", f"{root}/{stem}/{kind}/{stem}.{kind}"))
            if kind == "xlsx":
                self._writers[kind] = XlsxWriter(stream, names)
            elif kind == "html":
                self._writers[kind] = HtmlWriter(stream, title, names)
            else:
                self._parquet = stream

    def write(self, rows: pa.RecordBatch) -> None:
        """Writes rows; the first call, which may bring none, tells the columns' types."""
        table = pa.RecordBatch.from_arrays([rows.column(at) for _, at in self._columns], [name for name, _ in self._columns])
        if self._parquet and "parquet" not in self._writers:
            self._writers["parquet"] = pq.ParquetWriter(self._parquet, table.schema)
        if not rows.num_rows:
            return
        if "parquet" in self._writers:
            self._writers["parquet"].write_batch(table)
        if "xlsx" in self._writers:
            for cells in zip(*map(column_cells, table.columns)):
                self._writers["xlsx"].write_cells(cells)
        if "html" in self._writers:
            for cells in zip(*(rows.column(at + self._width).to_pylist() for _, at in self._columns)):
                self._writers["html"].write_row(f"<tr>{''.join(cells)}</tr>")

    def close(self) -> None:
        for writer in self._writers.values():
            writer.close()
        for stream, written, final in self._files:
            stream.close()
            self._store.move(written, final)


def export_small_tables(
    rows: DataFrame, tables: Sequence[tuple[str, Sequence[str], int]], out: str, formats: Sequence[str], title: Callable[[str, int, int], str]
) -> dict[str, str]:
    """Write every one of ``tables`` (stem, column names, number of rows) to
    ``out/<stem>/<format>``, a file per format; an empty one gets its header.

    ``rows`` holds the rows of all tables with their ``_stem`` and the columns of all,
    found by name with case ignored.  ``title`` gives a page title from stem and numbers
    of rows and columns.  Returns the tables that couldn't be written, with the reason;
    the others are complete."""
    spark = rows.sparkSession
    out = qualified(spark, out)
    run_id = new_run_id()
    names = [name for name in rows.columns if name != "_stem"]
    places = {name.lower(): i for i, name in enumerate(names, 2)}
    headers = {tuple(columns): i for i, (_, columns, _) in enumerate(tables)}
    known = {i: [(name, places[name.lower()]) for name in columns] for columns, i in headers.items()}
    cells = [html_cell(name).alias(f"_td{i}") for i, name in enumerate(names)] if "html" in formats else []
    body = rows.select("_stem", F.lit(None).cast("struct<header: int, size: bigint>").alias("_table"), *[F.col(f"`{name}`").alias(f"_c{i}") for i, name in enumerate(names)], *cells)
    # A row that describes the table comes before its data.
    first = spark.createDataFrame([(stem, (headers[tuple(columns)], size)) for stem, columns, size in tables], "_stem string, _table struct<header: int, size: bigint>")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = body.unionByName(first, allowMissingColumns=True).repartition(parts, "_stem").sortWithinPartitions("_stem", F.col("_table").isNull())

    def write(batches):
        from pyspark import TaskContext

        store, root = filesystem(out)
        staging = f"{root}/_staging-{run_id}/{TaskContext.get().taskAttemptId()}"
        store.create_dir(staging, recursive=True)
        failed = {}
        stem = files = None

        def attempt(action, *values):
            """One table's bad value must not stop the others; a failing disk must."""
            try:
                return action(*values) if stem not in failed else None
            except (ValueError, pa.ArrowException) as error:
                failed[stem] = str(error)

        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            start = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                part = batch.slice(start, end - start)
                start = end
                if name != stem:
                    if files:
                        attempt(files.close)
                    stem, table = name, part.column(1)[0].as_py()
                    columns = known[table["header"]]
                    files = attempt(_TableFiles, store, root, staging, stem, columns, formats, title(stem, table["size"], len(columns)), len(names))
                    part = part.slice(1)
                attempt(lambda: files.write(part))
        if files:
            attempt(files.close)
        yield pa.RecordBatch.from_arrays([pa.array(list(failed), pa.string()), pa.array(list(failed.values()), pa.string())], ["stem", "reason"])

    failed = dict(body.mapInArrow(write, "stem string, reason string").collect())
    end_output(out, run_id)
    return failed
