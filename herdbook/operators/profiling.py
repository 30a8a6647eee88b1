"""Table profiles before publishing: shapes, repeats, per-workbook counts and
per-column statistics.

Each profile scans a table once with one aggregation; several tables are
stacked with ``unionByName``.  Only column names travel to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.operators.clean import lineage_columns


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and non-lineage columns per table; an empty table still gets its
    row with ``n_rows`` 0."""
    out = None
    for name, df in tables.items():
        n_cols = len(df.columns) - len(lineage_columns(df.columns))
        shape = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(n_cols).cast("int").alias("n_cols")
        )
        out = shape if out is None else out.unionByName(shape)
    return out


def duplicate_rows(df: DataFrame, table_name: str, identity: Sequence[str] | None = None) -> DataFrame:
    """Workbooks with rows delivered more than once in one table.

    Rows are grouped by their identity (all columns, or ``identity`` when the
    table has a row key such as ingest ``sequence``), then counted per
    workbook.  Grouping by identity spreads a large workbook over many
    partitions; the per-workbook step is a small partial aggregation.
    """
    keys = list(identity) if identity else df.columns
    if "workbook_id" not in keys:
        keys = ["workbook_id", *keys]
    per_row = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("workbook_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
        .where(F.col("n_extra") > 0)
        .select(F.lit(table_name).alias("table_name"), "workbook_id", "n_rows", "n_distinct", "n_extra")
    )


def duplicate_sheet_rows(
    tables: Mapping[str, DataFrame], identities: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """:func:`duplicate_rows` over several tables."""
    identities = identities or {}
    out = None
    for name, df in tables.items():
        d = duplicate_rows(df, name, identities.get(name))
        out = d if out is None else out.unionByName(d)
    return out


def workbook_row_counts(workbooks: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per registered workbook, its row count in each table (0 when none).

    ``tables`` maps an output column name to a table keyed by workbook_id.
    Each table is reduced to one row per workbook before the joins.
    """
    out = workbooks.select("workbook_id")
    for col_name, df in tables.items():
        counts = df.groupBy("workbook_id").agg(F.count(F.lit(1)).alias(col_name))
        out = out.join(counts, "workbook_id", "left")
    return out.select("workbook_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in tables])


def column_profile(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table and top-level column: rows, NULLs (exact) and estimated
    distinct non-NULL values (HyperLogLog++, ``rsd`` relative standard
    deviation).

    Each row is turned into one ``(table, column, value hash, is NULL)`` entry
    per column and all tables are stacked, so a single aggregation keyed by
    (table, column) computes every profile with one sketch per column: each
    task keeps one small sketch per key and the shuffle carries only sketches.
    Values are compared exactly through their 64-bit hash.
    """
    longs = None
    for name, df in tables.items():
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"`{c}`").isNull().alias("is_null"),
                    F.xxhash64(F.col(f"`{c}`")).alias("h"),
                )
                for c in df.columns
            ]
        )
        long = df.select(F.lit(name).alias("table_name"), F.explode(entries).alias("e")).select(
            "table_name", "e.column_name", "e.is_null", "e.h"
        )
        longs = long if longs is None else longs.unionByName(long)
    return longs.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_null"), 1)).alias("n_nulls"),
        F.approx_count_distinct(F.when(~F.col("is_null"), F.col("h")), rsd).cast("double").alias("n_distinct_est"),
    )
