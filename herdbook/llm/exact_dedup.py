"""Exact de-duplication by skew-safe combining.

Equal texts are merged in three steps: within each input partition, within
salted groups of a digest, and across the salts.  Each step groups by the
digest and the text itself, so whole contents are compared, and hands on one
row per distinct text; a text that fills a third of the table reaches the last
step as at most one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.sources.parquet import read_table

SALTS = 16


def _distinct_texts(rows: DataFrame, salts: int, **best: Column) -> DataFrame:
    """One row per distinct ``text`` of ``rows`` (id, digest, text): the
    largest id, the number of rows, and ``best``, aggregates that combine."""
    salted = rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts))).withColumn("copies", F.lit(1))
    for keys in (["digest", "text", "salt"], ["digest", "text"]):
        salted = salted.groupBy(*keys).agg(
            *[column.alias(name) for name, column in best.items()],
            F.max("id").alias("id"),
            F.sum("copies").alias("copies"),
        )
    return salted


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"), text.alias("text"), *more)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: id, ``keep_id`` (largest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals an empty one.  Rows that share an id and a text are all
    marked kept; a row without id is kept only if no row with an id has its
    text.  Other columns are ignored.
    """
    groups = (
        _distinct_texts(_keyed(docs, id_col, text_col), salts)
        .where("copies > 1")
        .select(F.col("digest").alias("of"), F.col("id").alias("keep"), "copies")
    )
    rows = _keyed(docs, id_col, text_col).select("id", "digest")
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(groups, F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` with one of each group of equal texts: that with
    the largest id.  Whole rows travel with their text, so no join follows.
    Of rows that also share the id any one stays; a null text equals an empty
    one, and the row that stays keeps its own."""
    row = F.struct(
        F.col(id_col).alias("id"),
        F.col(text_col).isNotNull().alias("has_text"),
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in (id_col, text_col)],
    )
    kept = _distinct_texts(_keyed(docs, id_col, text_col, row.alias("row")), salts, row=F.max_by("row", F.struct("id")))
    out = []
    for i, c in enumerate(docs.columns):
        own = {id_col: F.col("row.id"), text_col: F.when(F.col("row.has_text"), F.col("text"))}
        out.append(own.get(c, F.col(f"row.c{i}")).alias(c))
    return kept.select(*out)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts over all of ``documents``."""
    return exact_copies(read_table(spark, base_dir, "documents"))
