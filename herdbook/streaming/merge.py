"""Merging batches into a keyed Parquet table.

The target is partitioned into buckets: hashes of its key, or a property that
all versions of a key share, such as the month of a reading.  A merge reads only
the buckets the batch touches, combines old and new rows per key, stages the
result and writes it back with dynamic partition overwrite, so only those
buckets are replaced and the work grows with the batch, not the table.  The
staging folder is made and removed by the merge itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.session import new_run_id, qualified
from herdbook.sinks.files import filesystem

BUCKET = "_bucket"


def stored_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The table at ``target``, or None before the first row."""
    try:
        return spark.read.parquet(target)
    except AnalysisException as fault:
        # A merge of no rows leaves a folder without files.
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The merged table without its bucket column."""
    return spark.read.parquet(target).drop(BUCKET)


def merge_into(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
    bucket: Column | None = None,
) -> None:
    """Merge ``batch`` into the table at ``target``.

    ``combine`` receives the union of the touched old rows (column
    ``_is_new`` false) and the batch rows (true) with the batch's columns and
    their bucket, and must return one row per key with the target's columns and
    ``_bucket``.  Without
    ``bucket``, a column that is equal in all versions of a key, rows are spread
    by the hash of their key.
    """
    target = qualified(spark, target)
    own = F.pmod(F.xxhash64(*keys), F.lit(buckets)) if bucket is None else bucket
    b = batch.withColumn(BUCKET, own).withColumn("_is_new", F.lit(True))
    stored = stored_table(spark, target)
    if stored is not None:
        touched = [row[0] for row in b.select(BUCKET).distinct().collect()]
        old = stored.where(F.col(BUCKET).isin(touched)).withColumn("_is_new", F.lit(False))
        both = old.select(*b.columns).unionByName(b)
    else:
        both = b
    merged = combine(both)
    staging = f"{target}__staging-{new_run_id()}"
    merged.write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(target)
    )
    f, root = filesystem(staging)
    f.delete_dir(root)


def replace_by_key(keys: Sequence[str], columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine rule: a batch row replaces the stored row of its key; within a
    batch any row of a key is kept (rows of one key are copies)."""

    def combine(df: DataFrame) -> DataFrame:
        payload = F.struct(*[F.col(c) for c in columns if c not in keys])
        agg = df.groupBy(*keys, BUCKET).agg(F.max_by(payload, F.col("_is_new")).alias("_row"))
        return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns if c not in keys], BUCKET)

    return combine
