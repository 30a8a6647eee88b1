"""Cleaning a shared table for analysis: lineage columns and time zones.

Both steps are projections: they add no shuffle, and the lineage columns they
drop are pruned from the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from herdbook.functions.text import normalize_name_str
from herdbook.functions.times import utc_wall_clock

# Normalised names of the ingest lineage columns: the six spellings the
# original download scripts match, and the two documented column names
# gateRunId and ingestRunId, which normalise without the extra "e".
LEGACY_LINEAGE_KEYS = ("sequence", "workbookfile", "workbookpath", "gateruneid", "ingestruneid", "ingestid")
LINEAGE_KEYS = LEGACY_LINEAGE_KEYS + ("gaterunid", "ingestrunid")


def lineage_columns(columns: Iterable[str], keys: Iterable[str] = LINEAGE_KEYS) -> list[str]:
    """Top-level column names whose normalised form is a lineage key."""
    keys = set(keys)
    return [c for c in columns if normalize_name_str(c) in keys]


def drop_lineage(df: DataFrame, keys: Iterable[str] = LINEAGE_KEYS) -> DataFrame:
    """Drop the top-level lineage columns, keeping every row and the order of
    the other columns.  Nested fields are not inspected; a name with a dot is
    kept unless it matches.  Dropping again changes nothing."""
    drop = set(lineage_columns(df.columns, keys))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Replace each top-level zoned timestamp column by ``timestamp_ntz``
    holding the UTC wall-clock time of the same instant.

    Columns already without zone, and all other columns, are unchanged, so
    applying it twice changes nothing.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(utc_wall_clock(c).alias(f.name) if isinstance(f.dataType, TimestampType) else c)
    return df.select(*cols)


def clean_table(df: DataFrame, keys: Iterable[str] = LINEAGE_KEYS) -> DataFrame:
    """Analysis-ready form of a shared table: lineage dropped, UTC times."""
    return timestamps_to_utc(drop_lineage(df, keys))
