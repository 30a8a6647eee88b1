"""Checklist history: current sheet states, the processing gate and coverage.

A workbook's checklist holds saves of (sheet, status) over time.  A sheet's
current saves are those with its latest ``updated_at``; the sheet is final
when all of them are ``Completed`` or ``Not relevant``.  A workbook is ready
when all fifteen data sheets are final.

Per (workbook, sheet) the state is one aggregation over one long per save,
``micros(updated_at) * 4 + kind``: its maximum gives the latest time together
with the highest status kind at that time, and the maximum of
``micros * 4 + (2 - kind)`` the lowest.  Both are plain ``max`` of a long, so
Spark aggregates them in hash aggregation with partial (map-side) merging;
repeated saves change neither, and the same aggregation works on a stream and
as a merge rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.functions.sheets import (
    EXPECTED_SHEETS,
    KIND_COMPLETED,
    KIND_NOT_RELEVANT,
    KIND_PENDING,
    canonical_sheet,
    expected_sheets_array,
    status_kind,
)
from herdbook.functions.text import html_escape, normalize_name
from herdbook.functions.times import utc_date

N_SHEETS = len(EXPECTED_SHEETS)

# Per-sheet state labels used by the per-workbook summaries.
COMPLETED = "completed"
NOT_RELEVANT = "not_relevant"
PENDING = "pending"
MISSING = "missing"


def checklist_saves(checklist: DataFrame) -> DataFrame:
    """Saves of the expected sheets: ``workbook_id, sheet`` (canonical),
    ``updated_at, kind``; saves of other sheets are dropped."""
    return (
        checklist.select(
            "workbook_id",
            canonical_sheet("sheet").alias("sheet"),
            "updated_at",
            status_kind("status").alias("kind"),
        )
        .where(F.col("sheet").isNotNull())
    )


def state_aggs() -> list:
    """The two aggregates ``_hi`` and ``_lo`` of a sheet's saves."""
    micros4 = F.unix_micros("updated_at") * F.lit(4)
    return [
        F.max(micros4 + F.col("kind")).alias("_hi"),
        F.max(micros4 + (F.lit(KIND_PENDING) - F.col("kind"))).alias("_lo"),
    ]


def _low2(c):
    return F.pmod(c, F.lit(4))


def _is_final(hi):
    return _low2(hi) <= KIND_NOT_RELEVANT


def _saved_at(hi):
    return F.timestamp_micros(F.shiftright(hi, 2))


def state_columns(df: DataFrame) -> DataFrame:
    """From the ``_hi``/``_lo`` aggregates: ``last_saved_at``, ``is_final``
    and ``state``."""
    hi_kind = _low2(F.col("_hi"))
    lo_kind = F.lit(KIND_PENDING) - _low2(F.col("_lo"))
    state = (
        F.when(hi_kind == KIND_COMPLETED, F.lit(COMPLETED))
        .when((hi_kind == KIND_NOT_RELEVANT) & (lo_kind == KIND_NOT_RELEVANT), F.lit(NOT_RELEVANT))
        .otherwise(F.lit(PENDING))
    )
    return (
        df.withColumn("last_saved_at", _saved_at(F.col("_hi")))
        .withColumn("is_final", _is_final(F.col("_hi")))
        .withColumn("state", state)
        .drop("_hi", "_lo")
    )


def sheet_states(checklist: DataFrame) -> DataFrame:
    """One row per (workbook_id, expected sheet) with saves:
    ``last_saved_at``, ``is_final`` and ``state`` (completed, not_relevant or
    pending)."""
    saves = checklist_saves(checklist)
    return state_columns(saves.groupBy("workbook_id", "sheet").agg(*state_aggs()))


def current_checklist_status(checklist: DataFrame) -> DataFrame:
    """Current state of each workbook's data sheets, with the number of
    distinct saves (rows differing in any column) of each sheet."""
    saves = checklist.select(
        "workbook_id",
        canonical_sheet("sheet").alias("canonical"),
        "updated_at",
        status_kind("status").alias("kind"),
        F.struct(*[F.col(f"`{c}`") for c in checklist.columns]).alias("_row"),
    ).where(F.col("canonical").isNotNull())
    agg = saves.groupBy("workbook_id", F.col("canonical").alias("sheet")).agg(
        *state_aggs(), F.count_distinct("_row").cast("int").alias("n_saves")
    )
    return state_columns(agg).select("workbook_id", "sheet", "last_saved_at", "is_final", "n_saves")


def workbook_sheets(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per registered workbook: ``sheets``, an array of the fifteen expected
    sheets in order, each ``struct(sheet, state, is_final, last_saved_at)``
    where state is completed, not_relevant, pending or missing.  A sheet saved
    as completed and as not relevant at one time is final, but its state is
    pending, as it counts for neither.

    The checklist is hash-partitioned by workbook once; the per-sheet and the
    per-workbook aggregation both run on that partitioning.  Each workbook
    collects at most fifteen states.
    """
    return sheets_from_states(workbooks, sheet_states(checklist.repartition("workbook_id")))


def sheets_from_states(workbooks: DataFrame, states: DataFrame) -> DataFrame:
    """The ``sheets`` array per registered workbook from per-sheet states."""
    per_wb = states.groupBy("workbook_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("sheet", F.struct("state", "is_final", "last_saved_at")))
        ).alias("_m")
    )
    sheets = F.transform(
        expected_sheets_array(),
        lambda s: F.struct(
            s.alias("sheet"),
            F.coalesce(F.try_element_at(F.col("_m"), s).getField("state"), F.lit(MISSING)).alias("state"),
            F.coalesce(F.try_element_at(F.col("_m"), s).getField("is_final"), F.lit(False)).alias("is_final"),
            F.try_element_at(F.col("_m"), s).getField("last_saved_at").alias("last_saved_at"),
        ),
    )
    return (
        workbooks.select("workbook_id")
        .join(per_wb, "workbook_id", "left")
        .select("workbook_id", sheets.alias("sheets"))
    )


def gate_from_states(workbooks: DataFrame, states: DataFrame) -> DataFrame:
    """:func:`checklist_gate` from per-sheet states."""
    return _gate_columns(sheets_from_states(workbooks, states)).select(
        "workbook_id", "ready", "n_pending", "completed_on"
    )


def saves_by_workbook(checklist: DataFrame) -> DataFrame:
    """Per workbook with saves of expected sheets: ``saves``, an array of one
    ``struct(sheet, _hi, _lo)`` for each such sheet."""
    states = checklist_saves(checklist).where("workbook_id IS NOT NULL").groupBy("workbook_id", "sheet").agg(*state_aggs())
    return states.groupBy("workbook_id").agg(F.collect_list(F.struct("sheet", "_hi", "_lo")).alias("saves"))


def merge_saves(df: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` (workbook_id and what goes with it) from rows of
    :func:`saves_by_workbook`, with the gate that follows from all their saves.
    A workbook with empty ``saves`` keeps its row."""
    states = (
        df.select(*keys, F.explode_outer("saves").alias("s"))
        .groupBy(*keys, "s.sheet")
        .agg(F.max("s._hi").alias("_hi"), F.max("s._lo").alias("_lo"))
    )
    state = F.when(F.col("sheet").isNotNull(), F.struct("sheet", "_hi", "_lo"))
    books = states.groupBy(*keys).agg(F.collect_list(state).alias("saves"))
    sheets = F.transform("saves", lambda s: F.struct(_is_final(s["_hi"]).alias("is_final"), _saved_at(s["_hi"]).alias("last_saved_at")))
    return _gate_columns(books.withColumn("sheets", sheets)).drop("sheets")


def _gate_columns(df: DataFrame) -> DataFrame:
    final = F.filter("sheets", lambda x: x.is_final)
    n_final = F.size(final)
    ready = n_final == N_SHEETS
    return df.select(
        "*",
        ready.alias("ready"),
        (F.lit(N_SHEETS) - n_final).cast("int").alias("n_pending"),
        F.when(ready, utc_date(F.array_max(F.transform("sheets", lambda x: x.last_saved_at)))).alias("completed_on"),
    )


def checklist_gate(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per registered workbook: ``ready`` when all fifteen data sheets are
    final, ``n_pending`` sheets not final (missing sheets count), and
    ``completed_on``, the UTC date of the latest current save when ready."""
    return _gate_columns(workbook_sheets(workbooks, checklist)).select(
        "workbook_id", "ready", "n_pending", "completed_on"
    )


def gate_with_sheets(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """:func:`checklist_gate` plus the ``sheets`` array and ``pending``, the
    canonical names of the sheets that are not final, in workbook order."""
    g = _gate_columns(workbook_sheets(workbooks, checklist))
    pending = F.transform(
        F.filter("sheets", lambda x: ~x.is_final), lambda x: x.sheet
    )
    return g.withColumn("pending", pending)


def pending_sheets(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """One row per registered workbook and data sheet that is not final:
    reason ``missing`` without saves, else ``pending``."""
    ws = workbook_sheets(workbooks, checklist)
    return (
        ws.select("workbook_id", F.explode("sheets").alias("s"))
        .where(~F.col("s.is_final"))
        .select(
            "workbook_id",
            F.col("s.sheet").alias("sheet"),
            F.when(F.col("s.state") == MISSING, F.lit("missing")).otherwise(F.lit("pending")).alias("reason"),
        )
    )


def sheet_coverage(workbooks: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per data sheet, how many registered workbooks have it completed, not
    relevant, pending or missing.  The four counts add up to the number of
    workbooks."""
    ws = workbook_sheets(workbooks, checklist)
    exploded = ws.select(F.posexplode("sheets").alias("pos", "s"))

    def n(state: str):
        return F.count(F.when(F.col("s.state") == state, 1)).alias(f"n_{state}")

    return (
        exploded.groupBy("pos", F.col("s.sheet").alias("sheet"))
        .agg(n(COMPLETED), n(NOT_RELEVANT), n(PENDING), n(MISSING))
        .select("sheet", "n_completed", "n_not_relevant", "n_pending", "n_missing")
    )


def normalize_sheet_names(checklist: DataFrame) -> DataFrame:
    """Every raw sheet spelling with its normalised name, canonical data
    sheet (NULL when none) and number of rows."""
    return (
        checklist.groupBy("sheet")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "sheet",
            normalize_name("sheet").alias("normalized"),
            canonical_sheet("sheet").alias("canonical"),
            "n_rows",
        )
    )


def html_escape_notes(checklist: DataFrame) -> DataFrame:
    """Checklist notes escaped for HTML, one row per save."""
    return checklist.select("workbook_id", "sheet", "updated_at", html_escape("notes").alias("notes_html"))
