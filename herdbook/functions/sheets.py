"""The data sheets of a study workbook and the checklist status vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdbook.functions._columns import as_col
from herdbook.functions.text import normalize_name, normalize_name_str, trim_ws

# The fifteen data sheets of a study workbook, in workbook order.
EXPECTED_SHEETS = [
    "AnimalCharacteristics",
    "ExperimentalDesign",
    "FeedComponents",
    "GreenFeedPelletComponents",
    "IntakePerDay",
    "IntakeIntraday",
    "DietNutrientComposition",
    "Digestibility",
    "Milk",
    "BodyWeight",
    "GreenFeedSettings",
    "GreenFeedDataFileReference",
    "GreenFeedGasMeasurement",
    "RespirationChamberSettings",
    "RespirationChamberMeasurement",
]

# Final checklist statuses, compared trimmed and lower-cased.
STATUS_COMPLETED = "completed"
STATUS_NOT_RELEVANT = "not relevant"

# Kind of a save, ordered so that "all current saves final" is max(kind) <= 1.
KIND_COMPLETED = 0
KIND_NOT_RELEVANT = 1
KIND_PENDING = 2


def canonical_sheet(c) -> Column:
    """The expected sheet whose normalised name equals that of ``c``, else NULL."""
    pairs = []
    for s in EXPECTED_SHEETS:
        pairs += [F.lit(normalize_name_str(s)), F.lit(s)]
    return F.try_element_at(F.create_map(*pairs), normalize_name(c))


def status_kind(c) -> Column:
    """0 for ``Completed``, 1 for ``Not relevant`` (trimmed, any case), 2 for
    anything else including NULL and empty text."""
    s = F.lower(trim_ws(as_col(c)))
    return (
        F.when(s == STATUS_COMPLETED, F.lit(KIND_COMPLETED))
        .when(s == STATUS_NOT_RELEVANT, F.lit(KIND_NOT_RELEVANT))
        .otherwise(F.lit(KIND_PENDING))
    )


def expected_sheets_array() -> Column:
    return F.array(*[F.lit(s) for s in EXPECTED_SHEETS])
