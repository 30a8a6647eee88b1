"""Lookups: breed codes and fiber fractions.

Both lookups are fixed, small tables (a breed list and eight abbreviations),
so the breed keys are broadcast and the fiber fractions are a literal map in
the projection: neither shuffles the sheet rows, and neither can change the
row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.functions.text import fold_text, trim_ws


def _text_or_null(c: str) -> Column:
    t = trim_ws(F.col(c).cast("string"))
    return F.when((t == "") | (t == "-"), F.lit(None).cast("string")).otherwise(t).alias(c)


def clean_breed_codes(breeds: DataFrame) -> DataFrame:
    """The breed lookup as four text columns; each value trimmed, and empty
    or ``-`` placeholders turned into NULL.  Case, accents and inner
    punctuation are kept."""
    return breeds.select(*[_text_or_null(c) for c in ("breed", "code3", "code2", "annex")])


def read_breeds(files: DataFrame) -> DataFrame:
    """The breed lookup from the CSV files in which it is distributed
    (``path``, ``content``), cleaned as in :func:`clean_breed_codes`.  Columns
    count by position; a byte-order mark and the header line are dropped."""
    text = F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "")
    lines = files.select("path", F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line")).where("line_no > 0 and line != ''")
    schema = "breed string, code3 string, code2 string, annex string"
    fields = F.from_csv("line", schema, {"quote": '"', "escape": '"'})
    parsed = lines.select("path", fields.alias("f")).select("path", "f.*")
    return parsed.select("path", *[_text_or_null(c) for c in ("breed", "code3", "code2", "annex")])


def breed_keys(breeds: DataFrame) -> DataFrame:
    """Folded lookup keys (name, 3- and 2-character code) with the sorted,
    distinct, trimmed names of the breeds each key belongs to."""
    keys = breeds.select(
        trim_ws("breed").alias("name"),
        F.explode(F.array(fold_text("breed"), fold_text("code3"), fold_text("code2"))).alias("key"),
    ).where(F.col("key").isNotNull() & (F.col("key") != ""))
    return keys.groupBy("key").agg(F.array_sort(F.collect_set("name")).alias("candidates"))


def resolve_breed(df: DataFrame, column: str, breeds: DataFrame) -> DataFrame:
    """Add ``status`` (matched, ambiguous, unknown), ``breed_name`` and
    ``candidates`` for the raw breed in ``column``.  Case, accents and padding
    do not matter; the row count never changes."""
    keys = breed_keys(breeds).withColumnRenamed("key", "_key")
    j = df.withColumn("_folded", fold_text(column)).join(keys, F.col("_folded") == F.col("_key"), "left")
    n = F.coalesce(F.size("candidates"), F.lit(0))
    cands = F.coalesce(F.col("candidates"), F.array().cast("array<string>"))
    return (
        j.withColumn(
            "status",
            F.when(n == 1, F.lit("matched")).when(n >= 2, F.lit("ambiguous")).otherwise(F.lit("unknown")),
        )
        .withColumn("breed_name", F.when(n == 1, F.col("candidates")[0]))
        .withColumn("candidates", cands)
        .drop("_folded", "_key")
    )


def resolve_breeds(animals: DataFrame, breeds: DataFrame) -> DataFrame:
    """Each animal's raw breed resolved against the lookup."""
    base = animals.select("workbook_id", "animal_id", "breed")
    return resolve_breed(base, "breed", breeds).select(
        "workbook_id", "animal_id", "breed", "status", "breed_name", "candidates"
    )


def breed_ambiguities(animals: DataFrame, breeds: DataFrame) -> DataFrame:
    """Raw breed values that resolve to no breed or to several, with the
    distinct animal rows and workbooks that carry them.

    The distinct raw values are resolved once; rows are counted by ingest
    ``sequence``, which identifies a sheet row (equal sequences are copies).
    """
    per_value = (
        animals.select("breed", "workbook_id", "sequence")
        .groupBy("breed")
        .agg(F.count_distinct("sequence").alias("n_rows"), F.count_distinct("workbook_id").alias("n_workbooks"))
    )
    r = resolve_breed(per_value, "breed", breeds)
    return r.where(F.col("status").isin("ambiguous", "unknown")).select(
        "breed", "status", "candidates", "n_rows", "n_workbooks"
    )


# The fiber fraction abbreviations (neutral and acid detergent fiber), as
# spelled in the lookup: prefix "a" = amylase-treated, suffix "om" = ash-free.
FIBER_FRACTIONS = ["NDF", "aNDF", "NDFom", "aNDFom", "ADF", "aADF", "ADFom", "aADFom"]


def fiber_fraction(c) -> F.Column:
    """The abbreviation matched whole (trimmed, any case), else NULL."""
    m = F.create_map(*[x for f in FIBER_FRACTIONS for x in (F.lit(f.lower()), F.lit(f))])
    return F.try_element_at(m, F.lower(trim_ws(c)))


def classify_fiber(df: DataFrame, column: str = "nutrient") -> DataFrame:
    """Add ``fraction``, ``family``, ``amylase_treated``, ``ash_free`` and
    ``is_standard`` (both prefix and suffix); all NULL without a match."""
    frac = fiber_fraction(F.col(column))
    amylase = frac.startswith("a")
    ash_free = frac.endswith("om")
    return df.select(
        "*",
        frac.alias("fraction"),
        F.when(frac.contains("NDF"), F.lit("NDF")).when(frac.isNotNull(), F.lit("ADF")).alias("family"),
        amylase.alias("amylase_treated"),
        ash_free.alias("ash_free"),
        (amylase & ash_free).alias("is_standard"),
    )


def classify_diet_fibers(diet: DataFrame) -> DataFrame:
    """Every diet nutrient row with its fiber classification."""
    return classify_fiber(diet.select("workbook_id", "diet_code", "nutrient", "value"))


def unknown_fiber_codes(diet: DataFrame) -> DataFrame:
    """Nutrient labels that mention ``ndf`` or ``adf`` (any case) but match
    none of the eight abbreviations, with their distinct rows and workbooks."""
    low = F.lower(F.col("nutrient"))
    suspicious = diet.where(
        (low.contains("ndf") | low.contains("adf")) & fiber_fraction(F.col("nutrient")).isNull()
    )
    return suspicious.groupBy("nutrient").agg(
        F.count_distinct("sequence").alias("n_rows"), F.count_distinct("workbook_id").alias("n_workbooks")
    )


def match_animals(readings: DataFrame, animals: DataFrame) -> DataFrame:
    """``readings`` (``workbook_id``, ``animal_id`` and others) with the animal that their
    workbook's animal sheet means: ``status`` and ``matched_id``, as spelled there.

    The status is ``exact``; ``repaired`` if one animal alone differs in case, spaces and
    signs only; ``ambiguous`` if several do; else ``unknown``.  Identifiers are matched
    once each, not once per reading."""
    keys = ["workbook_id", "animal_id"]
    letters = F.regexp_replace(F.lower("animal_id"), r"[^\p{L}\p{N}]", "")
    known = animals.select(*keys).where("animal_id is not null").distinct()
    alike = known.select("workbook_id", "animal_id", letters.alias("letters")).where("letters != ''")
    alike = alike.groupBy("workbook_id", "letters").agg(F.count("*").alias("n_alike"), F.min("animal_id").alias("alike"))
    typed = readings.select(*keys).where("animal_id is not null").distinct().withColumn("letters", letters)
    found = typed.join(known.withColumn("exact", F.lit(True)), keys, "left").join(alike, ["workbook_id", "letters"], "left")
    status = F.when(F.col("exact"), "exact").when(F.col("n_alike") == 1, "repaired").when(F.col("n_alike") > 1, "ambiguous").otherwise("unknown")
    matched = F.when(F.col("exact"), F.col("animal_id")).when(F.col("n_alike") == 1, F.col("alike"))
    found = found.select(*keys, status.alias("status"), matched.alias("matched_id"))
    return readings.join(found, keys, "left").select(*readings.columns, F.coalesce("status", F.lit("unknown")).alias("status"), "matched_id")

