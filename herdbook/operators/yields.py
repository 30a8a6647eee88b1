"""Animal-level analysis of admitted studies: gas fluxes beside feed intake,
milk and body weight, methane yield, and comparison between breeds.

All joins are keyed by workbook, animal and day, which spreads even the
largest workbook; each sheet is reduced to one row per key before it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.operators.lookups import resolve_breed
from herdbook.operators.readings import distinct_rows

ANIMAL = ["workbook_id", "animal_id"]
ANIMAL_DAY = [*ANIMAL, "day"]


def daily_sum(rows: DataFrame, value: str) -> DataFrame:
    """Per workbook, animal and day the sum of ``value``: copies of a sheet row
    count once, rows of separate bins or milkings add up."""
    known = distinct_rows(rows.select(*ANIMAL_DAY, value, "sequence")).where("animal_id is not null and day is not null")
    return known.groupBy(*ANIMAL_DAY).agg(F.sum(value).alias(value))


def methane_yield(daily: DataFrame, intake: DataFrame) -> DataFrame:
    """Grams of methane per kilogram of dry matter intake, per admitted animal
    and day with both.  ``daily`` holds the day's mean fluxes."""
    fed = daily_sum(intake, "dmi_kg").where("dmi_kg > 0")
    measured = daily.where("mean_ch4_g_d is not null").select(*ANIMAL_DAY, F.col("mean_ch4_g_d").alias("ch4_g_d"))
    return measured.join(fed, ANIMAL_DAY).withColumn("ch4_g_per_kg_dmi", F.col("ch4_g_d") / F.col("dmi_kg"))


def methane_by_breed(daily: DataFrame, yields: DataFrame, animals: DataFrame, breeds: DataFrame) -> DataFrame:
    """Methane production and yield per breed, each animal weighing the same.
    Animals entered under several breeds, or none of the lookup, are left
    out."""
    named = resolve_breed(animals.select(*ANIMAL, "breed"), "breed", breeds).where("breed_name is not null")
    named = named.groupBy(*ANIMAL).agg(F.min("breed_name").alias("breed_name"), F.max("breed_name").alias("other"))
    production = daily.groupBy(*ANIMAL).agg(F.avg("mean_ch4_g_d").alias("ch4")).where("ch4 is not null")
    per_feed = yields.groupBy(*ANIMAL).agg(F.avg("ch4_g_per_kg_dmi").alias("per_kg"))
    one = named.where("breed_name = other").select(*ANIMAL, "breed_name")
    return (
        production.join(one, ANIMAL)
        .join(per_feed, ANIMAL, "left")
        .groupBy("breed_name")
        .agg(
            F.count(F.lit(1)).alias("n_animals"),
            F.avg("ch4").alias("mean_ch4_g_d"),
            F.stddev_samp("ch4").alias("sd_ch4_g_d"),
            F.count("per_kg").alias("n_yield_animals"),
            F.avg("per_kg").alias("mean_ch4_g_per_kg_dmi"),
        )
    )


def animal_day_panel(daily: DataFrame, intake: DataFrame, milk: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per admitted animal and day with readings, feed or milk: mean
    fluxes, the day's feed and milk, and the weight of the latest weighing up to
    that day.

    Weighings and days of an animal are stacked and read in date order, so the
    latest weight is carried forward by one window instead of a range join.
    """
    days = daily.where("animal_id is not null and day is not null")
    for sheet, value in ((intake, "dmi_kg"), (milk, "milk_kg")):
        days = days.join(daily_sum(sheet, value), ANIMAL_DAY, "full")
    weighed = distinct_rows(weights.select(*ANIMAL, F.col("weighed_on").alias("day"), "weight_kg", "sequence"))
    weighed = weighed.where("animal_id is not null and day is not null and weight_kg is not null")
    weighed = weighed.groupBy(*ANIMAL_DAY).agg(F.avg("weight_kg").alias("weight"))
    both = days.withColumn("is_day", F.lit(True)).unionByName(weighed, allowMissingColumns=True)
    carried = F.expr(
        "last_value(weight) ignore nulls over (partition by workbook_id, animal_id order by day "
        "range between unbounded preceding and current row)"
    )
    return both.withColumn("weight_kg", carried).where("is_day").select(
        *ANIMAL_DAY,
        F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits"),
        "mean_ch4_g_d", "mean_co2_g_d", "dmi_kg", "milk_kg", "weight_kg",
    )


def fixed_effects_slopes(rows: DataFrame, group: str, target: str, terms: Sequence[str]) -> DataFrame:
    """Least-squares slopes of ``target`` over ``terms`` with a constant for each value of
    ``group``: a row per term with ``term``, ``slope``, ``std_error``, ``n_rows`` and
    ``n_groups``.

    Only variation within groups counts.  Spark merges each group's covariances from
    partial ones, so rows are read once, and a handful of sums reaches the driver.
    Slopes are NULL if they are not unique, errors also without degrees of freedom."""
    names = [*terms, target]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    within = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs])
    sums = within.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), *[F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}") for i, j in pairs]).first()
    n_rows, n_groups, k = sums.n or 0, sums.groups, len(terms)
    products = np.zeros((k + 1, k + 1))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"c{i}_{j}"] or 0.0
    slopes, errors = [None] * k, [None] * k
    scale = np.sqrt(np.diag(products)[:k])
    if scale.all() and np.linalg.eigvalsh(scaled := products[:k, :k] / np.outer(scale, scale))[0] > 1e-10:
        inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
        found = inverse @ products[:k, k]
        slopes = found.tolist()
        if (freedom := n_rows - n_groups - k) > 0:
            left = max(products[k, k] - found @ products[:k, k], 0.0)
            errors = np.sqrt(left / freedom * np.diag(inverse)).tolist()
    result = [(term, slope, error, n_rows, n_groups) for term, slope, error in zip(terms, slopes, errors)]
    return rows.sparkSession.createDataFrame(result, "term string, slope double, std_error double, n_rows bigint, n_groups bigint")


def ch4_prediction(panel: DataFrame, max_ch4: float = 2000.0, max_dmi: float = 100.0) -> DataFrame:
    """How daily methane follows from feed intake, milk yield and body weight, allowing
    for differences between workbooks.  Takes an :func:`animal_day_panel`; days without
    one of the values, or with an implausible flux or intake, are left out."""
    terms = ["dmi_kg", "milk_kg", "weight_kg"]
    for name in ["mean_ch4_g_d", *terms]:
        panel = panel.where(F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf")))
    panel = panel.where((F.col("mean_ch4_g_d") > 0) & (F.col("mean_ch4_g_d") < max_ch4) & (F.col("dmi_kg") > 0) & (F.col("dmi_kg") < max_dmi))
    return fixed_effects_slopes(panel, "workbook_id", "mean_ch4_g_d", terms).withColumnRenamed("n_groups", "n_workbooks")

