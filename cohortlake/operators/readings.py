"""Questions about single readings: stored value profiles, the height nearest to a weight, and drift of a new batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import finite_or_null, first_coding
from cohortlake.operators.cohort import KILOGRAMS_PER_POUND, POUND_UNIT
from cohortlake.spec import DEFAULT_SPEC, StudySpec

# ------------------------------------------------------------ value profiles

#: Size of the quantile sketches (ranks within about a thousandth) and of the distinct counts (within about 1%).
QUANTILE_SIZE, DISTINCT_SIZE = 4096, 14


def value_profiles(measurement: DataFrame, period: Column) -> DataFrame:
    """One mergeable profile per code and period: row count, and sketches of the persons and the values.

    Rows without a period are left out. A profile takes the same few kilobytes
    for any number of rows, so new rows only ever need profiles of their own.
    """
    return measurement.select("measurement_source_value", period.alias("period"), "person_id", "value_as_number").where(
        F.col("period").isNotNull()).groupBy("measurement_source_value", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("person_id", DISTINCT_SIZE).alias("persons"),
        F.kll_sketch_agg_double("value_as_number", QUANTILE_SIZE).alias("values"))


def running_profiles(profiles: DataFrame) -> DataFrame:
    """What each code's profiles say up to and including each period, from the profiles alone."""
    later = profiles.select(F.col("measurement_source_value").alias("__code"), F.col("period").alias("__until"), F.col("rows").alias("__own"))
    merged = later.join(profiles, F.col("__code").eqNullSafe(F.col("measurement_source_value")) & (F.col("period") <= F.col("__until"))).groupBy(
        "__code", "__until", "__own").agg(F.sum("rows").alias("rows"), F.hll_union_agg("persons").alias("persons"),
                                          F.kll_merge_agg_double("values").alias("values"))
    quantiles = [F.kll_sketch_get_quantile_double("values", F.lit(q)).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))]
    return merged.select(F.col("__code").alias("measurement_source_value"), F.col("__until").alias("period"), F.col("__own").alias("rows_in_period"),
                         "rows", F.hll_sketch_estimate("persons").alias("approx_persons"), *quantiles)


# ------------------------------------------------------------ nearest height


def bmi_from_nearest_height(measurement: DataFrame, weight_code: str = "29463-7", height_code: str = "8302-2") -> DataFrame:
    """A BMI for every weight reading, with the person's height measured nearest in time.

    ``measurement`` has the rows of :func:`~cohortlake.operators.omop.measurement_rows`.
    Several heights of a day count as their mean; of two equally near days the
    earlier one counts. Weights without a date, or of persons without a dated
    height, have none. The search runs over one row per person and day, so it
    stays small for a person with very many readings.
    """
    code, value, day = F.col("measurement_source_value"), F.col("value_as_number"), F.col("measurement_date")
    person_day = measurement.where(code.isin(weight_code, height_code) & day.isNotNull()).groupBy("person_id", "measurement_date").agg(
        F.avg(F.when(code == height_code, value)).alias("height_cm"))
    height = F.when(F.col("height_cm").isNotNull(), F.struct(day.alias("height_date"), "height_cm"))
    order = Window.partitionBy("person_id").orderBy("measurement_date")
    near = person_day.select(
        "person_id", "measurement_date",
        F.last(height, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(height, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("after"))
    later = F.date_diff("after.height_date", "measurement_date") < F.date_diff("measurement_date", "before.height_date")
    nearest = near.select("person_id", "measurement_date", F.when(F.col("before").isNull() | later, F.col("after")).otherwise(F.col("before")).alias("h"))
    kilograms = F.when(F.col("unit_source_value") == POUND_UNIT, value * F.lit(KILOGRAMS_PER_POUND)).otherwise(value)
    weights = measurement.where(code == weight_code).select(F.col("id").alias("observation_id"), "person_id", "measurement_date", kilograms.alias("weight_kg"))
    return weights.join(nearest, ["person_id", "measurement_date"], "left").select(
        "observation_id", "person_id", "measurement_date", "weight_kg", "h.height_date", "h.height_cm",
        F.try_divide("weight_kg", F.pow(F.col("h.height_cm") / 100, 2)).alias("bmi"))


# --------------------------------------------------------------------- drift


def coded_values(observation: DataFrame) -> DataFrame:
    """``(code, value, n)`` of Bronze observations: how often each code has each finite value, or none (NULL)."""
    return observation.select(first_coding("code").getField("code").alias("code"), finite_or_null(F.col("value.quantity.value")).alias("value")).groupBy(
        "code", "value").agg(F.count(F.lit(1)).alias("n"))


def dealt_by_value(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Counts of both sides of :func:`coded_values` per code and value, sorted over numbered ranges; to be stored before use."""
    sides = stored.select("code", "value", F.col("n").alias("stored"), F.lit(0).cast("long").alias("batch")).unionByName(
        batch.select("code", "value", F.lit(0).cast("long").alias("stored"), F.col("n").alias("batch")))
    counts = sides.groupBy("code", "value").agg(F.sum("stored").alias("stored"), F.sum("batch").alias("batch"))
    return counts.repartitionByRange("code", "value").withColumn("part", F.spark_partition_id())


def value_drift(dealt: DataFrame) -> DataFrame:
    """How far a batch's values lie from the stored ones, per code: the two-sample Kolmogorov-Smirnov distance.

    Running counts are summed within each range of values and shifted by the
    totals of the ranges before it, so a code with very many values is spread
    over many tasks. Also the share of observations without a value.
    """
    code = F.col("code")
    parts = dealt.where("value IS NOT NULL").groupBy("code", "part").agg(F.sum("stored").alias("s"), F.sum("batch").alias("b"))
    earlier = Window.partitionBy("code").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("code")
    offsets = parts.select(code.alias("__code"), F.col("part").alias("__part"),
                           *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "sb"],
                           *[F.sum(c).over(every).alias(f"all_{c}") for c in "sb"])
    upto = Window.partitionBy("code", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.where("value IS NOT NULL").select("code", "part", F.sum("stored").over(upto).alias("s"), F.sum("batch").over(upto).alias("b"))
    shares = [F.try_divide(F.col(f"before_{c}") + F.col(c), F.col(f"all_{c}")) for c in "sb"]
    distances = running.join(offsets, code.eqNullSafe(F.col("__code")) & (F.col("part") == F.col("__part"))).groupBy(
        code.alias("__of")).agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    missing = F.col("value").isNull()
    rows = dealt.groupBy("code").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("stored", "batch")],
        *[F.sum(F.when(missing, F.col(side)).otherwise(0)).alias(f"{side}_none") for side in ("stored", "batch")])
    return rows.join(distances, code.eqNullSafe(F.col("__of")), "left").select(
        "code", "stored_rows", "batch_rows", *[F.try_divide(f"{side}_none", f"{side}_rows").alias(f"{side}_missing") for side in ("stored", "batch")], "distance")


# -------------------------------------------------------------------- alerts


def new_cases(earlier: DataFrame, arrived: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Persons who reach an outcome's threshold with newly arrived measurements and had not reached it before."""
    code, value = F.col("measurement_source_value"), F.col("value_as_number")
    outcome = F.when((code == spec.bmi_pct_code) & (value >= spec.obese_threshold), "obesity").when(
        (code == spec.hba1c_code) & (value >= spec.diabetes_threshold), "diabetes")
    known = earlier.select("person_id", outcome.alias("outcome")).where("outcome IS NOT NULL").distinct()
    cases = arrived.select("person_id", outcome.alias("outcome"), "value_as_number", "measurement_date").where("outcome IS NOT NULL").groupBy(
        "person_id", "outcome").agg(F.count(F.lit(1)).alias("readings"), F.max("value_as_number").alias("highest_value"),
                                    F.min("measurement_date").alias("first_date"))
    return cases.join(known, ["person_id", "outcome"], "left_anti")
