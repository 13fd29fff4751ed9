"""Questions about the cohort beyond its feature table: visit gaps, comorbidity and later onset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators import omop
from cohortlake.spec import DEFAULT_SPEC, StudySpec


def observation_period_gaps(visits: DataFrame, threshold_days: int = 365) -> DataFrame:
    """Stretches of more than ``threshold_days`` between a person's visits.

    A visit covers its days from start to end, or the one day that is known
    when the other is missing or the end lies before the start. Visits are
    first reduced to one row per person and start day, so the window sees at
    most one row for each day, however many visits a person has.
    """
    start, end = F.col("visit_start_date"), F.col("visit_end_date")
    days = visits.select(
        "person_id",
        F.coalesce(start, end).alias("first_day"),
        F.greatest(start, end).alias("last_day"),
    ).where(F.col("first_day").isNotNull())
    covered = days.groupBy("person_id", "first_day").agg(F.max("last_day").alias("last_day"))
    earlier = Window.partitionBy("person_id").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    return covered.select(
        "person_id",
        F.max("last_day").over(earlier).alias("last_covered_date"),
        F.col("first_day").alias("next_covered_date"),
    ).withColumn(
        "gap_days", F.date_diff("next_covered_date", "last_covered_date").cast("long")
    ).where(F.col("gap_days") > threshold_days)


def characterise_cohort(features: DataFrame, conditions: DataFrame, drugs: DataFrame) -> DataFrame:
    """How common each diagnosis and drug is among members with and without each outcome.

    ``conditions`` and ``drugs`` are OMOP rows. Repeats of a code collapse to
    one row per person before the join. The standardised difference is NULL
    where either group is empty or neither varies.
    """
    members = features.select("person_id", F.explode(F.array(
        F.struct(F.lit("obesity").alias("outcome"), F.col("label_obese").alias("label")),
        F.struct(F.lit("diabetes").alias("outcome"), F.col("label_diabetes").alias("label")),
    )).alias("o")).select("person_id", "o.outcome", "o.label")
    codes = conditions.select("person_id", F.lit("condition").alias("domain"),
                              F.col("condition_source_value").alias("code")).unionByName(
        drugs.select("person_id", F.lit("drug").alias("domain"), F.col("drug_source_value").alias("code")))
    held = codes.where(F.col("code").isNotNull()).distinct()
    having = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    counts = held.join(members, "person_id").groupBy("outcome", "domain", "code").agg(
        having[0].alias("persons_with"), having[1].alias("persons_without"))
    sizes = members.groupBy("outcome").agg(having[0].alias("all_with"), having[1].alias("all_without"))
    a, b = F.col("share_with"), F.col("share_without")
    spread = F.sqrt((a * (1 - a) + b * (1 - b)) / 2)
    return counts.join(sizes, "outcome").select(
        "outcome", "domain", "code", "persons_with", "persons_without",
        F.try_divide("persons_with", "all_with").alias("share_with"),
        F.try_divide("persons_without", "all_without").alias("share_without"),
    ).withColumn("std_difference", F.try_divide(a - b, spread))


def onset_features(person: DataFrame, observation: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1),
                   spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """What was known about each person at risk before ``cutoff``, and whether a threshold is reached later.

    Only readings both taken and recorded before the cut-off (UTC) count as
    known, so late entries never leak into the predictors. One row per person
    and outcome; persons already at the threshold, or without a later reading
    of the outcome's code, are left out. One aggregation per person.
    """
    instant = dt.datetime.combine(cutoff, dt.time(), dt.timezone.utc)
    recorded = F.unix_micros("meta.lastUpdated").alias("recorded")
    rows = omop.measurement_rows(observation, recorded)
    code, value = F.col("measurement_source_value"), F.col("value_as_number")
    known = (F.col("measurement_date") < F.lit(cutoff)) & (F.col("recorded") < F.lit(int(instant.timestamp()) * 1_000_000))
    later = F.col("measurement_date") >= F.lit(cutoff)
    means = dict(spec.mean_features)
    outcomes = (("obesity", spec.bmi_pct_code, spec.obese_threshold),
                ("diabetes", spec.hba1c_code, spec.diabetes_threshold))
    readings = rows.groupBy("person_id").agg(
        F.count_if(known).alias("n_measurements"),
        *[F.avg(F.when(known & code.isin(*means[c]), value)).alias(c)
          for c in ("weight_kg", "height_cm", "fasting_glucose")],
        *[F.max(F.when(known & (code == c), value)).alias(f"prior_{name}") for name, c, _ in outcomes],
        *[F.max(F.when(later & (code == c), value)).alias(f"later_{name}") for name, c, _ in outcomes],
    ).where(F.col("n_measurements") > 0)
    people = person.select(
        "person_id",
        F.when(F.col("gender_source_value") == "male", 1).otherwise(0).cast("long").alias("gender_male"),
        (F.lit(cutoff.year).cast("long") - F.col("year_of_birth")).alias("age_years"),
    ).where(F.col("age_years").between(spec.min_age, spec.max_age))
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.col(f"prior_{name}").alias("prior_max"),
                 F.col(f"later_{name}").alias("later_max"), F.lit(float(limit)).alias("threshold"))
        for name, _, limit in outcomes])).alias("o")
    at_risk = F.col("o.later_max").isNotNull() & F.coalesce(F.col("o.prior_max") < F.col("o.threshold"), F.lit(True))
    return people.join(readings, "person_id").select("*", each).where(at_risk).select(
        "person_id", "o.outcome", "gender_male", "age_years", "weight_kg", "height_cm", "fasting_glucose",
        "n_measurements", "o.prior_max", (F.col("o.later_max") >= F.col("o.threshold")).cast("long").alias("onset"))


def onset_curve(members: DataFrame, measurement: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """How many cohort members stay below each threshold, by days since their first reading (Kaplan-Meier).

    Members whose readings end before they reach the threshold count as at risk
    until their last reading. Those who start at or above it are left out. Only
    counts per outcome and day are ordered, not persons.
    """
    code = F.col("measurement_source_value")
    outcome = F.when(code == spec.bmi_pct_code, F.struct(F.lit("obesity").alias("name"), F.lit(float(spec.obese_threshold)).alias("limit"))).when(
        code == spec.hba1c_code, F.struct(F.lit("diabetes").alias("name"), F.lit(float(spec.diabetes_threshold)).alias("limit")))
    days = measurement.select("person_id", outcome.alias("outcome"), F.col("measurement_date").alias("date"), "value_as_number").where(
        "outcome IS NOT NULL AND date IS NOT NULL").groupBy("person_id", "outcome", "date").agg(F.max("value_as_number").alias("value"))
    reached = F.col("value") >= F.col("outcome.limit")
    spans = days.groupBy("person_id", "outcome").agg(
        F.min(F.struct("date", "value")).alias("first"), F.min(F.when(reached, F.col("date"))).alias("onset"), F.max("date").alias("last"))
    times = spans.join(members.select("person_id"), "person_id", "left_semi").where(F.col("first.value") < F.col("outcome.limit")).groupBy(
        F.col("outcome.name").alias("outcome"),
        F.date_diff(F.coalesce("onset", "last"), "first.date").cast("long").alias("day"),
    ).agg(F.count(F.lit(1)).alias("members"), F.count("onset").alias("onsets"))
    onwards = Window.partitionBy("outcome").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    upto = Window.partitionBy("outcome").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return times.withColumn("at_risk", F.sum("members").over(onwards)).where("onsets > 0").select(
        "outcome", "day", "at_risk", "onsets", F.product(1 - F.col("onsets") / F.col("at_risk")).over(upto).alias("survival"))


def eras(occurrences: DataFrame, gap_days: int = 30) -> DataFrame:
    """Spans over which a person's occurrences of one code follow each other within ``gap_days``.

    ``occurrences`` has ``domain, person_id, code, date``; rows without a code or
    date are left out. Repeats on a day collapse before the rows are ordered.
    """
    key = ["domain", "person_id", "code"]
    days = occurrences.where("code IS NOT NULL AND date IS NOT NULL").groupBy(*key, "date").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*key).orderBy("date")
    opens = F.coalesce(F.date_diff("date", F.lag("date").over(order)) > gap_days, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("era", F.sum("opens").over(order))
    return numbered.groupBy(*key, "era").agg(
        F.min("date").alias("era_start_date"), F.max("date").alias("era_end_date"), F.sum("n").alias("occurrence_count")).drop("era")
