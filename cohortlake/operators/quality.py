"""Data checks: profiles of codes, units and values, attrition and NULL rates.

These gather what a person would otherwise check by hand after each build:
that key codes are present with plausible means, that units are uniform, how
many rows each Silver step drops and why, and whether features are mostly
missing. All are single aggregations (partial aggregation first, so a patient
with very many rows never lands whole on one task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import finite_or_null, first_coding, round_half_away
from cohortlake.spec import DEFAULT_SPEC, StudySpec

FEATURE_NULL_COLUMNS = (
    "gender_male", "age_years", "weight_kg", "height_cm", "bmi_ratio",
    "bp_diastolic", "bp_systolic", "fasting_glucose", "n_measurements",
)


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs))


def code_profile(observation: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and mean finite value of each key code (first coding, any system), most frequent first."""
    loinc = first_coding("code").getField("code")
    return (
        observation.select(loinc.alias("loinc"), finite_or_null(F.col("value.quantity.value")).alias("v"))
        .where(F.col("loinc").isin(*spec.key_codes))
        .groupBy("loinc")
        .agg(F.count(F.lit(1)).alias("n"), round_half_away(F.avg("v"), 1).alias("avg_val"))
        .orderBy(F.col("n").desc(), F.col("loinc"))
    )


def measurement_unit_profile(measurement: DataFrame) -> DataFrame:
    """Rows, persons and value range per (code, unit) pair, exposing mixed units."""
    return measurement.groupBy("measurement_source_value", "unit_source_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("person_id").alias("persons"),
        F.min("value_as_number").alias("min_value"),
        F.max("value_as_number").alias("max_value"),
    )


def lab_value_quantiles(measurement: DataFrame, spec: StudySpec = DEFAULT_SPEC, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per study code (rank error about 1/accuracy)."""
    q = F.percentile_approx("value_as_number", [0.05, 0.5, 0.95], accuracy)
    return (
        measurement.where(F.col("measurement_source_value").isin(*spec.study_codes))
        .groupBy(F.col("measurement_source_value").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("code", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def approx_patients_per_code(measurement: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct persons per code (never above rows)."""
    return measurement.groupBy("measurement_source_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("person_id", rsd).alias("approx"),
    ).select("measurement_source_value", "rows",
             F.least(F.col("approx"), F.col("rows")).cast("long").alias("approx_persons"))


def measurement_drop_reasons(observation: DataFrame) -> DataFrame:
    """Why each Bronze observation does or does not become a measurement row."""
    finite = finite_or_null(F.col("value.quantity.value")).isNotNull()
    has_components = F.coalesce(F.size("component") > 0, F.lit(False))
    reason = (
        F.when(F.col("subject.patientId").isNull(), "no_patient")
        .when(~finite & has_components, "components_only")
        .when(~finite & F.col("value.string").isNotNull(), "text_value")
        .when(~finite, "no_value")
        .otherwise("kept")
    )
    return observation.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("observations"))


def orphan_clinical_rows(person: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and persons of each clinical table whose person_id is not in ``person``.

    Rows are first counted per person (partial aggregation collapses a hot
    patient), so the join sees one row per person on each side.
    """
    known = person.select("person_id").distinct().withColumn("__known", F.lit(True))
    parts = []
    for name, df in tables.items():
        per_person = df.groupBy("person_id").agg(F.count(F.lit(1)).alias("c"))
        orphan = F.col("__known").isNull()
        parts.append(
            per_person.join(known, "person_id", "left").agg(
                F.sum("c").alias("row_count"),
                F.sum(F.when(orphan, F.col("c")).otherwise(0)).alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_persons"),
            ).select(
                F.lit(name).alias("t"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.col("orphan_persons").cast("long").alias("orphan_persons"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_null_rates(features: DataFrame) -> DataFrame:
    """NULL count and fraction of each feature column, in one pass."""
    counts = features.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURE_NULL_COLUMNS],
    )
    return counts.select(
        _rows([
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"),
                     F.col("__n").cast("long").alias("row_count"))
            for c in FEATURE_NULL_COLUMNS
        ]).alias("r")
    ).select("r.*").withColumn(
        "null_fraction", F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
    )


def class_balance(features: DataFrame, size_name: str = "cohort_n") -> DataFrame:
    """Rows and positives per label; sums are NULL when there are no rows."""
    return features.agg(
        F.count(F.lit(1)).alias(size_name),
        F.sum("label_obese").cast("long").alias("obese"),
        F.sum("label_diabetes").cast("long").alias("diabetes"),
        F.sum("label_prediabetes").cast("long").alias("prediabetes"),
    )


def cohort_summary(features: DataFrame) -> DataFrame:
    """Cohort size, mean age (1 decimal) and counts of obese, diabetic and prediabetic members."""
    return features.agg(
        F.count(F.lit(1)).alias("cohort_size"),
        round_half_away(F.avg("age_years"), 1).alias("avg_age"),
        F.sum("label_obese").cast("long").alias("obese"),
        F.sum("label_diabetes").cast("long").alias("diabetic"),
        F.sum("label_prediabetes").cast("long").alias("prediabetic"),
    )


def table_counts(tables: dict[str, DataFrame], name_col: str = "t", count_col: str = "n") -> DataFrame:
    """``(name, rows)`` for each table, as a union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def omop_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given OMOP tables, largest first."""
    return table_counts(tables).orderBy(F.col("n").desc(), F.col("t"))


def _checks(rows: DataFrame, checks: list[tuple[str, str, Column]], codes: Column | None = None) -> DataFrame:
    """A one-row result's figures as ``(check, item, value)`` rows; key codes outside ``codes`` give none."""
    out = rows.select(_rows([
        F.struct(F.lit(check).alias("check"), F.lit(item).alias("item"), value.cast("double").alias("value"))
        for check, item, value in checks
    ]).alias("r"), (F.array().cast("array<string>") if codes is None else codes).alias("codes"))
    shown = ~F.col("r.check").startswith("key_code") | F.array_contains("codes", F.col("r.item"))
    return out.where(shown).select("r.*")


def observation_checks(observation: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, measurements, and rows and mean value of each key code present, in one pass over observations."""
    code = first_coding("code").getField("code")
    value = finite_or_null(F.col("value.quantity.value"))
    kept = F.col("subject.patientId").isNotNull() & value.isNotNull()
    totals = observation.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept"),
        *[F.count_if(code == c).alias(f"n_{c}") for c in spec.key_codes],
        *[F.avg(F.when(code == c, value)).alias(f"mean_{c}") for c in spec.key_codes],
    )
    figures = [("bronze_rows", "fhir_observation", F.col("rows")), ("omop_rows", "measurement", F.col("kept"))]
    present = F.filter(F.array(*[F.when(F.col(f"n_{c}") > 0, F.lit(c)) for c in spec.key_codes]),
                       lambda c: c.isNotNull())
    return _checks(totals, figures
                   + [("key_code_n", c, F.col(f"n_{c}")) for c in spec.key_codes]
                   + [("key_code_mean", c, F.col(f"mean_{c}")) for c in spec.key_codes], present)


def resource_checks(resource: DataFrame, table: str, rows_become: str) -> DataFrame:
    """Rows of a Bronze table with a subject, and how many of them have a patient and become OMOP rows."""
    totals = resource.agg(F.count(F.lit(1)).alias("rows"), F.count("subject.patientId").alias("kept"))
    return _checks(totals, [("bronze_rows", table, F.col("rows")), ("omop_rows", rows_become, F.col("kept"))])


def feature_checks(features: DataFrame) -> DataFrame:
    """Class balance and NULL fraction of each feature column, in one pass over the features."""
    size = F.count(F.lit(1))
    totals = features.agg(
        size.alias("cohort_n"), F.sum("label_obese").alias("obese"), F.sum("label_diabetes").alias("diabetes"),
        F.sum("label_prediabetes").alias("prediabetes"),
        *[F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), size.cast("double")).alias(f"null_{c}")
          for c in FEATURE_NULL_COLUMNS])
    return _checks(totals, [("class_balance", c, F.col(c)) for c in ("cohort_n", "obese", "diabetes", "prediabetes")]
                   + [("feature_null_fraction", c, F.col(f"null_{c}")) for c in FEATURE_NULL_COLUMNS])


def sanity_report(patient: DataFrame, encounter: DataFrame, condition: DataFrame, observation: DataFrame,
                  medication_request: DataFrame, features: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Table sizes, key codes, OMOP row counts, class balance and NULL rates as ``(check, item, value)`` rows."""
    people = patient.agg(F.count(F.lit(1)).alias("rows"))
    periods = encounter.agg(F.count_distinct("subject.patientId").alias("persons"))
    parts = [
        _checks(people, [("bronze_rows", "fhir_patient", F.col("rows")), ("omop_rows", "person", F.col("rows"))]),
        resource_checks(encounter, "fhir_encounter", "visit_occurrence"),
        _checks(periods, [("omop_rows", "observation_period", F.col("persons"))]),
        resource_checks(condition, "fhir_condition", "condition_occurrence"),
        resource_checks(medication_request, "fhir_medication_request", "drug_exposure"),
        observation_checks(observation, spec),
        feature_checks(features),
    ]
    return reduce(DataFrame.unionByName, parts)
