"""Study Gold layer: measurement pivot, cohort, features and labels.

Two routes lead to a feature table. The OMOP route pivots Silver
measurements (any code system, numeric rows only). The older direct route
reads Bronze observations whose first coding is LOINC, pools a second body
weight code, counts non-numeric rows too and applies no age filter. Both are
kept so they can be compared (``feature_path_differences``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import finite_or_null, first_coding, leading_int
from cohortlake.spec import DEFAULT_SPEC, LOINC_SYSTEM, StudySpec

FEATURE_COLUMNS = (
    "person_id", "gender_male", "age_years", "weight_kg", "height_cm", "bmi_ratio",
    "bp_diastolic", "bp_systolic", "fasting_glucose", "n_measurements",
    "label_obese", "label_diabetes", "label_prediabetes",
)


def _pivot_aggregates(code: Column, value: Column, spec: StudySpec, extra_weight: bool) -> list[Column]:
    aggs = [
        F.max(F.when(code == spec.bmi_pct_code, value)).alias("max_bmi_pct"),
        F.max(F.when(code == spec.hba1c_code, value)).alias("max_hba1c"),
    ]
    for name, codes in spec.mean_features:
        pooled = list(codes)
        if extra_weight and name == "weight_kg":
            pooled.append(spec.direct_extra_weight_code)
        aggs.append(F.avg(F.when(code.isin(*pooled), value)).alias(name))
    return aggs


def measurement_pivot(measurement: DataFrame, spec: StudySpec = DEFAULT_SPEC, extra_weight: bool = False) -> DataFrame:
    """Long to wide in one aggregation: two label-source maxima, six means and a row count.

    A single ``groupBy`` with conditional aggregates needs one exchange (a
    ``pivot`` would need two), and partial aggregation collapses a patient with
    very many readings before the shuffle. ``extra_weight`` pools the second
    body-weight code into the weight, as the direct path does.
    """
    code = F.col("measurement_source_value")
    value = F.col("value_as_number")
    return measurement.groupBy("person_id").agg(
        *_pivot_aggregates(code, value, spec, extra_weight),
        F.count(F.lit(1)).alias("n_measurements"),
    )


POUND_UNIT = "[lb_av]"
KILOGRAMS_PER_POUND = 0.45359237


def unit_normalised_pivot(measurement: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """The measurement pivot with pound weights converted, beside the mean that ignores units.

    ``pound_readings`` counts the person's weights in pounds. Every other unit
    counts as kilograms. One pass and one shuffle, like the plain pivot.
    """
    code, value = F.col("measurement_source_value"), F.col("value_as_number")
    weight = code.isin(*dict(spec.mean_features)["weight_kg"])
    pounds = F.coalesce(F.col("unit_source_value") == POUND_UNIT, F.lit(False))
    kilograms = F.when(pounds, value * F.lit(KILOGRAMS_PER_POUND)).otherwise(value)
    plain = _pivot_aggregates(code, value, spec, extra_weight=False)
    pivot = measurement.groupBy("person_id").agg(
        *plain,
        F.avg(F.when(weight, kilograms)).alias("__kilograms"),
        F.count_if(weight & pounds).alias("pound_readings"),
        F.count(F.lit(1)).alias("n_measurements"),
    )
    others = [c for c in spec.feature_columns if c != "weight_kg"]
    return pivot.select("person_id", *spec.label_sources, F.col("__kilograms").alias("weight_kg"),
                        F.col("weight_kg").alias("weight_kg_recorded"), "pound_readings", *others, "n_measurements")


def derive_labels(spec: StudySpec = DEFAULT_SPEC, bmi: str = "max_bmi_pct", hba1c: str = "max_hba1c") -> list[Column]:
    """The three 0/1 labels; a NULL source gives 0."""

    def flag(c: str, t: float) -> Column:
        return F.when(F.col(c) >= F.lit(float(t)), F.lit(1)).otherwise(F.lit(0)).cast("long")

    return [
        flag(bmi, spec.obese_threshold).alias("label_obese"),
        flag(hba1c, spec.diabetes_threshold).alias("label_diabetes"),
        flag(hba1c, spec.prediabetes_threshold).alias("label_prediabetes"),
    ]


def _cohort_frame(person: DataFrame, pivot: DataFrame, spec: StudySpec) -> DataFrame:
    """Persons joined to their pivot row, restricted to the study ages and label sources."""
    people = person.select(
        "person_id",
        F.col("gender_source_value").alias("gender"),
        (F.lit(spec.reference_year).cast("long") - F.col("year_of_birth")).alias("age_years"),
    ).where(F.col("age_years").between(spec.min_age, spec.max_age))
    sourced = pivot.where(F.col("max_bmi_pct").isNotNull() | F.col("max_hba1c").isNotNull())
    return people.join(sourced, "person_id", "inner")


def study_cohort(person: DataFrame, pivot: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Persons aged ``min_age``..``max_age`` in the reference year with a label-source reading."""
    return _cohort_frame(person, pivot, spec).select(
        "person_id", "gender", "age_years", "max_bmi_pct", "max_hba1c", "n_measurements"
    )


def study_features(person: DataFrame, pivot: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """One modelling row per cohort member: predictors, means and three labels.

    The cohort and its feature columns come from one join of person and pivot,
    so the pivot is read once rather than joined a second time.
    """
    return _cohort_frame(person, pivot, spec).select(
        "person_id",
        F.when(F.col("gender") == "male", 1).otherwise(0).cast("long").alias("gender_male"),
        "age_years",
        *spec.feature_columns,
        "n_measurements",
        *derive_labels(spec),
    )


def combined_state(features: DataFrame) -> DataFrame:
    """Obesity and diabetes labels as one of four states: '0', '1', '2' or '3'."""
    return features.select("person_id", state_column().alias("state"))


def state_column() -> Column:
    return (F.col("label_obese") + F.lit(2) * F.col("label_diabetes")).cast("string")


def flatten_loinc_observations(observation: DataFrame) -> DataFrame:
    """Observations whose first coding is LOINC as (person_id, loinc, val); non-numeric vals are NULL."""
    first = first_coding("code")
    return observation.where(first.getField("system") == LOINC_SYSTEM).select(
        F.col("subject.patientId").alias("person_id"),
        first.getField("code").alias("loinc"),
        finite_or_null(F.col("value.quantity.value")).alias("val"),
    )


def direct_features(patient: DataFrame, observation: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Features straight from Bronze patients and LOINC observations (no OMOP, no age filter)."""
    flat = flatten_loinc_observations(observation).where(F.col("person_id").isNotNull())
    agg = flat.groupBy("person_id").agg(
        *_pivot_aggregates(F.col("loinc"), F.col("val"), spec, extra_weight=True),
        F.count(F.lit(1)).alias("n_obs"),
    ).where(F.col("max_bmi_pct").isNotNull() | F.col("max_hba1c").isNotNull())
    pats = patient.select(F.col("id").alias("person_id"), "gender", "birthDate")
    return agg.join(pats, "person_id", "inner").select(
        "person_id",
        F.when(F.col("gender") == "male", 1).otherwise(0).cast("long").alias("gender_male"),
        (F.lit(spec.reference_year).cast("long") - leading_int("birthDate", 1, 4)).alias("age_years"),
        *spec.feature_columns,
        "n_obs",
        *derive_labels(spec),
    )


def as_model_features(direct: DataFrame) -> DataFrame:
    """Direct features in the shape the models read: ``n_obs`` becomes ``n_measurements``."""
    return direct.withColumnRenamed("n_obs", "n_measurements")


def cohort_attrition(person: DataFrame, pivot: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct persons left after each selection step, in one pass over person joined to pivot."""
    age = F.lit(spec.reference_year).cast("long") - F.col("year_of_birth")
    joined = person.select("person_id", "year_of_birth").where(F.col("person_id").isNotNull()).join(
        pivot.select(
            "person_id",
            F.lit(True).alias("has_m"),
            (F.col("max_bmi_pct").isNotNull() | F.col("max_hba1c").isNotNull()).alias("has_src"),
        ),
        "person_id",
        "left",
    )
    in_m = F.col("has_m").isNotNull()
    in_age = in_m & age.between(spec.min_age, spec.max_age)
    in_src = in_age & F.col("has_src")
    # One row per distinct person (the join output is already partitioned by
    # person_id, so this adds no shuffle), then plain sums instead of four
    # distinct counts that would each replicate the rows.
    flags = joined.groupBy("person_id").agg(
        F.max(in_m.cast("int")).alias("m"),
        F.max(F.coalesce(in_age, F.lit(False)).cast("int")).alias("a"),
        F.max(F.coalesce(in_src, F.lit(False)).cast("int")).alias("s"),
    )
    counts = flags.agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum("m"), F.lit(0)).alias("with_measurements"),
        F.coalesce(F.sum("a"), F.lit(0)).alias("age_8_to_18"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("with_label_source"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("step"), F.col(s).cast("long").alias("persons"))
                    for s in ("patients", "with_measurements", "age_8_to_18", "with_label_source")
                ]
            )
        ).alias("r")
    ).select("r.*")


COMPARED_COLUMNS = (
    "gender_male", "age_years", "weight_kg", "height_cm", "bmi_ratio", "bp_diastolic",
    "bp_systolic", "fasting_glucose", "n_measurements", "label_obese", "label_diabetes",
    "label_prediabetes",
)
_DOUBLE_COLUMNS = {"weight_kg", "height_cm", "bmi_ratio", "bp_diastolic", "bp_systolic", "fasting_glucose"}


def differs(a: Column, b: Column, is_double: bool) -> Column:
    """Whether two values differ: NULL equals NULL, and so do doubles that only rounding tells apart."""
    if not is_double:
        return ~a.eqNullSafe(b)
    both = a.isNotNull() & b.isNotNull()
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both, ~close).otherwise(a.isNull() != b.isNull())


def feature_path_differences(omop_features: DataFrame, direct: DataFrame) -> DataFrame:
    """Persons present in only one feature table, or in both with differing columns."""
    a = omop_features.select(
        "person_id", *[F.col(c).alias("a_" + c) for c in COMPARED_COLUMNS], F.lit(True).alias("in_a")
    )
    b = as_model_features(direct).select(
        "person_id", *[F.col(c).alias("b_" + c) for c in COMPARED_COLUMNS], F.lit(True).alias("in_b")
    )
    j = a.join(b, "person_id", "full_outer")
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    names = sorted(COMPARED_COLUMNS)
    diffs = F.filter(
        F.array(
            *[
                F.when(differs(F.col("a_" + c), F.col("b_" + c), c in _DOUBLE_COLUMNS), F.lit(c))
                for c in names
            ]
        ),
        lambda x: x.isNotNull(),
    )
    differing = F.when(in_a & in_b, diffs).otherwise(F.array().cast("array<string>"))
    return (
        j.select("person_id", in_a.alias("in_omop_path"), in_b.alias("in_direct_path"),
                 differing.alias("differing_columns"))
        .where(~(F.col("in_omop_path") & F.col("in_direct_path")) | (F.size("differing_columns") > 0))
    )


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Persons who entered or left a feature table or whose row changed, with both sides' counts and labels."""
    shown = ("n_measurements", "label_obese", "label_diabetes")
    a = before.select("person_id", *[F.col(c).alias("a_" + c) for c in COMPARED_COLUMNS], F.lit(True).alias("in_a"))
    b = after.select("person_id", *[F.col(c).alias("b_" + c) for c in COMPARED_COLUMNS], F.lit(True).alias("in_b"))
    changed = reduce(Column.__or__, [differs(F.col("a_" + c), F.col("b_" + c), c in _DOUBLE_COLUMNS) for c in COMPARED_COLUMNS])
    change = F.when(F.col("in_a").isNull(), "entered").when(F.col("in_b").isNull(), "left").when(changed, "changed")
    sides = [F.col(f"{side}_{c}").alias(f"{c}_{name}") for c in shown for side, name in (("a", "before"), ("b", "after"))]
    return a.join(b, "person_id", "full_outer").select("person_id", change.alias("change"), *sides).where(F.col("change").isNotNull())
