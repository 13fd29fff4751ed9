"""Several studies on one set of OMOP tables, and what each predictor adds to a model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import cohort
from cohortlake.plans import models as M
from cohortlake.plans.jobs import build_omop_tables
from cohortlake.sources.tables import BronzeTables, Lakehouse
from cohortlake.spec import DEFAULT_SPEC, StudySpec


@dataclass(frozen=True)
class Study:
    """Who reaches ``threshold`` with measurement ``code``, among persons of some ages who have such a reading."""

    name: str
    code: str
    threshold: float
    min_age: int = 8
    max_age: int = 18


STUDIES = (Study("diabetes", "4548-4", 6.5), Study("blood_pressure", "8480-6", 130), Study("cholesterol", "2093-3", 200))


def check_outcome(study: Study, spec: StudySpec = DEFAULT_SPEC) -> None:
    """Refuse a study whose outcome is also among what its model predicts from."""
    feeding = {code: name for name, codes in spec.mean_features if name in spec.predictors for code in codes}
    if study.code in feeding:
        raise ValueError(f"study {study.name}: its outcome code {study.code} feeds the predictor {feeding[study.code]}")


def run_studies(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse, studies: tuple[Study, ...] = STUDIES,
                spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Build the OMOP tables once, then each study's features, model and metrics; every member's label and risk.

    A study whose training rows hold one class only has NULL risks, and the
    others still run. The readings are aggregated once for all studies.
    """
    for study in studies:
        check_outcome(study, spec)
    build_omop_tables(spark, bronze, lake)
    measurement = lake.read(spark, lake.omop, "measurement")
    code = F.col("measurement_source_value")
    highest = measurement.where(code.isin(*[s.code for s in studies])).groupBy(F.col("person_id").alias("__person")).agg(
        *[F.max(F.when(code == s.code, F.col("value_as_number"))).alias(f"highest_{s.name}") for s in studies])
    pivot = cohort.measurement_pivot(measurement, spec).join(highest, F.col("person_id") == F.col("__person")).drop("__person")
    people = lake.read(spark, lake.omop, "person").select(
        "person_id", F.when(F.col("gender_source_value") == "male", 1).otherwise(0).cast("long").alias("gender_male"),
        (F.lit(spec.reference_year).cast("long") - F.col("year_of_birth")).alias("age_years"))
    lake.write(people.join(pivot, "person_id"), lake.curated, "study_readings")
    readings = lake.read(spark, lake.curated, "study_readings")
    parts = []
    for study in studies:
        value = F.col(f"highest_{study.name}")
        members = readings.where(value.isNotNull() & F.col("age_years").between(study.min_age, study.max_age))
        lake.write(members.select("person_id", *spec.predictors, (value >= study.threshold).cast("long").alias("label"),
                                  M.holdout_flag(F.col("person_id"), spec).alias("held_out")), lake.curated, f"features_{study.name}")
        frame = lake.read(spark, lake.curated, f"features_{study.name}")
        model = M.ModelDef(f"study_{study.name}", "label", False)
        try:
            fitted = M.fit_model(frame, model, spec)
        except M.SingleClassError:
            scored = frame.withColumn("risk", F.lit(None).cast("double"))
        else:
            M.save_model(spark, fitted, lake.path(lake.models, model.saved_name))
            lake.write(M.evaluate(spark, fitted, frame).coalesce(1), lake.models, f"metrics_{study.name}")
            scored = M.score(fitted, frame).withColumn("risk", M.class_probability(F.col("predicted_label_probs"), 1))
        parts.append(scored.select(F.lit(study.name).alias("study"), "person_id", "held_out", "label", "risk"))
    return reduce(DataFrame.unionByName, parts)


def predictor_sets(spec: StudySpec = DEFAULT_SPEC) -> dict[str, tuple[str, ...]]:
    """The shared predictors, the same without each one, and with further ones."""
    shared = tuple(spec.predictors)
    return {"shared": shared, **{f"without {p}": tuple(q for q in shared if q != p) for p in shared},
            "with bmi_ratio": (*shared, "bmi_ratio"), "with blood pressure": (*shared, "bp_diastolic", "bp_systolic")}


def compare_predictor_sets(spark: SparkSession, lake: Lakehouse, features: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Held-out ROC AUC and log loss of the binary models refitted with each of the :func:`predictor_sets`."""
    sets = predictor_sets(spec)
    used = sorted({p for predictors in sets.values() for p in predictors})
    lake.write(M.training_frame(features, spec, used).withColumn("held_out", M.holdout_flag(F.col("person_id"), spec)), lake.curated, "wide_frame")
    frame = lake.read(spark, lake.curated, "wide_frame")
    rows = []
    for m in (M.OBESITY, M.DIABETES):
        shared = None
        for variant, predictors in sets.items():
            try:
                own = replace(spec, predictors=predictors)
                found = M.evaluate(spark, M.fit_model(frame, m, own), frame).first()
                area, loss = found["roc_auc"], found["log_loss"]
            except M.SingleClassError:
                area = loss = None
            shared = area if variant == "shared" else shared
            change = None if area is None or shared is None else area - shared
            rows.append((m.name, variant, len(predictors), area, loss, change))
    return spark.createDataFrame(rows, "outcome string, variant string, predictors long, roc_auc double, log_loss double, auc_change double")
