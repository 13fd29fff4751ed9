"""Named study queries, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the Bronze resource tables
(``fhir_patient.parquet`` and so on) and the raw import lines
(``fhir_ndjson.parquet``). Queries that replace tables write them under the
session's shared root (see :func:`cohortlake.sources.tables.lakehouse_for`),
in a folder of their own so concurrent queries never overwrite each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import cohort, omop, outcomes, quality, readings, reports
from cohortlake.plans import calibration, imputation, intervals, jobs, matching, studies, updates
from cohortlake.plans import models as M
from cohortlake.sources import ndjson
from cohortlake.sources.files import content_tag
from cohortlake.sources.tables import BronzeTables, Lakehouse, lakehouse_for
from cohortlake.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def _bronze(data_dir: str) -> BronzeTables:
    return BronzeTables(data_dir)


def _lake(spark: SparkSession, data_dir: str, job: str) -> Lakehouse:
    base = lakehouse_for(spark, data_dir)
    return Lakehouse(f"{base.root}/{job}")


def _person(spark, data_dir) -> DataFrame:
    return omop.omop_person(_bronze(data_dir).patient(spark))


def _measurements(spark, data_dir) -> DataFrame:
    return omop.measurement_rows(_bronze(data_dir).observation(spark))


def _pivot(spark, data_dir) -> DataFrame:
    return cohort.measurement_pivot(_measurements(spark, data_dir), SPEC)


def _features(spark, data_dir) -> DataFrame:
    return cohort.study_features(_person(spark, data_dir), _pivot(spark, data_dir), SPEC)


def _direct(spark, data_dir) -> DataFrame:
    b = _bronze(data_dir)
    return cohort.direct_features(b.patient(spark), b.observation(spark), SPEC)


def _envelope(spark, data_dir) -> DataFrame:
    return ndjson.envelope(_bronze(data_dir).ndjson_lines(spark))


# ------------------------------------------------------------- NDJSON ingest


def parse_resource_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of every import line: type, id, stripped raw text and validity."""
    return ndjson.parse_resource_lines(_bronze(data_dir).ndjson_lines(spark))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be imported, with the reason; written beside Bronze."""
    lake = _lake(spark, data_dir, "rejected_lines")
    lake.write(ndjson.rejected_lines(_bronze(data_dir).ndjson_lines(spark)), lake.raw, "quarantine")
    return lake.read(spark, lake.raw, "quarantine")


def import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, distinct and repeated lines per type, plus rejected lines."""
    return ndjson.import_counts(_envelope(spark, data_dir))


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid and rejected lines and resource types per imported file."""
    return ndjson.ingest_file_summary(_envelope(spark, data_dir))


def latest_resource_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per resource type and id."""
    return ndjson.latest_resource_versions(_envelope(spark, data_dir))


def resource_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several versions, stale resends and exact repeats per type."""
    return ndjson.resource_version_report(_envelope(spark, data_dir))


def other_type_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmodelled resource types as raw JSON, written as one table per type."""
    lake = _lake(spark, data_dir, "other_type_resources")
    latest = ndjson.latest_resource_versions(_envelope(spark, data_dir))
    lake.write(ndjson.other_type_resources(latest), lake.raw, "other_resources", partition_by=["resource_type"])
    return lake.read(spark, lake.raw, "other_resources", ndjson.OTHER_SCHEMA).select("resource_type", "id", "last_updated", "raw")


def _bronze_from_lines(spark, data_dir, resource_type) -> DataFrame:
    return ndjson.to_bronze(ndjson.latest_resource_versions(_envelope(spark, data_dir)), resource_type)


def bronze_patient_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Patient lines in the Bronze Patient shape."""
    return _bronze_from_lines(spark, data_dir, "Patient")


def bronze_observation_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Observation lines in the Bronze Observation shape."""
    return _bronze_from_lines(spark, data_dir, "Observation")


def bronze_encounter_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Encounter lines in the Bronze Encounter shape."""
    return _bronze_from_lines(spark, data_dir, "Encounter")


def bronze_condition_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current Condition lines in the Bronze Condition shape."""
    return _bronze_from_lines(spark, data_dir, "Condition")


def bronze_medication_request_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current MedicationRequest lines in the Bronze MedicationRequest shape."""
    return _bronze_from_lines(spark, data_dir, "MedicationRequest")


def ingest_fhir_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest of the import lines into typed Bronze tables; resources kept and rejected per type."""
    lake = _lake(spark, data_dir, "ingest_fhir_files")
    return jobs.ingest_lines(spark, _bronze(data_dir).ndjson_lines(spark), lake)


def ingest_fhir_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ingest as a restartable Structured Streaming job over the import lines."""
    from cohortlake.streaming.ingest import run_stream_ingest

    b = _bronze(data_dir)
    # A run resumes its checkpoint while the files stay the same. Replaced files start a new one:
    # the stream would take them for further lines, or not read them at all.
    lake = _lake(spark, data_dir, f"ingest_fhir_stream-{content_tag(spark, b.path('fhir_ndjson'))}")
    if b.is_directory(spark, "fhir_ndjson"):
        return run_stream_ingest(spark, b.path("fhir_ndjson"), lake)
    # A single file beside the other tables: watch the folder for matching files.
    return run_stream_ingest(spark, data_dir, lake, file_glob="fhir_ndjson*.parquet")


def alert_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose readings newly reach a threshold, as the import lines arrive in a stream."""
    from cohortlake.streaming.alerts import watch

    b = _bronze(data_dir)
    lake = _lake(spark, data_dir, f"alert_new_cases-{content_tag(spark, b.path('fhir_ndjson'))}")
    if b.is_directory(spark, "fhir_ndjson"):
        return watch(spark, b.path("fhir_ndjson"), b, lake, SPEC)
    return watch(spark, data_dir, b, lake, SPEC, file_glob="fhir_ndjson*.parquet")


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen largest Bronze tables an ingest of the import lines produces (kept versions per type)."""
    return jobs.table_inventory(ndjson.latest_resource_versions(_envelope(spark, data_dir)))


def upsert_fhir_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the import lines into the five stored Bronze tables; one row per surviving resource."""
    lake = _lake(spark, data_dir, "upsert_fhir_batch")
    b = _bronze(data_dir)
    return jobs.upsert_batch(spark, b, b.ndjson_lines(spark), lake)


def refresh_measurement_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """OMOP measurement rebuilt after merging the import lines into stored observations."""
    lake = _lake(spark, data_dir, "refresh_measurement_with_batch")
    b = _bronze(data_dir)
    return jobs.refresh_measurement(spark, b, b.ndjson_lines(spark), lake)


def refresh_risk_after_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored tables, apply the import lines, rebuild features and rescore with saved models."""
    lake = _lake(spark, data_dir, "refresh_risk_after_batch")
    b = _bronze(data_dir)
    jobs.build_omop_tables(spark, b, lake, tables=("person", "measurement")).collect()
    jobs.build_gold(spark, lake, SPEC).collect()
    # Only the two binary models score risks, so the combined model is not fitted here.
    frame = jobs.write_model_frame(spark, lake, lake.read(spark, lake.curated, "features"), SPEC)
    jobs.train_models(spark, lake, frame, SPEC, which=(M.OBESITY, M.DIABETES))
    return jobs.refresh_risk(spark, b, b.ndjson_lines(spark), lake, SPEC)


# ------------------------------------------------------------------- Silver


def omop_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze patient as an OMOP person."""
    return _person(spark, data_dir)


def omop_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with a patient as OMOP visits with dense ids."""
    return omop.omop_visit_occurrence(_bronze(data_dir).encounter(spark))


def omop_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation period per person spanning their visits."""
    return omop.omop_observation_period(omop.visit_rows(_bronze(data_dir).encounter(spark)))


def omop_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions with a patient as OMOP condition occurrences."""
    return omop.omop_condition_occurrence(_bronze(data_dir).condition(spark))


def omop_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with a patient and a finite quantity as OMOP measurements."""
    return omop.omop_measurement(_bronze(data_dir).observation(spark))


def omop_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication requests with a patient as OMOP drug exposures."""
    return omop.omop_drug_exposure(_bronze(data_dir).medication_request(spark))


def _silver_rows(spark, data_dir) -> dict[str, DataFrame]:
    b = _bronze(data_dir)
    return {
        "person": _person(spark, data_dir),
        "measurement": omop.measurement_rows(b.observation(spark)),
        "condition_occurrence": omop.condition_rows(b.condition(spark)),
        "visit_occurrence": omop.visit_rows(b.encounter(spark)),
        "drug_exposure": omop.drug_rows(b.medication_request(spark)),
    }


def omop_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of five OMOP tables, largest first."""
    return quality.omop_row_counts(_silver_rows(spark, data_dir))


def build_omop_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all six OMOP tables and report their row counts."""
    return jobs.build_omop_tables(spark, _bronze(data_dir), _lake(spark, data_dir, "build_omop_layer"))


def orphan_clinical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical rows and persons whose person_id is not in the person table."""
    rows = _silver_rows(spark, data_dir)
    person = rows.pop("person")
    order = ("visit_occurrence", "condition_occurrence", "measurement", "drug_exposure")
    return quality.orphan_clinical_rows(person, {t: rows[t] for t in order})


def measurement_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each Bronze observation does or does not become a measurement."""
    return quality.measurement_drop_reasons(_bronze(data_dir).observation(spark))


def code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, rows and mean value of the key codes in Bronze observations."""
    return quality.code_profile(_bronze(data_dir).observation(spark), SPEC)


def measurement_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, persons and value range per measurement code and unit."""
    return quality.measurement_unit_profile(_measurements(spark, data_dir))


def lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per study code."""
    return quality.lab_value_quantiles(_measurements(spark, data_dir), SPEC)


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct patients per measurement code."""
    return quality.approx_patients_per_code(_measurements(spark, data_dir))


# --------------------------------------------------------------------- Gold


def measurement_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person: label-source maxima, feature means and the measurement count."""
    return _pivot(spark, data_dir)


def study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons aged 8 to 18 in 2026 with a label-source measurement."""
    return cohort.study_cohort(_person(spark, data_dir), _pivot(spark, data_dir), SPEC)


def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: predictors and three labels per cohort member."""
    return _features(spark, data_dir)


def combined_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort member's combined obesity/diabetes state."""
    return cohort.combined_state(_features(spark, data_dir))


def flatten_loinc_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze observations coded first in LOINC as (person_id, loinc, val)."""
    return cohort.flatten_loinc_observations(_bronze(data_dir).observation(spark))


def direct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and labels straight from Bronze, skipping OMOP."""
    return _direct(spark, data_dir)


def build_direct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write direct features in the models' shape and report the class balance."""
    return jobs.build_direct(spark, _bronze(data_dir), _lake(spark, data_dir, "build_direct_features"), SPEC)


def build_study_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild person and measurement, then the pivot, cohort and features; report the class balance."""
    lake = _lake(spark, data_dir, "build_study_gold")
    jobs.build_omop_tables(spark, _bronze(data_dir), lake, tables=("person", "measurement")).collect()
    return jobs.build_gold(spark, lake, SPEC)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons left after each cohort selection step."""
    return cohort.cohort_attrition(_person(spark, data_dir), _pivot(spark, data_dir), SPEC)


def feature_path_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose OMOP-path and direct-path features differ, with the differing columns."""
    return cohort.feature_path_differences(_features(spark, data_dir), _direct(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and positives per label."""
    return quality.class_balance(_features(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size, mean age and label counts."""
    return quality.cohort_summary(_features(spark, data_dir))


def feature_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rate of each feature column."""
    return quality.feature_null_rates(_features(spark, data_dir))


def study_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's post-build sanity checks as one long (check, item, value) table."""
    b = _bronze(data_dir)
    return quality.sanity_report(
        b.patient(spark), b.encounter(spark), b.condition(spark), b.observation(spark), b.medication_request(spark),
        _features(spark, data_dir), SPEC)


def observation_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than a year between a person's visits."""
    return outcomes.observation_period_gaps(omop.visit_rows(_bronze(data_dir).encounter(spark)))


def measurement_unit_normalised_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement pivot with pound weights in kilograms, beside the mean that ignores units."""
    return cohort.unit_normalised_pivot(_measurements(spark, data_dir), SPEC)


def characterise_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses and drugs compared between members with and without obesity or diabetes."""
    b = _bronze(data_dir)
    return outcomes.characterise_cohort(_features(spark, data_dir), omop.condition_rows(b.condition(spark)),
                                        omop.drug_rows(b.medication_request(spark)))


def onset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors known before 2024, and whether a threshold is first reached afterwards."""
    return outcomes.onset_features(_person(spark, data_dir), _bronze(data_dir).observation(spark), spec=SPEC)


def onset_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort members still below each threshold, by days since their first reading."""
    return outcomes.onset_curve(study_cohort(spark, data_dir), omop.measurement_rows(_bronze(data_dir).observation(spark)), SPEC)


def bmi_from_nearest_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """A BMI for every weight reading, from the height measured nearest in time."""
    return readings.bmi_from_nearest_height(_measurements(spark, data_dir))


def yearly_value_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a value profile per code and year of recording, and total them up year by year."""
    lake = _lake(spark, data_dir, "yearly_value_profiles")
    rows = omop.measurement_rows(_bronze(data_dir).observation(spark), F.year("meta.lastUpdated").cast("long").alias("recorded"))
    lake.write(readings.value_profiles(rows, F.col("recorded")), lake.curated, "value_profiles", partition_by=["period"])
    profiles = lake.read(spark, lake.curated, "value_profiles").withColumn("period", F.col("period").cast("long"))
    return readings.running_profiles(profiles).withColumnsRenamed({"period": "year", "rows_in_period": "rows_in_year"})


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the import lines' readings lie from the stored ones, per code."""
    lake = _lake(spark, data_dir, "batch_value_drift")
    batch = readings.coded_values(bronze_observation_from_lines(spark, data_dir))
    lake.write(readings.dealt_by_value(readings.coded_values(_bronze(data_dir).observation(spark)), batch), lake.curated, "value_counts")
    return readings.value_drift(lake.read(spark, lake.curated, "value_counts"))


def build_omop_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the condition and drug era tables, and return both."""
    lake, b = _lake(spark, data_dir, "build_omop_eras"), _bronze(data_dir)
    return jobs.build_eras(spark, omop.condition_rows(b.condition(spark)), omop.drug_rows(b.medication_request(spark)), lake)


def forecast_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of newly reaching each threshold from 2024 on, from what was known before."""
    return jobs.forecast_onset(spark, _lake(spark, data_dir, "forecast_onset"), onset_features(spark, data_dir), SPEC)


# ------------------------------------------------------------------- Models


def _model_frame(spark, data_dir, job) -> tuple[Lakehouse, DataFrame]:
    lake = _lake(spark, data_dir, job)
    return lake, jobs.write_model_frame(spark, lake, _features(spark, data_dir), SPEC)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six predictors and three targets per cohort member."""
    return M.training_frame(_features(spark, data_dir), SPEC)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable held-out fifth shared by all models."""
    return M.holdout_split(_features(spark, data_dir), SPEC)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class training weights of the three models."""
    return M.class_weights(M.model_frame(_features(spark, data_dir), SPEC))


def imputation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training means that replace NULL predictors."""
    return M.imputation_means(M.model_frame(_features(spark, data_dir), SPEC), SPEC)


def _train(spark, data_dir, m: M.ModelDef) -> DataFrame:
    lake, frame = _model_frame(spark, data_dir, f"train_{m.name}_model")
    fitted = jobs.train_models(spark, lake, frame, SPEC, which=(m,))
    return M.coefficients(spark, fitted[m.name])


def train_obesity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the obesity model; its coefficients."""
    return _train(spark, data_dir, M.OBESITY)


def train_diabetes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the diabetes model; its coefficients."""
    return _train(spark, data_dir, M.DIABETES)


def train_combined_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the four-state model; its centred coefficients per state."""
    return _train(spark, data_dir, M.COMBINED)


def _evaluate(spark, data_dir, m: M.ModelDef) -> DataFrame:
    lake, frame = _model_frame(spark, data_dir, f"evaluate_{m.name}_model")
    fitted = jobs.train_models(spark, lake, frame, SPEC, which=(m,))
    return M.evaluate(spark, fitted[m.name], frame)


def evaluate_obesity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the obesity model."""
    return _evaluate(spark, data_dir, M.OBESITY)


def evaluate_diabetes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the diabetes model."""
    return _evaluate(spark, data_dir, M.DIABETES)


def evaluate_combined_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out macro-averaged metrics of the four-state model."""
    return _evaluate(spark, data_dir, M.COMBINED)


def _explain(spark, data_dir, m: M.ModelDef) -> DataFrame:
    lake, frame = _model_frame(spark, data_dir, f"explain_{m.name}_model")
    fitted = jobs.train_models(spark, lake, frame, SPEC, which=(m,))
    return M.global_explain(fitted[m.name], frame)


def explain_obesity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution of each predictor in the obesity model."""
    return _explain(spark, data_dir, M.OBESITY)


def explain_diabetes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution of each predictor in the diabetes model."""
    return _explain(spark, data_dir, M.DIABETES)


def explain_combined_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution of each predictor for each state of the four-state model."""
    return _explain(spark, data_dir, M.COMBINED)


def _predict(spark, data_dir, m: M.ModelDef) -> DataFrame:
    lake, frame = _model_frame(spark, data_dir, f"predict_{m.name}")
    fitted = jobs.train_models(spark, lake, frame, SPEC, which=(m,))
    scored = M.score(fitted[m.name], frame)
    name = "predicted_state" if m.multiclass else f"predicted_{m.target}"
    return scored.select("person_id", name, f"{name}_probs")


def predict_obesity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obesity label and class probabilities for every cohort member."""
    return _predict(spark, data_dir, M.OBESITY)


def predict_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes label and class probabilities for every cohort member."""
    return _predict(spark, data_dir, M.DIABETES)


def predict_combined_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable combined state and each state's probability for every cohort member."""
    return _predict(spark, data_dir, M.COMBINED)


def risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both binary models, score them in one pass and replace the predictions table."""
    lake, frame = _model_frame(spark, data_dir, "risk_predictions")
    fitted = jobs.train_models(spark, lake, frame, SPEC, which=(M.OBESITY, M.DIABETES))
    return jobs.write_predictions(spark, lake, lake.read(spark, lake.curated, "model_frame"), fitted)


def train_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the three models on one split."""
    lake = _lake(spark, data_dir, "train_risk_models")
    return jobs.train_and_evaluate(spark, lake, _features(spark, data_dir), SPEC)


def compare_model_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two binary models against one four-state model on the same held-out patients."""
    lake, frame = _model_frame(spark, data_dir, "compare_model_structures")
    return M.compare_structures(spark, jobs.train_models(spark, lake, frame, SPEC), frame)


def calibrate_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Obesity and diabetes risks before and after they are made to match how often each occurs."""
    lake, frame = _model_frame(spark, data_dir, "calibrate_risks")
    return calibration.calibrate_risks(spark, lake, frame, SPEC)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC and F1 of the three models with 95% intervals, for everyone and by sex."""
    lake, frame = _model_frame(spark, data_dir, "metric_intervals")
    return intervals.metric_intervals(spark, lake, jobs.train_models(spark, lake, frame, SPEC), frame)


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weights, heights and glucose values filled from each patient's other predictors."""
    lake, frame = _model_frame(spark, data_dir, "impute_by_regression")
    return imputation.impute_by_regression(spark, lake, frame, SPEC)


def compare_matched_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of members given inhaled fluticasone beside those of similar members who were not."""
    lake, frame = _model_frame(spark, data_dir, "compare_matched_patients")
    return matching.compare_matched(spark, lake, frame, omop.drug_rows(_bronze(data_dir).medication_request(spark)), spec=SPEC)


def compare_predictor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each predictor adds to the obesity and diabetes models."""
    return studies.compare_predictor_sets(spark, _lake(spark, data_dir, "compare_predictor_sets"), _features(spark, data_dir), SPEC)


def run_several_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three studies with their own outcomes on one set of OMOP tables."""
    return studies.run_studies(spark, _bronze(data_dir), _lake(spark, data_dir, "run_several_studies"), spec=SPEC)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC and F1 of the three models side by side."""
    return reports.model_scorecard(train_risk_models(spark, data_dir))


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study from Bronze tables to stored risk predictions (OMOP path)."""
    return jobs.run_study(spark, _bronze(data_dir), _lake(spark, data_dir, "run_study"), SPEC, path="omop")


def run_study_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study on the older direct feature path."""
    return jobs.run_study(spark, _bronze(data_dir), _lake(spark, data_dir, "run_study_direct"), SPEC,
                          path="direct")


def top_risk_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-risk patients by the fitted models' mean risk."""
    return reports.top_risk(risk_predictions(spark, data_dir), high=SPEC.high_risk)


def risk_distribution_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and mean model risks per risk group."""
    return reports.risk_distribution(risk_predictions(spark, data_dir), SPEC.high_risk)


def report_saved_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study once, then report it from its saved results alone."""
    lake = _lake(spark, data_dir, "report_saved_study")
    jobs.run_study(spark, _bronze(data_dir), lake, SPEC)
    return jobs.report_study(spark, lake, SPEC)


def update_study_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose study features change when the import lines are merged, from tables that follow the merge."""
    lake = _lake(spark, data_dir, "update_study_with_batch")
    b = _bronze(data_dir)
    updates.build_study_tables(spark, b, lake, SPEC)
    return updates.update_study(spark, b, b.ndjson_lines(spark), lake, SPEC)


def import_and_run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the import lines into the stored tables, then refit and rescore the whole study on them."""
    lake = _lake(spark, data_dir, "import_and_run_study")
    b = _bronze(data_dir)
    jobs.upsert_batch(spark, b, b.ndjson_lines(spark), lake)
    risks = jobs.run_study(spark, jobs.merged_tables(lake, b), lake, SPEC)
    labels = lake.read(spark, lake.curated, "features").select("person_id", "label_obese", "label_diabetes")
    return labels.join(risks, "person_id")
