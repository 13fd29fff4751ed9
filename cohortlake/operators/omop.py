"""FHIR Bronze to OMOP Silver.

Six study-agnostic tables: person, visit_occurrence, observation_period,
condition_occurrence, measurement and drug_exposure. Clinical rows keep only
resources whose subject resolves to a patient id; whether that patient exists
is not checked here (see ``orphan_clinical_rows``). Concept ids stay 0 until a
vocabulary fills them (see :mod:`cohortlake.operators.concepts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import fhir_date, finite_or_null, first_coding, leading_int
from cohortlake.operators.ids import with_row_ids, with_surrogate_id

# OMOP concept ids written by the Silver build.
MALE_CONCEPT = 8507
FEMALE_CONCEPT = 8532
OUTPATIENT_VISIT_CONCEPT = 9202
PERIOD_TYPE_CONCEPT = 44814724

OMOP_TABLES = (
    "person",
    "visit_occurrence",
    "observation_period",
    "condition_occurrence",
    "measurement",
    "drug_exposure",
)


def _long(v) -> F.Column:
    return F.lit(v).cast("long")


def omop_person(patient: DataFrame) -> DataFrame:
    """Every Bronze patient as a person: birth year and month from the date text, gender concept."""
    g = F.col("gender")
    return patient.select(
        F.col("id").alias("person_id"),
        leading_int("birthDate", 1, 4).alias("year_of_birth"),
        leading_int("birthDate", 6, 2).alias("month_of_birth"),
        F.col("birthDate").alias("birth_datetime"),
        F.when(g == "male", _long(MALE_CONCEPT))
        .when(g == "female", _long(FEMALE_CONCEPT))
        .otherwise(_long(0))
        .alias("gender_concept_id"),
        g.alias("gender_source_value"),
        _long(0).alias("race_concept_id"),
        _long(0).alias("ethnicity_concept_id"),
    )


def visit_rows(encounter: DataFrame) -> DataFrame:
    """Visits of encounters with a patient subject, keyed by encounter ``id`` (no surrogate id yet)."""
    return encounter.where(F.col("subject.patientId").isNotNull()).select(
        "id",
        F.col("subject.patientId").alias("person_id"),
        fhir_date(F.col("period.start")).alias("visit_start_date"),
        fhir_date(F.col("period.end")).alias("visit_end_date"),
        _long(OUTPATIENT_VISIT_CONCEPT).alias("visit_concept_id"),
        F.col("class.code").alias("visit_source_value"),
    )


def omop_visit_occurrence(encounter: DataFrame) -> DataFrame:
    """One visit per encounter with a patient subject; dates are UTC dates of the period."""
    return with_row_ids(visit_rows(encounter), "visit_occurrence_id").drop("id")


def period_rows(visits: DataFrame) -> DataFrame:
    """One span per person from the first visit start to the last visit end (or start), without an id."""
    return visits.groupBy("person_id").agg(
        F.min("visit_start_date").alias("observation_period_start_date"),
        F.max(F.coalesce("visit_end_date", "visit_start_date")).alias("observation_period_end_date"),
    ).withColumn("period_type_concept_id", _long(PERIOD_TYPE_CONCEPT))


def omop_observation_period(visits: DataFrame) -> DataFrame:
    """One observation period per person, with dense ids."""
    return with_surrogate_id(period_rows(visits), "person_id", "observation_period_id")


def condition_rows(condition: DataFrame, *also: Column) -> DataFrame:
    """Conditions with a patient subject: onset date and first coding, keyed by ``id``; ``also`` adds columns."""
    first = first_coding("code")
    return condition.where(F.col("subject.patientId").isNotNull()).select(
        "id",
        F.col("subject.patientId").alias("person_id"),
        fhir_date(F.col("onset.dateTime")).alias("condition_start_date"),
        _long(0).alias("condition_concept_id"),
        first.getField("code").alias("condition_source_value"),
        first.getField("display").alias("condition_source_name"),
        *also,
    )


def omop_condition_occurrence(condition: DataFrame) -> DataFrame:
    """One occurrence per condition with a patient subject: onset date and first coding."""
    return with_row_ids(condition_rows(condition), "condition_occurrence_id").drop("id")


def measurement_rows(observation: DataFrame, *also: Column) -> DataFrame:
    """Observations with a patient and a finite top-level quantity, keyed by ``id``.

    Status, code system and unit are not checked; components are ignored.
    ``also`` adds columns of the observation to the rows.
    """
    first = first_coding("code")
    value = finite_or_null(F.col("value.quantity.value"))
    return observation.where(F.col("subject.patientId").isNotNull() & value.isNotNull()).select(
        "id",
        F.col("subject.patientId").alias("person_id"),
        fhir_date(F.col("effective.dateTime")).alias("measurement_date"),
        _long(0).alias("measurement_concept_id"),
        first.getField("code").alias("measurement_source_value"),
        first.getField("display").alias("measurement_source_name"),
        value.alias("value_as_number"),
        F.col("value.quantity.unit").alias("unit_source_value"),
        *also,
    )


def omop_measurement(observation: DataFrame) -> DataFrame:
    """One measurement row per kept observation, with dense ids."""
    return with_row_ids(measurement_rows(observation), "measurement_id").drop("id")


def drug_rows(medication_request: DataFrame, *also: Column) -> DataFrame:
    """Medication requests with a patient subject, keyed by ``id``; the name is the prescriber's text.

    ``also`` adds columns of the request to the rows.
    """
    concept = F.col("medication.codeableConcept")
    return medication_request.where(F.col("subject.patientId").isNotNull()).select(
        "id",
        F.col("subject.patientId").alias("person_id"),
        fhir_date(F.col("authoredOn")).alias("drug_exposure_start_date"),
        _long(0).alias("drug_concept_id"),
        first_coding(concept).getField("code").alias("drug_source_value"),
        concept.getField("text").alias("drug_source_name"),
        *also,
    )


def omop_drug_exposure(medication_request: DataFrame) -> DataFrame:
    """One drug exposure per medication request with a patient subject, with dense ids."""
    return with_row_ids(drug_rows(medication_request), "drug_exposure_id").drop("id")
