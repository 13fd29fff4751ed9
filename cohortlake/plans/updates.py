"""Study tables that follow each batch of resources, recomputing only what the batch touches.

The Silver tables are bucketed like the Bronze tables that they come from: a
resource gives at most one row, so a changed Bronze bucket gives the Silver
bucket of the same number. The tables with one row for each person are bucketed
by person, and only the rows of persons whose resources changed are computed
again. Everything, the merged resources included, becomes visible in one step.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import cohort, omop
from cohortlake.operators.ids import with_bucket_ids
from cohortlake.plans.jobs import stage_batch
from cohortlake.schemas import BRONZE_TABLES
from cohortlake.sources.buckets import BUCKET, Change, bucket_of
from cohortlake.sources.tables import BronzeTables, Lakehouse, MergedTables
from cohortlake.spec import DEFAULT_SPEC, MODELLED_TYPES, StudySpec

LAYER = "study"

#: Silver table of each resource type: its name, and its rows with the resource's id.
SILVER: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "Patient": ("person", lambda rows: omop.omop_person(rows).withColumn("id", F.col("person_id"))),
    "Encounter": ("visit_occurrence", omop.visit_rows),
    "Condition": ("condition_occurrence", omop.condition_rows),
    "Observation": ("measurement", omop.measurement_rows),
    "MedicationRequest": ("drug_exposure", omop.drug_rows),
}
PERIODS = f"{LAYER}/observation_period"


def study_table(spark: SparkSession, lake: Lakehouse, name: str) -> DataFrame:
    """A Silver or Gold table as the last update left it."""
    return lake.store.change(spark).read(f"{LAYER}/{name}")


def _silver_rows(change: Change, lake: Lakehouse, resource_type: str, buckets: list[int] | None = None) -> DataFrame:
    """Silver rows of some Bronze buckets, with ids where the table has any; column ``id`` still tells the bucket."""
    source = lake.merged_name(BRONZE_TABLES[resource_type])
    table, project = SILVER[resource_type]
    rows, count = project(change.read(source, buckets)), change.buckets(source)
    return rows if table == "person" else with_bucket_ids(rows, "id", f"{table}_id", bucket_of(["id"], count), count, BUCKET)


def _gold_rows(change: Change, spec: StudySpec, persons: DataFrame | None = None) -> dict[str, DataFrame]:
    """The rows of the pivot, cohort and feature tables, of all persons or of some."""

    def read(table: str) -> DataFrame:
        rows = change.read(f"{LAYER}/{table}")
        return rows if persons is None else rows.join(persons, "person_id", "left_semi")

    person, pivot = read("person"), cohort.measurement_pivot(read("measurement"), spec)
    return {"measurement_pivot": pivot, "cohort": cohort.study_cohort(person, pivot, spec),
            "features": cohort.study_features(person, pivot, spec)}


def _numbered_periods(periods: DataFrame, buckets: int) -> DataFrame:
    return with_bucket_ids(periods, "person_id", "observation_period_id", bucket_of(["person_id"], buckets), buckets, BUCKET)


def build_study_tables(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Build the Silver and Gold tables that :func:`update_study` keeps up to date, and return the features.

    With :func:`~cohortlake.plans.jobs.merged_tables` of the same lakehouse as
    ``bronze``, the tables include all batches merged so far.
    """
    change = lake.store.change(spark)
    for resource_type, (table, _) in SILVER.items():
        source, base = lake.merged_name(BRONZE_TABLES[resource_type]), bronze.path(BRONZE_TABLES[resource_type])
        if not (isinstance(bronze, MergedTables) and change.current(source, base)):
            change.start(source, base, bronze.resource(spark, resource_type).schema, ["id"])
        change.create(f"{LAYER}/{table}", _silver_rows(change, lake, resource_type), ["id"], change.buckets(source), hidden=("id",))
    count = change.buckets(f"{LAYER}/person")
    periods = omop.period_rows(change.read(f"{LAYER}/visit_occurrence"))
    change.create(PERIODS, _numbered_periods(periods, count), ["person_id"], count)
    for table, rows in _gold_rows(change, spec).items():
        change.create(f"{LAYER}/{table}", rows, ["person_id"], count)
    change.commit()
    return study_table(spark, lake, "features")


def _person_of(rows: DataFrame, resource_type: str) -> DataFrame:
    return rows.select(F.col("id" if resource_type == "Patient" else "subject.patientId").alias("person_id")).where("person_id IS NOT NULL")


def update_study(spark: SparkSession, bronze: BronzeTables, lines: DataFrame, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Merge a batch into the stored resources, let the study tables follow, and report whose features changed.

    Needs :func:`build_study_tables` on the same ``bronze`` first. A person
    whose resource changed, or moved to another person, is computed again from
    all their stored rows; everybody else's rows stay in their files unless they
    share a bucket with such a person. Returns the rows of
    :func:`~cohortlake.operators.cohort.feature_changes`. A batch merged twice
    changes nothing the second time.
    """
    change = lake.store.change(spark)
    if f"{LAYER}/features" not in change:
        raise FileNotFoundError(f"no study tables in {lake.root}: build them first")
    before = change.read(f"{LAYER}/features")
    held = {rt: change.read(lake.merged_name(BRONZE_TABLES[rt])) for rt in MODELLED_TYPES}
    winners = stage_batch(spark, change, MergedTables(bronze.location, bronze.suffix, lake), lines, lake)
    affected = []
    for resource_type, rows in winners.items():
        source = lake.merged_name(BRONZE_TABLES[resource_type])
        buckets = change.touched(source, rows)
        change.replace(f"{LAYER}/{SILVER[resource_type][0]}", _silver_rows(change, lake, resource_type, buckets), buckets, hidden=("id",))
        replaced = held[resource_type].join(rows.select("id"), "id", "left_semi")
        affected += [_person_of(rows, resource_type), _person_of(replaced, resource_type)]
    lake.write(reduce(DataFrame.unionByName, affected).distinct(), lake.raw, "batch_persons")
    persons = lake.read(spark, lake.raw, "batch_persons")
    for table, rows in _gold_rows(change, spec, persons).items():
        change.merge(f"{LAYER}/{table}", rows, persons)
    buckets = change.touched(PERIODS, persons)
    kept = change.read(PERIODS, buckets).drop("observation_period_id").join(persons, "person_id", "left_anti")
    visits = change.read(f"{LAYER}/visit_occurrence").join(persons, "person_id", "left_semi")
    change.replace(PERIODS, _numbered_periods(kept.unionByName(omop.period_rows(visits)), change.buckets(PERIODS)), buckets)
    change.commit()
    sides = [features.join(persons, "person_id", "left_semi") for features in (before, change.read(f"{LAYER}/features"))]
    return cohort.feature_changes(*sides)
