"""Alerts about patients who newly reach a threshold, kept current while resource files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators import omop, readings
from cohortlake.plans.jobs import merge_winners
from cohortlake.sources.tables import BronzeTables, Lakehouse
from cohortlake.spec import DEFAULT_SPEC, StudySpec
from cohortlake.streaming.ingest import current_versions, start_stream_ingest


def write_alerts(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC) -> None:
    """Replace the alerts with those of all resources that have arrived so far.

    A reading counts if it is new or newer than the stored one. It stops
    counting when a later version takes it back, so alerts are always those of
    the latest versions, however the lines arrived.
    """
    stored = bronze.observation(spark)
    newer = merge_winners(stored, current_versions(spark, lake), "Observation")
    lake.write(readings.new_cases(omop.measurement_rows(stored), omop.measurement_rows(newer), spec), lake.curated, "alerts")


def watch(spark: SparkSession, lines_dir: str, bronze: BronzeTables, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC, **options) -> DataFrame:
    """Ingest what has arrived since the last call, and return the alerts; ``options`` go to the ingest stream."""
    query = start_stream_ingest(spark, lines_dir, lake, lake.path(lake.raw, "_stream_checkpoint"),
                                on_publish=lambda: write_alerts(spark, bronze, lake, spec), **options)
    query.awaitTermination()
    if not lake.exists(spark, lake.curated, "alerts"):
        write_alerts(spark, bronze, lake, spec)
    return lake.read(spark, lake.curated, "alerts")
