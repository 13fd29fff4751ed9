"""Alerts and the stream of NDJSON resource files. Resources are those of the test tables."""

from pyspark.sql import functions as F

from cohortlake import queries as Q
from cohortlake.operators import omop, readings
from cohortlake.plans import jobs
from cohortlake.sources.tables import BronzeTables, Lakehouse
from cohortlake.streaming.alerts import watch


def test_alerts_from_arriving_files_equal_those_of_one_merge(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    bronze = BronzeTables(data_dir)
    lake = Lakehouse(f"{scratch}/merged")
    sources = jobs.upsert_batch(spark, bronze, bronze.ndjson_lines(spark), lake, types=("Observation",)).where("source = 'batch'")
    new = jobs.merged_tables(lake, bronze).observation(spark).join(sources.select("id"), "id", "left_semi")
    expected = sorted(map(str, readings.new_cases(omop.measurement_rows(bronze.observation(spark)), omop.measurement_rows(new)).collect()))
    assert expected
    assert sorted(map(str, Q.alert_new_cases(spark, data_dir).collect())) == expected

    # The same lines as resource files that arrive over two runs.
    lines = bronze.ndjson_lines(spark).withColumn("part", F.pmod(F.xxhash64("line"), F.lit(2)))
    for part in (1, 0):
        lines.where(F.col("part") == part).select("line").coalesce(1).write.mode("append").option("lineSep", "\n").text(f"{scratch}/arriving")
        found = watch(spark, f"{scratch}/arriving", bronze, Lakehouse(f"{scratch}/watch"), resource_files=True, file_glob="*.txt")
    assert sorted(map(str, found.collect())) == expected
    rejected = Lakehouse(f"{scratch}/watch").read(spark, "raw", "quarantine")
    assert rejected.count() == Q.rejected_lines(spark, data_dir).count() and rejected.where("line_number < 1").count() == 0
