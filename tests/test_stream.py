from pyspark.sql import functions as F

from cohortlake.plans import jobs
from cohortlake.sources.tables import Lakehouse
from cohortlake.streaming.ingest import run_stream_ingest


def test_stream_restarts_and_equals_batch(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/odd/fhir_ndjson.parquet")
    # Deliver the lines in four arrival files, newest-first in part, over two runs.
    parts = lines.withColumn("__part", F.pmod(F.xxhash64("source_file", "line_number"), F.lit(4)))
    src = f"{scratch}/arriving"
    for i in (3, 1):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{src}/part{i}")
    lake = Lakehouse(f"{scratch}/stream")
    ckpt = f"{scratch}/ckpt"
    first = run_stream_ingest(spark, f"{src}/*", lake, checkpoint_dir=ckpt, max_files_per_trigger=1).collect()
    assert first
    for i in (0, 2):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{src}/part{i}")
    final = run_stream_ingest(spark, f"{src}/*", lake, checkpoint_dir=ckpt, max_files_per_trigger=1,
                              publish_every=3).collect()
    batch = jobs.ingest_lines(spark, lines, Lakehouse(f"{scratch}/batch")).collect()
    assert sorted(map(tuple, final), key=str) == sorted(map(tuple, batch), key=str)
    # Rerunning with nothing new changes nothing.
    again = run_stream_ingest(spark, f"{src}/*", lake, checkpoint_dir=ckpt).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, batch), key=str)
    stream_obs = jobs.merged_tables(lake, lake.raw_tables()).observation(spark)
    batch_obs = spark.read.parquet(f"{scratch}/batch/raw/fhir_observation")
    assert stream_obs.exceptAll(batch_obs).count() == 0 and batch_obs.exceptAll(stream_obs).count() == 0


def test_tables_are_current_while_the_stream_runs(spark, data_root, scratch):
    from cohortlake.streaming.ingest import start_stream_ingest

    lines = spark.read.parquet(f"{data_root}/sf0.001/fhir_ndjson.parquet")
    src = f"{scratch}/arriving"
    lines.coalesce(1).write.parquet(f"{src}/part0")
    lake = Lakehouse(f"{scratch}/live")
    query = start_stream_ingest(spark, f"{src}/*", lake, f"{scratch}/ckpt", available_now=False)
    try:
        query.processAllAvailable()
        assert not query.lastProgress["stateOperators"]
        view = jobs.merged_tables(lake, lake.raw_tables()).patient(spark)
        batch = jobs.ingest_lines(spark, lines, Lakehouse(f"{scratch}/batch")).collect()
        patients = next(r.resources for r in batch if r.resource_type == "Patient")
        assert view.count() == patients
    finally:
        query.stop()


def test_stream_query_reads_a_folder_of_part_files(spark, data_root, scratch):
    from cohortlake import queries as Q

    data_dir = f"{scratch}/data"
    spark.read.parquet(f"{data_root}/sf0.001/fhir_ndjson.parquet").repartition(3).write.parquet(
        f"{data_dir}/fhir_ndjson.parquet")
    got = sorted(map(tuple, Q.ingest_fhir_stream(spark, data_dir).collect()), key=str)
    want = sorted(map(tuple, Q.ingest_fhir_files(spark, f"{data_root}/sf0.001").collect()), key=str)
    assert got == want


def test_replaced_lines_give_the_batch_result(spark, data_root, scratch):
    from cohortlake import queries as Q

    data_dir = f"{scratch}/data"
    lines = spark.read.parquet(f"{data_root}/sf0.001/fhir_ndjson.parquet")
    for part in (lines.where("line_number <= 5"), lines):
        part.coalesce(1).write.mode("overwrite").parquet(f"{data_dir}/fhir_ndjson.parquet")
        got = sorted(map(tuple, Q.ingest_fhir_stream(spark, data_dir).collect()), key=str)
        want = sorted(map(tuple, Q.ingest_fhir_files(spark, data_dir).collect()), key=str)
        assert got == want
