import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import omop
from cohortlake.plans import jobs
from cohortlake.sources import ndjson
from cohortlake.sources.tables import BronzeTables, Lakehouse
from cohortlake.spec import StudySpec


def test_ingest_accounts_for_every_line(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/odd")
    lines = bronze.ndjson_lines(spark)
    lake = Lakehouse(f"{scratch}/lake")
    out = jobs.ingest_lines(spark, lines, lake).collect()
    env = ndjson.envelope(lines)
    valid = env.where(F.col("is_valid")).count()
    rejected = sum(r.rejected for r in out)
    assert valid + rejected == lines.count()
    kept = {r.resource_type: r.resources for r in out if r.resource_type is not None}
    assert kept["Observation"] == lake.read(spark, lake.raw, "fhir_observation").count()
    assert lake.read(spark, lake.raw, "quarantine").count() == rejected


def test_upsert_laws_and_rerun(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.01")
    lines = bronze.ndjson_lines(spark)
    lake = Lakehouse(f"{scratch}/first")
    out = jobs.upsert_batch(spark, bronze, lines, lake)
    assert out.count() == out.select("resource_type", "id").distinct().count()
    env = ndjson.envelope(lines).where(F.col("is_valid"))
    for rt, table in (("Observation", "fhir_observation"), ("Patient", "fhir_patient")):
        stored_ids = bronze.read(spark, table).select("id")
        new_ids = env.where(F.col("resource_type") == rt).select("id").distinct().join(stored_ids, "id", "left_anti")
        assert out.where(F.col("resource_type") == rt).count() == stored_ids.count() + new_ids.count()
    # Merging the same batch into the merged tables changes nothing.
    merged = jobs.merged_tables(lake, bronze)
    again_lake = Lakehouse(f"{scratch}/again")
    jobs.upsert_batch(spark, merged, lines, again_lake).count()
    a = merged.observation(spark)
    assert a.columns == bronze.observation(spark).columns
    b = jobs.merged_tables(again_lake, merged).observation(spark)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newer_batch_version_replaces_stored_row(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.01")
    lines = bronze.ndjson_lines(spark)
    lake = Lakehouse(f"{scratch}/m")
    measurement = jobs.refresh_measurement(spark, bronze, lines, lake)
    ids = sorted(r[0] for r in measurement.select("measurement_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    merged = jobs.merged_tables(lake, bronze).observation(spark)
    assert merged.count() == merged.select("id").distinct().count()
    assert measurement.count() == omop.measurement_rows(merged).count()


def test_omop_layer_ids_and_rerun(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.001")
    lake = Lakehouse(f"{scratch}/omop")
    counts = {r.t: r.n for r in jobs.build_omop_tables(spark, bronze, lake).collect()}
    id_cols = {"visit_occurrence": "visit_occurrence_id", "observation_period": "observation_period_id",
               "condition_occurrence": "condition_occurrence_id", "measurement": "measurement_id",
               "drug_exposure": "drug_exposure_id"}
    for t, c in id_cols.items():
        ids = sorted(r[0] for r in lake.read(spark, lake.omop, t).select(c).collect())
        assert ids == list(range(1, counts[t] + 1)), t
    first = lake.read(spark, lake.omop, "measurement").drop("measurement_id").collect()
    jobs.build_omop_tables(spark, bronze, lake).collect()
    second = lake.read(spark, lake.omop, "measurement").drop("measurement_id").collect()
    assert sorted(first, key=str) == sorted(second, key=str)


def test_run_study_rerun_is_stable(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.01")
    lake = Lakehouse(f"{scratch}/study")
    a = {r.person_id: r for r in jobs.run_study(spark, bronze, lake).collect()}
    b = {r.person_id: r for r in jobs.run_study(spark, bronze, lake).collect()}
    assert a.keys() == b.keys() and len(a) == lake.read(spark, lake.curated, "features").count()
    for k in a:
        assert abs(a[k].obesity_risk - b[k].obesity_risk) < 1e-9
        assert a[k].predicted_label_obese == (1 if a[k].obesity_risk > 0.5 else 0)
    assert lake.read(spark, lake.models, "metrics").count() == 3


def test_ingest_files_round_trip(spark, data_root, scratch):
    # Write the import lines back out as NDJSON files, one per source file, and ingest them.
    lines = spark.read.parquet(f"{data_root}/sf0.001/fhir_ndjson.parquet").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.source_file.rsplit("/", 1)[-1], {})[r.line_number] = r.line
    for name, rows in by_file.items():
        with open(f"{scratch}/{name}", "w", newline="") as fh:
            fh.write("\n".join(rows[i] for i in sorted(rows)) + "\n")
    from_files = jobs.ingest_files(spark, f"{scratch}/*.ndjson", Lakehouse(f"{scratch}/files")).collect()
    from_table = jobs.ingest_lines(spark, spark.createDataFrame(lines), Lakehouse(f"{scratch}/table")).collect()
    assert sorted(map(tuple, from_files), key=str) == sorted(map(tuple, from_table), key=str)


def test_registered_tables_answer_sql(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.001")
    lake = Lakehouse(f"{scratch}/sql")
    jobs.build_omop_tables(spark, bronze, lake).collect()
    jobs.build_gold(spark, lake).collect()
    names = lake.register(spark, database_prefix="t_")
    assert "t_omop.measurement" in names and "t_curated.features" in names
    n = spark.sql("SELECT count(*) FROM t_curated.features").first()[0]
    assert n == lake.read(spark, lake.curated, "features").count()
    partitioned = spark.sql("SELECT count(*) FROM t_omop.person").first()[0]
    assert partitioned == bronze.patient(spark).count()


def test_refresh_keeps_risk_of_unchanged_patients(spark, data_root, scratch):
    from cohortlake.plans import models as M

    bronze = BronzeTables(f"{data_root}/sf0.01")
    lake = Lakehouse(f"{scratch}/refresh")
    jobs.build_omop_tables(spark, bronze, lake, tables=("person", "measurement")).collect()
    jobs.build_gold(spark, lake).collect()
    before_features = lake.read(spark, lake.curated, "features").collect()
    frame = jobs.write_model_frame(spark, lake, lake.read(spark, lake.curated, "features"))
    fitted = jobs.train_models(spark, lake, frame, which=(M.OBESITY, M.DIABETES))
    before = {r.person_id: r for r in jobs.score_risks(spark.createDataFrame(before_features), fitted).collect()}
    after = {r.person_id: r for r in jobs.refresh_risk(spark, bronze, bronze.ndjson_lines(spark), lake).collect()}
    after_features = {r.person_id: r for r in lake.read(spark, lake.curated, "features").collect()}
    unchanged = [r.person_id for r in before_features if after_features.get(r.person_id) == r]
    assert unchanged
    for pid in unchanged:
        assert abs(after[pid].obesity_risk - before[pid].obesity_risk) < 1e-12
        assert abs(after[pid].diabetes_risk - before[pid].diabetes_risk) < 1e-12
    assert len(after) == len(after_features) and set(after) - set(before) == set(after_features) - set(before)


def _patient_line(n, key, updated, gender):
    """An import line made up for these tests."""
    stamp = "" if updated is None else f', "meta": {{"lastUpdated": "{updated}"}}'
    return ("made-up.ndjson", n, f'{{"resourceType": "Patient", "id": "{key}", "gender": "{gender}"{stamp}}}')


def test_batches_build_on_one_another(spark, scratch):
    from cohortlake.schemas import BRONZE_SCHEMAS

    stored = [(k, ("1", dt.datetime(2025, 1, 1)), True, "female", "2012-01-01") for k in ("old", "tie", "undated", "kept")]
    spark.createDataFrame(stored, BRONZE_SCHEMAS["Patient"]).write.parquet(f"{scratch}/in/fhir_patient.parquet")
    bronze = BronzeTables(f"{scratch}/in")
    lake = Lakehouse(f"{scratch}/lake")
    batches = [
        [_patient_line(1, "old", "2025-06-01T00:00:00Z", "male"), _patient_line(2, "tie", "2025-01-01T00:00:00Z", "male"),
         _patient_line(3, "undated", None, "male"), _patient_line(4, "first", "2025-06-01T00:00:00Z", "male")],
        [_patient_line(1, "old", "2025-03-01T00:00:00Z", "other"), _patient_line(2, "second", None, "other")],
        [_patient_line(1, "first", "2025-07-01T00:00:00Z", "other")],
    ]
    for rows in batches:
        lines = spark.createDataFrame(rows, "source_file string, line_number long, line string")
        out = jobs.upsert_batch(spark, jobs.merged_tables(lake, bronze), lines, lake, types=("Patient",)).collect()
    merged = {r.id: r.gender for r in jobs.merged_tables(lake, bronze).patient(spark).collect()}
    assert merged == {"old": "male", "tie": "female", "undated": "female", "kept": "female", "first": "other",
                      "second": "other"}
    assert {r.id for r in out if r.source == "batch"} == {"first"} and len(out) == 6
    lake.register(spark, database_prefix="m_")
    assert spark.table("m_raw.fhir_patient_merged").count() == 6


def test_a_merge_joins_only_stored_rows_that_may_be_in_the_batch(spark, monkeypatch):
    stored = spark.range(20_000).selectExpr("IF(id < 3, NULL, CAST(id AS string)) AS id", "named_struct('lastUpdated', TIMESTAMP '2025-01-01') AS meta")
    winners = spark.range(100, 110).selectExpr("CAST(id AS string) AS id")
    joined, join = [], type(stored).join
    monkeypatch.setattr(type(stored), "join", lambda self, other, *rest: (joined.append(self) if isinstance(rest[0], str) else None, join(self, other, *rest))[1])
    rows = jobs.merge_provenance(stored, winners, "Patient").collect()
    assert len(joined) == 1 and 10 <= joined[0].count() < 100
    assert sorted(row.id for row in rows if row.source == "batch") == [str(i) for i in range(100, 110)]
    assert len(rows) == 20_000 and sum(row.id is None and row.source == "stored" for row in rows) == 3


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_small_batch_writes_only_its_own_buckets(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.01")
    lake = Lakehouse(f"{scratch}/lake")
    merged = jobs.merged_tables(lake, bronze)
    jobs.upsert_batch(spark, bronze, bronze.ndjson_lines(spark), lake, types=("Patient",))
    before = _files(f"{scratch}/lake/tables")
    lines = spark.createDataFrame([_patient_line(1, "made-up", "2026-06-01T00:00:00Z", "male")], "source_file string, line_number long, line string")
    patients = merged.patient(spark).count()
    jobs.upsert_batch(spark, merged, lines, lake, types=("Patient",))
    after = _files(f"{scratch}/lake/tables")
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert merged.patient(spark).count() == patients + 1


def test_failed_merge_changes_nothing(spark, data_root, scratch, monkeypatch):
    from cohortlake.sources.buckets import Change

    bronze = BronzeTables(f"{data_root}/sf0.001")
    lake = Lakehouse(f"{scratch}/lake")
    merged = jobs.merged_tables(lake, bronze)
    lines = bronze.ndjson_lines(spark)
    stored = sorted(map(str, merged.patient(spark).collect()))
    merge = Change.merge

    def fail_late(self, name, rows, keys):
        if name.endswith("observation_merged"):
            raise OSError("no space left, made up for this test")
        merge(self, name, rows, keys)

    monkeypatch.setattr(Change, "merge", fail_late)
    with pytest.raises(OSError):
        jobs.upsert_batch(spark, merged, lines, lake)
    assert sorted(map(str, merged.patient(spark).collect())) == stored
    monkeypatch.undo()
    out = jobs.upsert_batch(spark, merged, lines, lake)
    assert out.where("source = 'batch'").count() > 0


def test_changes_at_the_same_time_are_refused(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.001")
    store = Lakehouse(f"{scratch}/lake").store
    first, second = store.change(spark), store.change(spark)
    for change in (first, second):
        change.start("raw/patients", bronze.path("fhir_patient"), bronze.patient(spark).schema, ["id"])
    first.commit()
    with pytest.raises(RuntimeError, match="came first"):
        second.commit()


def test_report_reads_saved_results_only(spark, data_root, scratch):
    bronze = BronzeTables(f"{data_root}/sf0.01")
    lake = Lakehouse(f"{scratch}/report")
    with pytest.raises(FileNotFoundError, match="models/predictions"):
        jobs.report_study(spark, lake)
    risks = jobs.run_study(spark, jobs.merged_tables(lake, bronze), lake)
    rows = {(r.report, r.item, r.measure): r for r in jobs.report_study(spark, lake).collect()}
    patients = sum(r.value for k, r in rows.items() if k[0] == "risk_distribution" and k[2] == "patients")
    assert patients == rows["cohort_summary", "cohort", "cohort_size"].value == risks.count()
    assert sum(k[0] == "drivers" for k in rows) == 12 and sum(k[0] == "top_risk" for k in rows) == 60
    everyone = jobs.report_study(spark, lake, StudySpec(high_risk=0.0)).where("report = 'risk_distribution'").collect()
    assert {r.item for r in everyone} == {"1. Both high"}
