"""Study tables that follow batches. The batches are made up from stored resources."""

from pyspark.sql import functions as F

from cohortlake.operators import cohort, omop
from cohortlake.plans import jobs, updates
from cohortlake.sources import buckets
from cohortlake.sources.files import size_of
from cohortlake.sources.tables import BronzeTables, Lakehouse

LINES = "source_file string, line_number long, line string"


def _reading(number, key, person, code, value, updated):
    """An import line of one observation, made up for these tests."""
    line = (f'{{"resourceType": "Observation", "id": "{key}", "meta": {{"lastUpdated": "{updated}"}}, "status": "final", '
            f'"code": {{"coding": [{{"system": "http://loinc.org", "code": "{code}"}}]}}, '
            f'"subject": {{"reference": "Patient/{person}"}}, "effectiveDateTime": "2025-05-01", "valueQuantity": {{"value": {value}}}}}')
    return ("made-up.ndjson", number, line)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tables_follow_batches_like_a_full_rebuild(spark, data_root, scratch):
    bronze, lake = BronzeTables(f"{data_root}/sf0.001"), Lakehouse(f"{scratch}/lake")
    features = {row.person_id: row for row in updates.build_study_tables(spark, bronze, lake).collect()}
    lines = bronze.ndjson_lines(spark)
    changes = {row.person_id: row for row in updates.update_study(spark, bronze, lines, lake).collect()}
    assert changes
    assert all((row.change == "entered") == (person not in features) for person, row in changes.items())

    # A BMI percentile of a member moves to another member, and back to neither in a later version.
    one, two = [row.person_id for row in updates.study_table(spark, lake, "features").orderBy("person_id").limit(2).collect()]
    first = spark.createDataFrame([_reading(1, "made-up", one, "59576-9", 99.5, "2026-02-01T00:00:00Z")], LINES)
    second = spark.createDataFrame([_reading(1, "made-up", two, "59576-9", 99.5, "2026-02-02T00:00:00Z")], LINES)
    assert {row.person_id for row in updates.update_study(spark, bronze, first, lake).collect()} == {one}
    moved = {row.person_id: row for row in updates.update_study(spark, bronze, second, lake).collect()}
    assert moved.keys() == {one, two}
    assert moved[one].n_measurements_after == moved[one].n_measurements_before - 1
    assert moved[two].n_measurements_after == moved[two].n_measurements_before + 1 and moved[two].label_obese_after == 1
    assert updates.update_study(spark, bronze, second, lake).count() == 0

    merged = jobs.merged_tables(lake, bronze)
    person = omop.omop_person(merged.patient(spark))
    pivot = cohort.measurement_pivot(omop.measurement_rows(merged.observation(spark)))
    after = updates.study_table(spark, lake, "features")
    assert cohort.feature_changes(after, cohort.study_features(person, pivot)).count() == 0
    assert _same(updates.study_table(spark, lake, "cohort"), cohort.study_cohort(person, pivot))
    assert _same(updates.study_table(spark, lake, "person"), person)
    visits = omop.visit_rows(merged.encounter(spark))
    for table, rows in (("visit_occurrence", visits), ("condition_occurrence", omop.condition_rows(merged.condition(spark))),
                        ("measurement", omop.measurement_rows(merged.observation(spark))),
                        ("drug_exposure", omop.drug_rows(merged.medication_request(spark))), ("observation_period", omop.period_rows(visits))):
        stored = updates.study_table(spark, lake, table)
        assert _same(stored.drop(f"{table}_id"), rows.drop("id")), table
        ids = stored.select(F.count("*"), F.count_distinct(f"{table}_id"), F.min(f"{table}_id")).first()
        assert ids[0] == ids[1] and ids[2] >= 1


def test_a_merge_replaces_by_key_and_shuffles_stored_rows_once(spark, scratch, monkeypatch):
    table, lake = f"{scratch}/stored", Lakehouse(f"{scratch}/lake")
    spark.range(4000).selectExpr("IF(id % 1000 = 0, NULL, CAST(id AS string)) AS id", "repeat(uuid(), 20) AS text").write.parquet(table)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", size_of(spark, table) // 40)
    change = lake.store.change(spark)
    change.start("t", table, spark.read.parquet(table).schema, ["id"])
    assert change.buckets("t") >= 40  # a task holds a few buckets, so their size must not grow with the table
    new = spark.createDataFrame([("5", "new"), ("5", "twice"), (None, "none"), ("added", "x")], "id string, text string")
    keys = spark.range(2000).selectExpr("CAST(id AS string) AS id").unionByName(new.select("id"))
    plans = []
    replace = buckets.Change.replace
    monkeypatch.setattr(buckets.Change, "replace", lambda self, name, rows, *rest: (plans.append(rows), replace(self, name, rows, *rest)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        change.merge("t", new, keys)
        plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 1
    found = change.read("t").collect()
    assert sorted(row.text for row in found if len(row.text) < 10) == ["new", "none", "twice", "x"]
    assert sorted(int(row.id) for row in found if row.id and len(row.text) > 10) == [i for i in range(2000, 4000) if i % 1000]
    assert sum(row.id is None for row in found) == 5


def test_a_merge_of_many_buckets_gives_each_its_own_task(spark, scratch, monkeypatch):
    table, lake = f"{scratch}/stored", Lakehouse(f"{scratch}/lake")
    spark.range(4000).selectExpr("CAST(id AS string) AS id").write.parquet(table)
    change = lake.store.change(spark)
    change.start("t", table, spark.read.parquet(table).schema, ["id"], 60)
    met = []
    monkeypatch.setattr(buckets.Change, "replace", lambda self, name, rows, *rest: met.append(rows))
    stored = spark.read.parquet(table)
    change.merge("t", stored, stored)
    tasks = met[0].groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(buckets.BUCKET).alias("n")).collect()
    assert len(tasks) == 60 and {task.n for task in tasks} == {1}
