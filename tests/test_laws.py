"""Laws that hold on any input: partition independence, label implications, counts that add up."""

from pyspark.sql import functions as F

from cohortlake import queries as Q


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_features_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/odd"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = _rows(Q.study_features(spark, data_dir))
        d1 = _rows(Q.direct_features(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        b = _rows(Q.study_features(spark, data_dir))
        d2 = _rows(Q.direct_features(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b) and len(d1) == len(d2)
    for x, y in zip(a + d1, b + d2):
        for u, v in zip(x, y):
            assert (abs(u - v) <= 1e-9 * max(abs(u), abs(v), 1.0)) if isinstance(u, float) else u == v


def test_label_and_count_laws(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    f = Q.study_features(spark, data_dir)
    assert f.where(F.col("label_diabetes") > F.col("label_prediabetes")).count() == 0
    assert f.where(F.col("label_obese").isNull() | F.col("label_diabetes").isNull()).count() == 0
    assert f.count() == f.select("person_id").distinct().count()
    steps = [r.persons for r in Q.cohort_attrition(spark, data_dir).collect()]
    assert steps == sorted(steps, reverse=True) and steps[-1] == Q.study_cohort(spark, data_dir).count()
    reasons = {r.reason: r.observations for r in Q.measurement_drop_reasons(spark, data_dir).collect()}
    assert reasons["kept"] == Q.omop_measurement(spark, data_dir).count()
    assert sum(reasons.values()) == spark.read.parquet(f"{data_dir}/fhir_observation.parquet").count()
    rates = Q.feature_null_rates(spark, data_dir).collect()
    assert all(0 <= r.null_fraction <= 1 and r.row_count == f.count() for r in rates)


def test_import_line_laws(spark, data_root):
    data_dir = f"{data_root}/odd"
    counts = Q.import_counts(spark, data_dir).collect()
    assert sum(r.lines for r in counts) == spark.read.parquet(f"{data_dir}/fhir_ndjson.parquet").count()
    assert all(r.resources <= r.lines for r in counts)
    summary = Q.ingest_file_summary(spark, data_dir).collect()
    assert all(r.valid_lines + r.rejected_lines == r.lines for r in summary)
    report = Q.resource_version_report(spark, data_dir).collect()
    assert all(r.multi_version_ids <= r.ids for r in report)
