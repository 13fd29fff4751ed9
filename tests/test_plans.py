"""Physical plan checks: shuffles, pushdown, pruning and no Python evaluation."""

import pytest

from cohortlake import queries as Q


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


RELATIONAL = [
    "measurement_pivot", "study_cohort", "study_features", "direct_features", "code_profile",
    "measurement_unit_profile", "lab_value_quantiles", "approx_patients_per_code", "cohort_attrition",
    "feature_path_differences", "orphan_clinical_rows", "measurement_drop_reasons", "omop_measurement",
    "omop_visit_occurrence", "omop_observation_period", "parse_resource_lines", "import_counts",
    "latest_resource_versions", "resource_version_report", "bronze_observation_from_lines",
]


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_evaluation(spark, data_root, name):
    plan = _formatted(getattr(Q, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_pivot_is_one_shuffle_over_pruned_columns(spark, data_root):
    df = Q.measurement_pivot(spark, f"{data_root}/sf0.001")
    text = _formatted(df)
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") <= 2
    assert sum(1 for line in text.splitlines() if line.strip().startswith("+- Exchange")) == 1
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "effective" not in read_schema and "meta" not in read_schema and "component" not in read_schema
    assert "PushedFilters: [IsNotNull(subject.patientId)]" in text


def test_numbering_measurements_shuffles_only_partition_counts(spark, data_root):
    text = _formatted(Q.omop_measurement(spark, f"{data_root}/sf0.001"))
    tree = text.split("\n\n")[0]
    streamed = tree.split("+- BroadcastExchange")[0]
    assert "Exchange" not in streamed.replace("BroadcastHashJoin", "")
    assert "Sort" not in streamed


def _tree(df) -> str:
    return _formatted(df).split("\n\n")[0]


def test_pivot_aggregates_before_the_shuffle(spark, data_root):
    lines = [x.strip() for x in _tree(Q.measurement_pivot(spark, f"{data_root}/sf0.001")).splitlines()]
    exchange = next(i for i, x in enumerate(lines) if x.startswith("+- Exchange"))
    assert lines[exchange + 1].startswith("+- HashAggregate")


def test_orphan_counts_aggregate_per_person_before_joining(spark, data_root):
    tree = _tree(Q.orphan_clinical_rows(spark, f"{data_root}/sf0.001"))
    lines = [x.strip(" :") for x in tree.splitlines()]
    for i, x in enumerate(lines):
        if "Join" in x:
            assert lines[i + 1].startswith("+- HashAggregate") or lines[i + 1].startswith("- HashAggregate"), tree
