from cohortlake.operators import concepts
from cohortlake.plans import jobs
from cohortlake.sources.tables import BronzeTables, Lakehouse

LOINC, LOCAL = "http://loinc.org", "urn:local"


def test_first_known_coding_gives_the_concept(spark):
    vocabulary = spark.createDataFrame([(1, LOINC, "a"), (2, LOCAL, "a"), (3, LOINC, "b")], "concept_id long, system string, code string")
    codings = {
        "first": [(LOINC, "a", "x"), (LOINC, "b", None)],
        "second": [(LOCAL, "b", None), (LOINC, "b", None), (LOCAL, "a", None)],
        "other system": [(LOCAL, "a", None)],
        "case differs": [(LOINC, "A", None)],
        "no system": [(None, "a", None)],
        "null coding": [None, (LOINC, "a", None)],
        "empty": [],
        "none": None,
    }
    rows = spark.createDataFrame([(n, 0, None if n == "none" else n[0], c) for n, c in codings.items()],
                                 "name string, drug_concept_id long, drug_source_value string, "
                                 "codings array<struct<system: string, code: string, display: string>>")
    filled = concepts.fill_concepts(rows.unionByName(rows), concepts.coding_concepts(rows, vocabulary), "drug_concept_id")
    assert filled.columns == ["name", "drug_concept_id", "drug_source_value"]
    got = sorted((r["name"], r["drug_concept_id"]) for r in filled.collect())
    expected = {"first": 1, "second": 3, "other system": 2, "case differs": 0, "no system": 0, "null coding": 1,
                "empty": 0, "none": 0}
    assert got == sorted([*expected.items()] * 2)

    report = {tuple(r) for r in concepts.mapping_report(filled, vocabulary, "drug_exposure", "drug").collect()}
    assert ("drug_exposure", "n", None, None, 0, 2) in report
    assert ("drug_exposure", "n", LOINC, "a", 1, 2) in report
    assert ("drug_exposure", None, None, None, 0, 2) in report
    assert sum(r[-1] for r in report) == 2 * len(codings)


def test_concepts_survive_a_study_run_without_shuffling_measurements(spark, data_root, scratch):
    bronze, lake = BronzeTables(f"{data_root}/sf0.001"), Lakehouse(f"{scratch}/lake")
    vocabulary = spark.createDataFrame([(7, LOINC, "29463-7"), (9, LOINC, "8302-2")], "concept_id long, system string, code string")
    jobs.map_concepts(spark, bronze, vocabulary, lake).collect()
    before = lake.read(spark, lake.omop, "measurement").groupBy("measurement_concept_id").count().collect()
    jobs.build_omop_tables(spark, bronze, lake).collect()
    after = lake.read(spark, lake.omop, "measurement").groupBy("measurement_concept_id").count().collect()
    assert sorted(before) == sorted(after) and {row[0] for row in after} == {0, 7, 9}
    tree = jobs.silver_table(spark, bronze, lake, "measurement")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(codings" not in tree and "SortMergeJoin" not in tree
