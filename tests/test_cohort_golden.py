from pyspark.sql import functions as F

from cohortlake.operators import cohort, omop, quality
from tests import golden


def _features(spark):
    person = omop.omop_person(golden.patients(spark))
    pivot = cohort.measurement_pivot(omop.measurement_rows(golden.observations(spark)))
    return cohort.study_features(person, pivot)


def test_measurement_rows_drop_null_subject_and_value(spark):
    m = omop.omop_measurement(golden.observations(spark))
    assert m.count() == 15
    assert sorted(r[0] for r in m.select("measurement_id").collect()) == list(range(1, 16))


def test_omop_path_features(spark):
    got = {
        r.person_id: (r.gender_male, r.age_years, r.weight_kg, r.n_measurements, r.label_obese, r.label_diabetes,
                      r.label_prediabetes)
        for r in _features(spark).collect()
    }
    assert got == {
        "p1": (1, 12, 71.0, 6, 1, 1, 1),
        "p2": (0, 8, None, 3, 0, 0, 1),
        "p3": (0, 18, 90.0, 2, 1, 0, 0),
        "p5": (0, 14, None, 1, 0, 1, 1),
    }


def test_direct_path_features(spark):
    d = cohort.direct_features(golden.patients(spark), golden.observations(spark))
    got = {
        r.person_id: (r.gender_male, r.age_years, r.weight_kg, r.n_obs, r.label_obese, r.label_diabetes,
                      r.label_prediabetes)
        for r in d.collect()
    }
    assert got == {
        "p1": (1, 12, 73.0, 7, 1, 1, 1),
        "p2": (0, 8, None, 2, 0, 0, 1),
        "p3": (0, 18, None, 1, 1, 0, 0),
        "p4": (1, 19, None, 1, 0, 1, 1),
        "p5": (0, 14, None, 1, 0, 1, 1),
        "p7": (0, None, None, 1, 0, 0, 0),
    }


def test_summary_state_and_differences(spark):
    f = _features(spark)
    assert tuple(quality.cohort_summary(f).first()) == (4, 13.0, 2, 2, 3)
    assert {r.person_id: r.state for r in cohort.combined_state(f).collect()} == {
        "p1": "3", "p2": "0", "p3": "1", "p5": "2"}
    diffs = {r.person_id: r for r in cohort.feature_path_differences(
        f, cohort.direct_features(golden.patients(spark), golden.observations(spark))).collect()}
    assert diffs["p1"].differing_columns == ["n_measurements", "weight_kg"]
    assert diffs["p3"].differing_columns == ["n_measurements", "weight_kg"]
    assert (diffs["p4"].in_omop_path, diffs["p4"].in_direct_path, diffs["p4"].differing_columns) == (False, True, [])
    assert set(diffs) == {"p1", "p2", "p3", "p4", "p7"}


def test_attrition_is_monotone(spark):
    person = omop.omop_person(golden.patients(spark))
    pivot = cohort.measurement_pivot(omop.measurement_rows(golden.observations(spark)))
    steps = {r.step: r.persons for r in cohort.cohort_attrition(person, pivot).collect()}
    assert steps == {"patients": 7, "with_measurements": 7, "age_8_to_18": 5, "with_label_source": 4}


def test_person_mapping(spark):
    rows = {r.person_id: r for r in omop.omop_person(golden.patients(spark)).collect()}
    assert (rows["p1"].year_of_birth, rows["p1"].month_of_birth, rows["p1"].gender_concept_id) == (2014, 3, 8507)
    assert (rows["p3"].year_of_birth, rows["p3"].month_of_birth, rows["p3"].gender_concept_id) == (2008, None, 8532)
    assert (rows["p5"].gender_concept_id, rows["p7"].year_of_birth) == (0, None)


def test_drop_reasons_sum_to_rows(spark):
    obs = golden.observations(spark)
    reasons = {r.reason: r.observations for r in quality.measurement_drop_reasons(obs).collect()}
    assert reasons == {"kept": 15, "no_patient": 1, "no_value": 1}
    assert sum(reasons.values()) == obs.count()
    assert quality.feature_null_rates(_features(spark)).where(F.col("column_name") == "weight_kg").first()[1] == 2
