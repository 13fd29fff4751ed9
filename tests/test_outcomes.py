import datetime as dt

from cohortlake.operators import outcomes
from cohortlake.plans import jobs
from cohortlake.schemas import BRONZE_SCHEMAS
from cohortlake.sources.tables import Lakehouse


def _reading(n, person, code, day, value, recorded=None):
    """An observation made up for these tests, recorded on its own day unless stated."""
    stamp = dt.datetime.fromisoformat(recorded or day)
    return (f"o{n}", ("1", stamp), "final", ([("http://loinc.org", code, None)], None), (None, person), (day,),
            ((value, None), None), None)


def test_onset_uses_only_what_was_known_before_the_cutoff(spark):
    bmi, hba1c = "59576-9", "4548-4"
    rows = [
        ("becomes", bmi, "2023-05-01", 90.0), ("becomes", bmi, "2024-05-01", 96.0), ("becomes", bmi, "2025-05-01", 80.0),
        ("stays", bmi, "2023-05-01", 90.0), ("stays", bmi, "2024-01-01", 94.9),
        ("already", bmi, "2023-05-01", 95.0), ("already", bmi, "2024-05-01", 99.0),
        ("unseen", bmi, "2023-05-01", 90.0),
        ("other code", hba1c, "2023-05-01", 5.0), ("other code", bmi, "2024-05-01", 95.0),
        ("too old", bmi, "2023-05-01", 90.0), ("too old", bmi, "2024-05-01", 96.0),
        ("late entry", bmi, "2023-05-01", 99.0, "2024-02-01"), ("late entry", bmi, "2023-06-01", 70.0),
        ("late entry", bmi, "2024-05-01", 96.0),
    ]
    observation = spark.createDataFrame([_reading(n, *r) for n, r in enumerate(rows)], BRONZE_SCHEMAS["Observation"])
    people = [(p, "male", 2000 if p == "too old" else 2012) for p in {r[0] for r in rows}]
    person = spark.createDataFrame(people, "person_id string, gender_source_value string, year_of_birth long")
    got = {(r.person_id, r.outcome): (r.prior_max, r.n_measurements, r.onset)
           for r in outcomes.onset_features(person, observation).collect()}
    assert got == {
        ("becomes", "obesity"): (90.0, 1, 1),
        ("stays", "obesity"): (90.0, 1, 0),
        ("other code", "obesity"): (None, 1, 1),
        ("late entry", "obesity"): (70.0, 1, 1),
    }


def test_gap_of_exactly_the_threshold_is_none(spark):
    d = dt.date
    visits = [
        ("a", d(2020, 1, 1), None), ("a", d(2020, 12, 31), None), ("a", d(2022, 1, 1), d(2021, 1, 1)),
        ("b", None, d(2020, 1, 1)), ("b", d(2019, 1, 1), d(2023, 1, 1)), ("b", d(2025, 1, 1), None), ("c", None, None),
    ]
    df = spark.createDataFrame(visits, "person_id string, visit_start_date date, visit_end_date date")
    got = sorted(map(tuple, outcomes.observation_period_gaps(df).collect()))
    assert got == [("a", d(2020, 12, 31), d(2022, 1, 1), 366), ("b", d(2023, 1, 1), d(2025, 1, 1), 731)]


def test_forecast_scores_each_outcome_that_has_both_classes(spark, scratch):
    """Made-up people whose earlier maximum mostly decides the obesity onset; none develops diabetes."""
    rows = []
    for n in range(400):
        prior = 60.0 + n % 35
        rows.append((f"p{n}", "obesity", n % 2, 8 + n % 11, 40.0 + n % 13, None, 80.0, 5, prior, int(prior + 5 * (n % 3) > 85)))
        rows.append((f"p{n}", "diabetes", n % 2, 8 + n % 11, 40.0, 150.0, 80.0, 5, None, 0))
    onsets = spark.createDataFrame(rows, "person_id string, outcome string, gender_male long, age_years long, weight_kg double, "
                                         "height_cm double, fasting_glucose double, n_measurements long, prior_max double, onset long")
    lake = Lakehouse(scratch)
    got = jobs.forecast_onset(spark, lake, onsets).toPandas()
    assert got.columns.tolist() == ["person_id", "outcome", "onset", "held_out", "risk"]
    assert len(got) == 800 and got.groupby("person_id")["held_out"].nunique().eq(1).all()
    obesity = got[got["outcome"] == "obesity"]
    assert obesity["risk"].between(0, 1).all()
    assert got.loc[got["outcome"] == "diabetes", "risk"].isna().all()
    held = obesity[obesity["held_out"]]
    assert held.loc[held["onset"] == 1, "risk"].mean() > held.loc[held["onset"] == 0, "risk"].mean() + 0.2
    metrics = {r["model"]: r for r in lake.read(spark, lake.models, "onset_metrics").collect()}
    assert metrics["obesity_onset"]["roc_auc"] > 0.7 and metrics["diabetes_onset"]["log_loss"] is None
