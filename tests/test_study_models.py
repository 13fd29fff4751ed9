"""Calibration, intervals, imputation and matching against direct computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake import queries as Q
from cohortlake.plans import intervals, matching
from cohortlake.plans import models as M
from cohortlake.plans.imputation import FILLED, Imputer
from cohortlake.sources.tables import Lakehouse, lakehouse_for
from cohortlake.spec import DEFAULT_SPEC


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _lake(spark, data_dir, query):
    return Lakehouse(f"{lakehouse_for(spark, data_dir).root}/{query}")


def test_calibrated_risks_keep_order_and_match_shares(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = Q.calibrate_risks(spark, data_dir).toPandas()
    assert set(rows.outcome) == {"obesity", "diabetes"}
    for _, own in rows.groupby("outcome"):
        own = own.sort_values("risk")
        assert own.calibrated_risk.between(0, 1).all() and (np.diff(own.calibrated_risk) >= -1e-12).all()
        held = own[own.held_out]
        assert abs(held.calibrated_risk.mean() - held.label.mean()) < 0.1
        assert abs(held.calibrated_risk.mean() - held.label.mean()) < abs(held.risk.mean() - held.label.mean()) + 0.02
    lake = _lake(spark, data_dir, "calibrate_risks")
    assert lake.read(spark, lake.models, "calibration").groupBy("outcome").agg(F.sum("patients").alias("n")).where("n > 0").count() == 2


def test_regression_fills_gaps_like_the_rounds_row_by_row(spark, data_dir):
    found = Q.impute_by_regression(spark, data_dir).toPandas().set_index("person_id").sort_index()
    lake = _lake(spark, data_dir, "impute_by_regression")
    frame = lake.read(spark, lake.curated, "model_frame").toPandas().set_index("person_id").sort_index()
    predictors = list(DEFAULT_SPEC.predictors)
    x = frame[predictors].astype(float)
    gaps, train = x.isna(), ~frame.held_out
    assert gaps.loc[:, list(FILLED)].to_numpy().any()
    x = x.fillna(x[train].mean())
    for _ in range(10):
        for column in FILLED:
            others = np.column_stack([np.ones(len(x)), x.drop(columns=column)])
            use = (train & ~gaps[column]).to_numpy()
            slope = np.linalg.lstsq(others[use], x[column].to_numpy()[use], rcond=None)[0]
            x.loc[gaps[column], column] = (others @ slope)[gaps[column].to_numpy()]
    for column in FILLED:
        assert np.allclose(found[column], x[column], rtol=1e-7)
    assert (found.filled == gaps[list(FILLED)].sum(axis=1)).all()
    # A stored imputer fills new patients alike, and does better than the mean on hidden values.
    reloaded = Imputer.load(lake.read(spark, lake.models, "imputation"), DEFAULT_SPEC.predictors)
    again = reloaded.fill(lake.read(spark, lake.curated, "model_frame")).toPandas().set_index("person_id").sort_index()
    assert np.allclose(again[list(FILLED)], found[list(FILLED)])
    errors = lake.read(spark, lake.models, "imputation_error").toPandas().set_index("column")
    assert errors.loc["weight_kg", "regression_error"] < errors.loc["weight_kg", "mean_error"]


def test_intervals_match_direct_resamples(spark, data_dir):
    rows = {(r.model, r.patients, r.metric): r for r in Q.metric_intervals(spark, data_dir).collect()}
    assert len(rows) == 18
    lake = _lake(spark, data_dir, "metric_intervals")
    frame = lake.read(spark, lake.curated, "model_frame")
    from cohortlake.plans import jobs

    fitted = jobs.load_models(spark, lake)
    for m in M.MODELS:
        for patients, part in (("all", frame), ("male", frame.where("gender_male = 1"))):
            exact = M.evaluate(spark, fitted[m.name], part).first()
            for metric in ("roc_auc", "f1_score"):
                found = rows[m.name, patients, metric].value
                assert (found is None) == (exact[metric] is None)
                assert found is None or math.isclose(found, exact[metric], abs_tol=1e-9), (m.name, patients, metric)
    assert all(r.lower is None or r.lower <= r.upper for r in rows.values())

    # Direct resampling of 300 made-up scores, with many ties.
    rng = np.random.default_rng(2)
    score = np.round(rng.random(300), 1)
    label = rng.random(300) < 0.3 + 0.4 * score

    def area(counts):
        inside, outside = counts * label, counts * ~label
        order = (score[:, None] > score) + (score[:, None] == score) / 2
        return inside @ order @ outside / (inside.sum() * outside.sum())

    draws = [area(np.bincount(rng.integers(0, 300, 300), minlength=300)) for _ in range(4000)]
    weights = intervals.resampled(rng.integers(0, 1 << 62, 300))
    own = np.quantile([area(w) for w in weights.T[1:]], [0.025, 0.975])
    assert np.quantile(draws, 0.01) <= own[0] <= np.quantile(draws, 0.05) and np.quantile(draws, 0.95) <= own[1] <= np.quantile(draws, 0.99)


def test_no_one_stays_alone_beside_a_free_partner(spark, scratch):
    rng = np.random.default_rng(7)
    scores = np.concatenate([rng.beta(2, 12, 400), np.full(30, 0.31), rng.random(100), [0.05, 0.1, 0.1500001]])
    rows = [(f"p{i}", bool(rng.random() < 0.2 + (i % 50 == 0)) if i < 430 else i % 3 == 0, float(p)) for i, p in enumerate(scores)]
    table = spark.createDataFrame([*rows, ("none", True, None)], "person_id string, exposed boolean, propensity double")
    pairs = [tuple(r) for r in matching.match(spark, Lakehouse(scratch), table).collect()]
    score, exposed = {r[0]: r[2] for r in rows}, {r[0] for r in rows if r[1]}
    used = [p for pair in pairs for p in pair]
    assert len(used) == len(set(used)) and all(a in exposed and b not in exposed and abs(score[a] - score[b]) <= 0.05 for a, b in pairs)
    alone, free = exposed - set(used), set(score) - exposed - set(used)
    assert all(abs(score[a] - score[b]) > 0.05 for a in alone for b in free)


def test_matched_patients_of_the_study(spark, data_dir):
    rows = Q.compare_matched_patients(spark, data_dir).collect()
    assert rows and len({r.person_id for r in rows}) == len(rows)
    matched = [r for r in rows if r.control_id is not None]
    assert len({r.control_id for r in matched}) == len(matched) > 0
    lake = _lake(spark, data_dir, "compare_matched_patients")
    assert lake.read(spark, lake.curated, "match_balance").count() == 16


def test_studies_share_tables_but_not_results(spark, data_root, scratch):
    from cohortlake.plans import studies
    from cohortlake.sources.tables import BronzeTables

    lake = Lakehouse(scratch)
    rows = studies.run_studies(spark, BronzeTables(f"{data_root}/sf0.01"), lake).toPandas()
    assert set(rows.study) == {"diabetes", "blood_pressure", "cholesterol"}
    assert rows.groupby("person_id").held_out.nunique().max() == 1 and not rows.duplicated(["study", "person_id"]).any()
    readings = lake.read(spark, lake.omop, "measurement").toPandas()
    pressure = readings[readings.measurement_source_value == "8480-6"].groupby("person_id").value_as_number.max()
    own = rows[rows.study == "blood_pressure"].set_index("person_id")
    assert (own.label == (pressure[own.index] >= 130)).all()
    with pytest.raises(ValueError, match="feeds the predictor fasting_glucose"):
        studies.check_outcome(studies.Study("glucose", "1558-6", 100))


def test_shared_predictor_set_agrees_with_the_evaluation(spark, data_dir):
    rows = {(r.outcome, r.variant): r for r in Q.compare_predictor_sets(spark, data_dir).collect()}
    assert len(rows) == 18 and rows["obesity", "with blood pressure"].predictors == 8
    exact = Q.evaluate_obesity_model(spark, data_dir).first()
    assert math.isclose(rows["obesity", "shared"].roc_auc, exact.roc_auc, abs_tol=1e-6)
    assert rows["obesity", "shared"].auc_change == 0
