import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake import queries as Q
from cohortlake.plans import models as M
from cohortlake.spec import DEFAULT_SPEC


@pytest.fixture(scope="module")
def frame(spark, data_root):
    return M.model_frame(Q.study_features(spark, f"{data_root}/sf0.01"), DEFAULT_SPEC).cache()


def _design(pdf, means):
    cols = list(DEFAULT_SPEC.predictors)
    x = np.column_stack([pdf[c].astype(float).fillna(means[c]).to_numpy() for c in cols])
    return np.column_stack([np.ones(len(pdf)), x])


def _newton_binary(x, y, w, iters=100):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (y - p))
        hess = (x * (w * p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(hess, grad)
    return beta


def test_split_is_stable_and_near_a_fifth(spark, frame):
    n = frame.count()
    h = frame.where(F.col("held_out")).count()
    assert abs(h - 0.2 * n) <= max(2, 3 * math.sqrt(0.16 * n))
    again = M.model_frame(frame.repartition(5), DEFAULT_SPEC).select("person_id", "held_out").collect()
    assert {r.person_id: r.held_out for r in again} == {r.person_id: r.held_out for r in frame.collect()}


def test_weights_balance_classes(frame):
    rows = M.class_weights(frame).collect()
    for model in ("obesity", "diabetes", "combined"):
        mine = [r for r in rows if r.model == model]
        totals = [r.n_train * r.weight for r in mine]
        assert max(totals) - min(totals) < 1e-9
        assert abs(sum(totals) - sum(r.n_train for r in mine)) < 1e-6


def test_refuses_leaky_predictors(frame):
    with pytest.raises(ValueError):
        M.training_frame(frame, DEFAULT_SPEC, predictors=["age_years", "max_hba1c"])


# The diabetes classes are separable on these rows (no finite optimum), so only
# the obesity fit has a unique answer to compare with.
@pytest.mark.parametrize("model", [M.OBESITY])
def test_binary_fit_matches_newton(spark, frame, model):
    fm = M.fit_model(frame, model)
    pdf = frame.where(~F.col("held_out")).toPandas()
    x = _design(pdf, fm.means)
    y = pdf[model.target].to_numpy().astype(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    expected = _newton_binary(x, y, w)
    got = {r.term: r.coefficient for r in M.coefficients(spark, fm).collect()}
    terms = ["intercept", *DEFAULT_SPEC.predictors]
    for t, e in zip(terms, expected):
        assert math.isclose(got[t], e, rel_tol=1e-3, abs_tol=1e-4), (t, got[t], e)


def test_multiclass_fit_is_weighted_optimum(spark, frame):
    fm = M.fit_model(frame, M.COMBINED)
    coef = M.coefficients(spark, fm).collect()
    labels = list(fm.labels)
    terms = ["intercept", *DEFAULT_SPEC.predictors]
    b = np.array([[next(r.coefficient for r in coef if r.state == s and r.term == t) for t in terms] for s in labels])
    assert np.allclose(b.sum(axis=0), 0, atol=1e-9)
    pdf = frame.where(~F.col("held_out")).toPandas()
    pdf["state"] = (pdf.label_obese + 2 * pdf.label_diabetes).astype(str)
    x = _design(pdf, fm.means)
    counts = pdf.state.value_counts()
    w = pdf.state.map(lambda s: len(pdf) / (len(counts) * counts[s])).to_numpy()
    z = x @ b.T
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    y = np.column_stack([(pdf.state == s).to_numpy().astype(float) for s in labels])
    grad = (x.T @ (w[:, None] * (y - p))) / w.sum()
    scale = np.abs(x).max(axis=0)
    assert np.abs(grad * scale[:, None]).max() < 1e-3


def test_reloaded_model_scores_identically(spark, frame, scratch):
    fm = M.fit_model(frame, M.DIABETES)
    M.save_model(spark, fm, f"{scratch}/m_diabetes")
    again = M.load_model(spark, f"{scratch}/m_diabetes", M.DIABETES)
    a = {r.person_id: r.predicted_label_diabetes_probs for r in M.score(fm, frame).collect()}
    b = {r.person_id: r.predicted_label_diabetes_probs for r in M.score(again, frame).collect()}
    assert a == b
    for probs in a.values():
        assert [e.label for e in probs] == [0, 1] and abs(sum(e.prob for e in probs) - 1) < 1e-12


def test_single_class_fails_clearly(spark, frame):
    one = frame.withColumn("label_obese", F.lit(0).cast("long"))
    with pytest.raises(ValueError, match="single class"):
        M.fit_model(one, M.OBESITY)


def test_binary_metrics_on_fixed_scores(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.2), (0, 0.1)]
    scored = spark.createDataFrame(
        [(int(y), 1 if s > 0.5 else 0, [(0, 1 - s), (1, s)]) for y, s in rows],
        "label_obese long, predicted_label_obese long, predicted_label_obese_probs array<struct<label:long,prob:double>>",
    )
    r = M._evaluate_binary(spark, M.OBESITY, scored).first()
    for v in (r.precision, r.recall, r.f1_score, r.accuracy):
        assert math.isclose(v, 2 / 3)
    assert math.isclose(r.roc_auc, 7.5 / 9)
    assert math.isclose(r.log_loss, 0.4629, abs_tol=1e-4)


def test_empty_holdout_gives_null_metrics(spark, frame):
    fm = M.fit_model(frame, M.OBESITY)
    none_held = frame.withColumn("held_out", F.lit(False))
    r = M.evaluate(spark, fm, none_held).first()
    assert r.model == "obesity" and r.precision is None and r.roc_auc is None


def test_multiclass_evaluation_shape(spark, frame):
    fm = M.fit_model(frame, M.COMBINED)
    r = M.evaluate(spark, fm, frame).first()
    assert r.model == "combined"
    assert all(0 <= v <= 1 for v in (r.precision, r.recall, r.f1_score, r.accuracy))
    probs = M.score(fm, frame).select("predicted_state_probs").collect()
    assert all(abs(sum(e.prob for e in p[0]) - 1) < 1e-9 for p in probs)


def test_attributions_match_a_direct_computation(spark, frame):
    for model in (M.OBESITY, M.COMBINED):
        fm = M.fit_model(frame, model)
        got = M.global_explain(fm, frame).collect()
        pdf = frame.where(F.col("held_out")).toPandas()
        x = _design(pdf, fm.means)[:, 1:]
        mu = np.array([fm.means[p] for p in DEFAULT_SPEC.predictors])
        for r in got:
            j = list(DEFAULT_SPEC.predictors).index(r.feature)
            assert math.isclose(r.attribution, float(np.mean(np.abs(r.coefficient * (x[:, j] - mu[j])))),
                                rel_tol=1e-9, abs_tol=1e-12)
        states = {getattr(r, "state", None) for r in got}
        assert len(got) == len(DEFAULT_SPEC.predictors) * len(states)


def test_both_structures_are_judged_on_the_same_rows(spark, frame):
    fitted = {m.name: M.fit_model(frame, m) for m in M.MODELS}
    got = {(r["outcome"], r["structure"]): r for r in M.compare_structures(spark, fitted, frame).collect()}
    assert len(got) == 4
    for m in (M.OBESITY, M.DIABETES):
        apart, joint = got[m.name, "separate"], got[m.name, "combined"]
        assert (apart["rows"], apart["positives"]) == (joint["rows"], joint["positives"])
        alone = M.evaluate(spark, fitted[m.name], frame).first()
        for metric in ("roc_auc", "f1_score", "log_loss"):
            assert apart[metric] == pytest.approx(alone[metric])
    states = M.score(fitted["combined"], frame.where("held_out")).toPandas()
    risk = states["predicted_state_probs"].map(lambda p: sum(s["prob"] for s in p if s["label"] in "13"))
    label = states["label_obese"] == 1
    assert got["obesity", "combined"]["log_loss"] == pytest.approx(-np.log(np.where(label, risk, 1 - risk)).mean(), rel=1e-6)
