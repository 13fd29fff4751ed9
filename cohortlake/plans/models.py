"""Class-weighted logistic regression models of obesity, diabetes and their combined state.

All three models share six predictors and one repeatable holdout split. A
fitted model is a ``PipelineModel`` whose first stage replaces NULL
predictors with the training means (so a reloaded model scores exactly like
the fitted one), followed by a ``VectorAssembler`` and MLlib's
``LogisticRegression`` (binomial or multinomial, no penalty). Only aggregates
bounded by the number of classes or predictors ever reach the Spark driver.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators.cohort import state_column
from cohortlake.spec import DEFAULT_SPEC, StudySpec


@dataclass(frozen=True)
class ModelDef:
    """One of the study's models: its name, target column and kind."""

    name: str
    target: str
    multiclass: bool

    @property
    def saved_name(self) -> str:
        return f"m_{self.name}"


OBESITY = ModelDef("obesity", "label_obese", False)
DIABETES = ModelDef("diabetes", "label_diabetes", False)
COMBINED = ModelDef("combined", "state", True)
MODELS = (OBESITY, DIABETES, COMBINED)
MODELS_BY_NAME = {m.name: m for m in MODELS}

ROWS_PER_PARTITION = 200_000

# Columns that must never be predictors: ids, labels and label sources.
_FORBIDDEN = {"person_id", "label_obese", "label_diabetes", "label_prediabetes", "state",
              "max_bmi_pct", "max_hba1c"}

METRIC_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("log_loss", T.DoubleType()),
])


def check_predictors(predictors) -> tuple[str, ...]:
    """Refuse predictor lists that leak an id, a label or a label source."""
    bad = sorted(set(predictors) & _FORBIDDEN)
    if bad:
        raise ValueError(f"predictors must not include ids, labels or label sources: {bad}")
    return tuple(predictors)


def holdout_flag(person_id: Column, spec: StudySpec = DEFAULT_SPEC) -> Column:
    """True for held-out rows: first 8 hex digits of md5('<seed>:<id>') mod 100 below the fraction.

    Depends only on the id and the seed, so reruns, repartitioning and added
    rows never move a person between training and evaluation.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{spec.holdout_seed}:"), person_id)), 1, 8), 16, 10)
    return (h.cast("long") % F.lit(100)) < F.lit(int(round(spec.holdout_fraction * 100)))


def holdout_split(features: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    return features.select("person_id", holdout_flag(F.col("person_id"), spec).alias("held_out"))


def training_frame(features: DataFrame, spec: StudySpec = DEFAULT_SPEC, predictors=None) -> DataFrame:
    """person_id, the predictors (NULLs kept) and the three targets; nothing else."""
    preds = check_predictors(predictors if predictors is not None else spec.predictors)
    return features.select("person_id", *preds, "label_obese", "label_diabetes", state_column().alias("state"))


def model_frame(features: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """The training frame plus the shared held-out flag."""
    return training_frame(features, spec).withColumn("held_out", holdout_flag(F.col("person_id"), spec))


def _target_text(m: ModelDef) -> Column:
    return F.col(m.target).cast("string")


def class_weights(frame: DataFrame) -> DataFrame:
    """Per (model, class) present in training: n_train and weight N / (K * n_train)."""
    train = frame.where(~F.col("held_out"))
    parts = [
        train.groupBy(_target_text(m).alias("class")).agg(F.count(F.lit(1)).alias("n_train"))
        .withColumn("model", F.lit(m.name))
        for m in MODELS
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per_model = counts.groupBy("model").agg(F.sum("n_train").alias("N"), F.count(F.lit(1)).alias("K"))
    # Both sides hold at most one row per model and class.
    return counts.join(F.broadcast(per_model), "model").select(
        "model", "class", F.col("n_train").cast("long").alias("n_train"),
        (F.col("N").cast("double") / (F.col("K") * F.col("n_train"))).alias("weight"),
    )


def imputation_means(frame: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Training mean of each predictor (0 when all NULL), as (predictor, fill_value)."""
    train = frame.where(~F.col("held_out"))
    means = train.agg(*[F.avg(F.col(p).cast("double")).alias(p) for p in spec.predictors])
    return means.select(
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("predictor"), F.coalesce(F.col(p), F.lit(0.0)).alias("fill_value"))
            for p in spec.predictors
        ])).alias("r")
    ).select("r.*")


def _collect_means(frame: DataFrame, spec: StudySpec) -> dict[str, float]:
    return {r["predictor"]: float(r["fill_value"]) for r in imputation_means(frame, spec).collect()}


def _class_counts(frame: DataFrame, m: ModelDef) -> dict[str, int]:
    rows = frame.where(~F.col("held_out")).groupBy(_target_text(m).alias("c")).count().collect()
    return {r["c"]: int(r["count"]) for r in rows if r["c"] is not None}


def _cols(m: ModelDef) -> dict[str, str]:
    n = m.name
    return {"x": f"__x_{n}", "raw": f"__raw_{n}", "prob": f"__p_{n}", "pred": f"__pred_{n}",
            "label": f"__y_{n}", "state": f"__state_{n}"}


def _imputer(m: ModelDef, means: dict[str, float], predictors) -> SQLTransformer:
    fills = ", ".join(
        f"coalesce(CAST({p} AS DOUBLE), CAST({means[p]!r} AS DOUBLE)) AS __{m.name}_{p}" for p in predictors
    )
    return SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")


class SingleClassError(ValueError):
    """The training rows hold fewer than two classes, so there is nothing to tell apart."""


@dataclass
class FittedModel:
    """A fitted or reloaded pipeline with what scoring and reporting need."""

    model: ModelDef
    pipeline: PipelineModel
    predictors: tuple[str, ...]
    labels: tuple[str, ...]
    means: dict

    @property
    def lr(self):
        return self.pipeline.stages[2]


def fit_model(frame: DataFrame, m: ModelDef, spec: StudySpec = DEFAULT_SPEC) -> FittedModel:
    """Fit one class-weighted logistic regression on the frame's training rows."""
    counts = _class_counts(frame, m)
    if len(counts) < 2:
        raise SingleClassError(
            f"the {m.name} model cannot be trained: its training rows hold a single class {sorted(counts)}"
        )
    n, k = sum(counts.values()), len(counts)
    labels = tuple(sorted(counts))
    means = _collect_means(frame, spec)
    c = _cols(m)
    # Class weight N / (K * n_class) as a literal lookup over at most four classes.
    weight = F.create_map(*[x for cls, cnt in counts.items() for x in (F.lit(cls), F.lit(n / (k * cnt)))])[
        _target_text(m)]
    train = frame.where(~F.col("held_out")).withColumn("__w", weight)
    if m.multiclass:
        indexer = StringIndexer(inputCol=m.target, outputCol=c["label"], stringOrderType="alphabetAsc")
        train = indexer.fit(train).transform(train)
    else:
        train = train.withColumn(c["label"], F.col(m.target).cast("double"))
    # Each optimizer iteration is a job over every partition of the training
    # rows, so size the partitions to the data (about ROWS_PER_PARTITION each;
    # coalesce never raises the partition count).
    train = train.coalesce(max(1, -(-n // ROWS_PER_PARTITION)))
    lr = LogisticRegression(
        featuresCol=c["x"], labelCol=c["label"], weightCol="__w", predictionCol=c["pred"],
        probabilityCol=c["prob"], rawPredictionCol=c["raw"],
        family="multinomial" if m.multiclass else "binomial",
        regParam=spec.reg_param, elasticNetParam=0.0, maxIter=spec.max_iter, tol=spec.tol,
        standardization=True, fitIntercept=True,
    )
    stages = [
        _imputer(m, means, spec.predictors),
        VectorAssembler(inputCols=[f"__{m.name}_{p}" for p in spec.predictors], outputCol=c["x"]),
        lr,
    ]
    if m.multiclass:
        stages.append(IndexToString(inputCol=c["pred"], outputCol=c["state"], labels=list(labels)))
    fitted = Pipeline(stages=stages).fit(train)
    if fitted.stages[2].summary.totalIterations >= spec.max_iter:
        warnings.warn(f"the {m.name} model stopped after {spec.max_iter} iterations, before it converged", stacklevel=2)
    return FittedModel(m, fitted, tuple(spec.predictors), labels, means)


def save_model(spark: SparkSession, fm: FittedModel, path: str) -> None:
    """Replace the model saved at ``path``; its imputation means go beside it."""
    fm.pipeline.write().overwrite().save(path)
    means = spark.createDataFrame(sorted(fm.means.items()), "predictor string, fill_value double")
    means.coalesce(1).write.mode("overwrite").parquet(path + "_means")


def load_model(spark: SparkSession, path: str, m: ModelDef, spec: StudySpec = DEFAULT_SPEC) -> FittedModel:
    """Load a saved model and the imputation means it was fitted with."""
    pm = PipelineModel.load(path)
    labels = tuple(pm.stages[3].getLabels()) if m.multiclass else ("0", "1")
    means = {r["predictor"]: float(r["fill_value"]) for r in spark.read.parquet(path + "_means").collect()}
    return FittedModel(m, pm, tuple(spec.predictors), labels, means)


def coefficients(spark: SparkSession, fm: FittedModel) -> DataFrame:
    """Fitted coefficients: (term, coefficient), or (state, term, coefficient) centred per term."""
    lr = fm.lr
    terms = ["intercept", *fm.predictors]
    if not fm.model.multiclass:
        vals = [float(lr.intercept), *[float(x) for x in lr.coefficients.toArray()]]
        return spark.createDataFrame(list(zip(terms, vals)), "term string, coefficient double")
    mat = lr.coefficientMatrix.toArray()
    icp = lr.interceptVector.toArray()
    k = len(fm.labels)
    rows = []
    for j, term in enumerate(terms):
        col = [float(icp[s]) if j == 0 else float(mat[s][j - 1]) for s in range(k)]
        mean = sum(col) / k
        rows.extend((fm.labels[s], term, col[s] - mean) for s in range(k))
    return spark.createDataFrame(rows, "state string, term string, coefficient double")


def score(fm: FittedModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``predicted_<target>`` and ``predicted_<target>_probs``.

    Binary: probs are (label 0, label 1) as longs and the prediction is 1 when
    P(1) > 0.5. Multiclass: one (state, prob) per training state in ascending
    order and the most probable state.
    """
    c = _cols(fm.model)
    out = fm.pipeline.transform(df)
    p = vector_to_array(F.col(c["prob"]))
    keep = [F.col(x) for x in df.columns]
    if fm.model.multiclass:
        probs = F.array(*[F.struct(F.lit(l).alias("label"), p[i].alias("prob")) for i, l in enumerate(fm.labels)])
        pred = F.col(c["state"])
        pred_name = "predicted_state"
    else:
        probs = F.array(*[F.struct(F.lit(i).cast("long").alias("label"), p[i].alias("prob")) for i in (0, 1)])
        pred = F.when(p[1] > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).cast("long")
        pred_name = f"predicted_{fm.model.target}"
    return out.select(*keep, pred.alias(pred_name), probs.alias(f"{pred_name}_probs"))


def class_probability(probs: Column, label) -> Column:
    """Probability of one class chosen by label value (not position); NULL if absent."""
    return F.get(F.filter(probs, lambda e: e.getField("label") == F.lit(label)), 0).getField("prob")


def _auc(scored: DataFrame, score_col: str, label_col: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))


def evaluate(spark: SparkSession, fm: FittedModel, frame: DataFrame) -> DataFrame:
    """Held-out metrics of one model as a one-row DataFrame (all NULL with no held-out rows).

    The scored held-out rows feed several aggregations, so they are persisted
    for the duration (lost blocks are recomputed from lineage).
    """
    scored = score(fm, frame.where(F.col("held_out"))).persist()
    try:
        if not fm.model.multiclass:
            out = _evaluate_binary(spark, fm.model, scored)
        else:
            out = _evaluate_multiclass(spark, fm, scored)
        return spark.createDataFrame(out.collect(), METRIC_SCHEMA)
    finally:
        scored.unpersist()


def binary_metrics(scored: DataFrame, label: Column, risk: Column, other: Column) -> dict:
    """Metrics of one binary outcome over all rows; those without a defined value are None.

    ``risk`` is the probability of label 1 and ``other`` that of label 0, given
    apart because ``1 - risk`` loses digits near 1.
    """
    rows = scored.select(label.cast("double").alias("__y"), risk.alias("__risk"), other.alias("__other"))
    chosen, positive = F.col("__risk") > F.lit(0.5), F.col("__y") == 1
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(chosen & positive).alias("tp"),
        F.count_if(chosen & ~positive).alias("fp"),
        F.count_if(~chosen & positive).alias("fn"),
        F.avg(_log_loss(F.when(positive, F.col("__risk")).otherwise(F.col("__other")))).alias("log_loss"),
    ).first()
    n, tp, fp, fn = s["n"], s["tp"], s["fp"], s["fn"]
    out = {"rows": n, "positives": tp + fn}
    if n == 0:
        return out | dict.fromkeys(METRIC_SCHEMA.names[1:])
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    return out | {
        "precision": precision,
        "recall": recall,
        "f1_score": 2 * precision * recall / (precision + recall) if precision + recall else 0.0,
        "accuracy": (n - fp - fn) / n,
        "roc_auc": _auc(rows, "__risk", "__y") if 0 < tp + fn < n else None,
        "log_loss": _finite(s["log_loss"]),
    }


def _evaluate_binary(spark: SparkSession, m: ModelDef, scored: DataFrame) -> DataFrame:
    probs = F.col(f"predicted_{m.target}_probs")
    found = binary_metrics(scored, F.col(m.target), class_probability(probs, 1), class_probability(probs, 0))
    return spark.createDataFrame([(m.name, *[found[c] for c in METRIC_SCHEMA.names[1:]])], METRIC_SCHEMA)


def _log_loss(probability: Column) -> Column:
    """Negative logarithm of the true class's probability: infinite where the model excluded it."""
    return F.when(probability <= 0, F.lit(float("inf"))).otherwise(-F.ln(probability))


def _finite(x):
    return None if x is None else float(x)


def _evaluate_multiclass(spark: SparkSession, fm: FittedModel, scored: DataFrame) -> DataFrame:
    m = fm.model
    y = F.col(m.target)
    probs = F.col("predicted_state_probs")
    pred = F.col("predicted_state")
    # The confusion matrix has at most (states x states) cells.
    cells = scored.groupBy(y.alias("t"), pred.alias("p")).count().collect()
    n = sum(r["count"] for r in cells)
    if n == 0:
        return spark.createDataFrame([(m.name, None, None, None, None, None, None)], METRIC_SCHEMA)
    states = sorted({r["t"] for r in cells} | {r["p"] for r in cells})
    precs, recs, f1s = [], [], []
    for s_ in states:
        tp = sum(r["count"] for r in cells if r["t"] == s_ and r["p"] == s_)
        fp = sum(r["count"] for r in cells if r["t"] != s_ and r["p"] == s_)
        fn = sum(r["count"] for r in cells if r["t"] == s_ and r["p"] != s_)
        pr = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        precs.append(pr)
        recs.append(rc)
        f1s.append(2 * pr * rc / (pr + rc) if pr + rc else 0.0)
    accuracy = sum(r["count"] for r in cells if r["t"] == r["p"]) / n
    true_counts = {}
    for r in cells:
        true_counts[r["t"]] = true_counts.get(r["t"], 0) + r["count"]
    aucs = []
    for s_ in sorted(true_counts):
        pos = true_counts.get(s_, 0)
        if 0 < pos < n:
            one = scored.select(
                F.coalesce(class_probability(probs, s_), F.lit(0.0)).alias("__score"),
                F.when(y == s_, 1.0).otherwise(0.0).alias("__y"),
            )
            aucs.append(_auc(one, "__score", "__y"))
    p_true = class_probability(probs, y)
    ll = scored.where(y.isin(*fm.labels)).agg(F.avg(_log_loss(p_true)).alias("ll")).first()["ll"]
    return spark.createDataFrame(
        [(m.name, sum(precs) / len(precs), sum(recs) / len(recs), sum(f1s) / len(f1s), float(accuracy),
          (sum(aucs) / len(aucs)) if aucs else None, _finite(ll))],
        METRIC_SCHEMA,
    )


#: The combined states that include each outcome, beside the binary model of that outcome.
STATES_WITH = ((OBESITY, ("1", "3")), (DIABETES, ("2", "3")))


def compare_structures(spark: SparkSession, fitted: dict[str, FittedModel], frame: DataFrame) -> DataFrame:
    """Two binary models against one four-state model, on the same held-out rows and outcomes.

    The four-state model's risk of an outcome is the sum over the states that
    include it. Returns one row per outcome and structure.
    """
    scored = frame.where(F.col("held_out"))
    for m in MODELS:
        scored = score(fitted[m.name], scored)
    scored = scored.persist()
    states = F.col("predicted_state_probs")

    def total(wanted) -> Column:
        parts = F.filter(states, lambda s: wanted(s["label"]))
        return F.aggregate(parts, F.lit(0.0), lambda sum_, s: sum_ + s["prob"])

    rows = []
    try:
        for m, within in STATES_WITH:
            own = F.col(f"predicted_{m.target}_probs")
            risks = {
                "separate": (class_probability(own, 1), class_probability(own, 0)),
                "combined": (total(lambda s, w=within: s.isin(*w)), total(lambda s, w=within: ~s.isin(*w))),
            }
            for structure, (risk, other) in risks.items():
                found = binary_metrics(scored, F.col(m.target), risk, other)
                rows.append((m.name, structure, *[found[c] for c in ("rows", "positives", "roc_auc", "f1_score", "log_loss")]))
    finally:
        scored.unpersist()
    return spark.createDataFrame(rows, "outcome string, structure string, rows long, positives long, "
                                       "roc_auc double, f1_score double, log_loss double")


def global_explain(fm: FittedModel, frame: DataFrame) -> DataFrame:
    """Mean absolute linear SHAP value of each predictor on held-out rows, in log-odds.

    For a logistic model the SHAP value of feature j is ``beta_j * (x_j - mean_j)``
    with the training mean as baseline; its mean magnitude ranks predictors.
    The four-state model gets one ranking per state, from that state's
    (centred) coefficients, with a ``state`` column first.
    """
    held = fm.pipeline.stages[0].transform(frame.where(F.col("held_out")))
    imputed = {p: F.col(f"__{fm.model.name}_{p}") for p in fm.predictors}
    if fm.model.multiclass:
        mat = fm.lr.coefficientMatrix.toArray()
        k = len(fm.labels)
        betas = {
            s: [float(mat[i][j]) - sum(float(mat[r][j]) for r in range(k)) / k for j in range(len(fm.predictors))]
            for i, s in enumerate(fm.labels)
        }
    else:
        betas = {None: [float(x) for x in fm.lr.coefficients.toArray()]}
    aggs, rows = [], []
    for n, (state, beta) in enumerate(betas.items()):
        for j, (p, b) in enumerate(zip(fm.predictors, beta)):
            name = f"__a{n}_{j}"
            aggs.append(F.avg(F.abs(F.lit(b) * (imputed[p] - F.lit(fm.means[p])))).alias(name))
            fields = [F.lit(p).alias("feature"), F.lit(b).alias("coefficient"), F.col(name).alias("attribution")]
            if state is not None:
                fields.insert(0, F.lit(state).alias("state"))
            rows.append(F.struct(*fields))
    order = [F.col("attribution").desc_nulls_last(), "feature"]
    if fm.model.multiclass:
        order.insert(0, "state")
    return held.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*").orderBy(*order)
