"""Risks that match how often an outcome occurs.

Class weights make the models tell classes apart but inflate their
probabilities. A calibration maps a model's risk to the share of patients with
the outcome at that risk: the non-decreasing function nearest to the labels of
the training rows, each scored by a model that has not seen it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.plans import models as M
from cohortlake.sources.tables import Lakehouse
from cohortlake.spec import DEFAULT_SPEC, StudySpec


def fold_of(person_id: Column, folds: int) -> Column:
    """The fold of a person, which depends on the id alone."""
    return F.pmod(F.xxhash64(F.lit("fold"), person_id), F.lit(folds))


def _risk(m: M.ModelDef) -> Column:
    return M.class_probability(F.col(f"predicted_{m.target}_probs"), 1)


def out_of_fold_risks(frame: DataFrame, m: M.ModelDef, spec: StudySpec = DEFAULT_SPEC, folds: int = 5) -> DataFrame:
    """``(label, risk)`` of all training rows, each scored by a model fitted on the other folds."""
    parts = []
    for fold in range(folds):
        own = ~F.col("held_out") & (fold_of(F.col("person_id"), folds) == fold)
        fitted = M.fit_model(frame.withColumn("held_out", F.col("held_out") | own), m, spec)
        parts.append(M.score(fitted, frame.where(own)).select(F.col(m.target).cast("double").alias("label"), _risk(m).alias("risk")))
    return reduce(DataFrame.unionByName, parts)


def fit_calibration(risks: DataFrame) -> IsotonicRegressionModel:
    """The isotonic regression of the labels on the risks. Equal risks count as one point first, so few rows are sorted."""
    points = risks.groupBy("risk").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="risk", labelCol="label", weightCol="weight", predictionCol="calibrated_risk").fit(points)


def calibrate(calibration: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """``scored`` with ``calibrated_risk`` for its ``risk``."""
    on = scored.withColumn("__risk", array_to_vector(F.array("risk")))
    return calibration.setFeaturesCol("__risk").transform(on).drop("__risk")


def by_tenths(calibrated: DataFrame) -> DataFrame:
    """Mean calibrated risk and observed share per tenth of held-out patients, by rising risk; equal risks stay together."""
    held = calibrated.where("held_out")
    tenths = held.groupBy("outcome").agg(F.percentile_approx("risk", [i / 10 for i in range(1, 10)], 10000).alias("borders"))
    tenth = F.size(F.filter("borders", lambda b: b < F.col("risk"))) + 1
    return held.join(tenths, "outcome").groupBy("outcome", tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("patients"), F.avg("calibrated_risk").alias("mean_risk"), F.avg("label").alias("observed_share"))


def calibrate_risks(spark: SparkSession, lake: Lakehouse, frame: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Fit the obesity and diabetes models and their calibrations; each patient's risk before and after calibration.

    ``frame`` is a stored model frame. Calibrations are saved beside their
    models, and the comparison by tenths as ``calibration``. An outcome that
    some fit would see one class of only has NULL risks.
    """
    parts = []
    for m in (M.OBESITY, M.DIABETES):
        try:
            lake.write(out_of_fold_risks(frame, m, spec), lake.models, f"{m.name}_out_of_fold")
            fitted = M.fit_model(frame, m, spec)
        except M.SingleClassError:
            missing = F.lit(None).cast("double")
            scored = frame.select("*", missing.alias("risk"), missing.alias("calibrated_risk"))
        else:
            path = lake.path(lake.models, m.saved_name)
            M.save_model(spark, fitted, path)
            calibration = fit_calibration(lake.read(spark, lake.models, f"{m.name}_out_of_fold"))
            calibration.write().overwrite().save(f"{path}_calibration")
            scored = calibrate(calibration, M.score(fitted, frame).withColumn("risk", _risk(m)))
        parts.append(scored.select("person_id", F.lit(m.name).alias("outcome"), "held_out", F.col(m.target).alias("label"), "risk", "calibrated_risk"))
    lake.write(reduce(DataFrame.unionByName, parts), lake.models, "calibrated_risks")
    calibrated = lake.read(spark, lake.models, "calibrated_risks")
    lake.write(by_tenths(calibrated).coalesce(1), lake.models, "calibration")
    return calibrated
