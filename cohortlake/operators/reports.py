"""Risk reports over per-person predictions and model metrics.

Both risk reports classify each person by the first matching rule on the
unrounded risks (a NULL risk is never high); rounding happens only for display.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import round_half_away
from cohortlake.operators.quality import cohort_summary


def _first_match(ob: Column, di: Column, t: float, labels: tuple[str, str, str, str]) -> Column:
    ob_hi = F.coalesce(ob >= F.lit(t), F.lit(False))
    di_hi = F.coalesce(di >= F.lit(t), F.lit(False))
    return (
        F.when(ob_hi & di_hi, labels[0])
        .when(ob_hi, labels[1])
        .when(di_hi, labels[2])
        .otherwise(labels[3])
    )


FLAGS = ("BOTH - high priority", "Obesity risk", "Diabetes risk", "Lower risk")
GROUPS = ("1. Both high", "2. Obesity high", "3. Diabetes high", "4. Neither high")


def top_risk(predictions: DataFrame, k: int = 20, high: float = 0.5) -> DataFrame:
    """The ``k`` people with the highest rounded mean risk, with a priority flag.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of ``k`` rows per partition, so nothing but ``k`` rows per task moves.
    """
    ob, di = F.col("obesity_risk"), F.col("diabetes_risk")
    return (
        predictions.select(
            "person_id",
            round_half_away(ob, 3).alias("obesity_risk"),
            round_half_away(di, 3).alias("diabetes_risk"),
            round_half_away((ob + di) / F.lit(2.0), 3).alias("combined_risk"),
            _first_match(ob, di, high, FLAGS).alias("flag"),
        )
        .orderBy(F.col("combined_risk").desc_nulls_last(), F.col("person_id"))
        .limit(k)
    )


def risk_distribution(predictions: DataFrame, high: float = 0.5) -> DataFrame:
    """Patients and mean risks (3 decimals) per risk group, groups in order."""
    ob, di = F.col("obesity_risk"), F.col("diabetes_risk")
    return (
        predictions.groupBy(_first_match(ob, di, high, GROUPS).alias("risk_group"))
        .agg(
            F.count(F.lit(1)).alias("patients"),
            round_half_away(F.avg(ob), 3).alias("avg_ob"),
            round_half_away(F.avg(di), 3).alias("avg_di"),
        )
        .orderBy("risk_group")
    )


def model_scorecard(metrics: DataFrame) -> DataFrame:
    """ROC AUC and F1 (3 decimals) per model, ordered by model name."""
    return metrics.select(
        "model",
        round_half_away(F.col("roc_auc"), 3).alias("roc_auc"),
        round_half_away(F.col("f1_score"), 3).alias("f1"),
    ).orderBy("model")


def _figures(report: str, rows: DataFrame, item: Column, measures: list[str], flag: Column | None = None) -> DataFrame:
    """The named measures of each row as ``(report, item, measure, value, flag)``."""
    values = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("v")
    mark = F.lit(None).cast("string") if flag is None else flag
    return rows.select(F.lit(report).alias("report"), item.alias("item"), mark.alias("flag"), values).select(
        "report", "item", "v.measure", "v.value", "flag")


def saved_study(predictions: DataFrame, metrics: DataFrame, attributions: DataFrame, features: DataFrame,
                high: float = 0.5) -> DataFrame:
    """All reports of a finished study as one long table: highest risks, groups, scores, cohort and drivers."""
    drivers = attributions.select(
        F.lit("drivers").alias("report"), F.col("model").alias("item"), F.col("feature").alias("measure"),
        F.col("attribution").alias("value"), F.lit(None).cast("string").alias("flag"))
    parts = [
        _figures("top_risk", top_risk(predictions, high=high), F.col("person_id"),
                 ["obesity_risk", "diabetes_risk", "combined_risk"], F.col("flag")),
        _figures("risk_distribution", risk_distribution(predictions, high), F.col("risk_group"),
                 ["patients", "avg_ob", "avg_di"]),
        _figures("model_scorecard", model_scorecard(metrics), F.col("model"), ["roc_auc", "f1"]),
        _figures("cohort_summary", cohort_summary(features), F.lit("cohort"),
                 ["cohort_size", "avg_age", "obese", "diabetic", "prediabetic"]),
        drivers,
    ]
    return reduce(DataFrame.unionByName, parts)
