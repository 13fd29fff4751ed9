"""Missing predictors filled from a patient's other predictors.

Each column with gaps is regressed on the other predictors, in turn and in
several rounds, and its gaps take the regression's predictions. All of this is
linear for patients with the same gaps. So the sums and products of each such
group, taken in one pass over the training rows, stand in for its rows, and the
rounds run on these small matrices alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.plans.models import imputation_means
from cohortlake.sources.tables import Lakehouse
from cohortlake.spec import DEFAULT_SPEC, StudySpec

FILLED = ("weight_kg", "height_cm", "fasting_glucose")


def _gaps(columns) -> Column:
    """Which of the columns are NULL, as a number with one bit each."""
    return sum((F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))


@dataclass
class Imputer:
    """For each set of gaps, the weights of the intercept and the predictors in every filled column."""

    predictors: tuple[str, ...]
    columns: tuple[str, ...]
    weights: dict[int, np.ndarray]

    def fill(self, rows: DataFrame) -> DataFrame:
        """``rows`` with all gaps in the columns filled, and ``filled``, their number. Other predictors have no gaps."""
        gaps = _gaps(self.columns)
        known = [F.lit(1.0), *[F.coalesce(F.col(p).cast("double"), F.lit(0.0)) for p in self.predictors]]
        out = {"filled": sum((F.col(c).isNull().cast("long") for c in self.columns), F.lit(0).cast("long"))}
        for i, column in enumerate(self.columns):
            value = F.col(column)
            for pattern, weights in self.weights.items():
                if pattern >> i & 1:
                    value = F.when(gaps == pattern, sum((F.lit(float(w)) * x for w, x in zip(weights[i], known)), F.lit(0.0))).otherwise(value)
            out[column] = value
        return rows.withColumns(out)

    def table(self, spark: SparkSession) -> DataFrame:
        """The weights as rows, to be stored."""
        rows = [(pattern, column, term, float(weight)) for pattern, weights in self.weights.items() for i, column in enumerate(self.columns)
                if pattern >> i & 1 for term, weight in zip(("intercept", *self.predictors), weights[i])]
        return spark.createDataFrame(rows, "gaps int, column string, term string, weight double")

    @classmethod
    def load(cls, stored: DataFrame, predictors: tuple[str, ...], columns: tuple[str, ...] = FILLED) -> Imputer:
        """The imputer whose :meth:`table` was stored."""
        terms, weights = ("intercept", *predictors), {}
        for row in stored.collect():
            own = weights.setdefault(row["gaps"], np.zeros((len(columns), len(terms))))
            own[columns.index(row["column"]), terms.index(row["term"])] = row["weight"]
        return cls(predictors, columns, weights)


def fit_imputer(frame: DataFrame, spec: StudySpec = DEFAULT_SPEC, columns: tuple[str, ...] = FILLED, rounds: int = 10) -> Imputer:
    """Regressions for the gaps in ``columns``, from the frame's training rows.

    Gaps start as the training means. Predictors are centred and scaled first,
    which changes nothing but the rounding.
    """
    predictors = tuple(spec.predictors)
    train = frame.where(~F.col("held_out"))
    means = {row["predictor"]: row["fill_value"] for row in imputation_means(frame, spec).collect()}
    spread = train.agg(*[F.stddev_pop(F.col(p).cast("double")).alias(p) for p in predictors]).first()
    centre, scale = np.array([means[p] for p in predictors]), np.array([spread[p] or 1.0 for p in predictors])
    # A gap counts as 0, the mean, until a regression fills it.
    z = [F.lit(1.0), *[F.coalesce((F.col(p).cast("double") - F.lit(float(c))) / F.lit(float(s)), F.lit(0.0)) for p, c, s in zip(predictors, centre, scale)]]
    size = len(z)
    products = [F.sum(z[i] * z[j]).alias(f"m{i}_{j}") for i in range(size) for j in range(i, size)]
    moments = {}
    for row in train.groupBy(_gaps(columns).alias("gaps")).agg(*products).collect():
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = row[1:]
        moments[row["gaps"]] = upper + np.triu(upper, 1).T
    places = [1 + predictors.index(c) for c in columns]
    # For each set of gaps, how the filled row follows from the known values.
    filled = {pattern: np.eye(size) for pattern in range(1 << len(columns))}
    for _ in range(rounds):
        for bit, place in enumerate(places):
            others = [i for i in range(size) if i != place]
            whole = sum((filled[p] @ m @ filled[p].T for p, m in moments.items() if not p >> bit & 1), np.zeros((size, size)))
            slope = np.linalg.lstsq(whole[np.ix_(others, others)], whole[others, place], rcond=None)[0]
            for pattern, maps in filled.items():
                if pattern >> bit & 1:
                    maps[place] = slope @ maps[others]
    weights = {}
    for pattern, maps in filled.items():
        if pattern:
            rows = maps[places] * scale[np.array(places) - 1][:, None]
            slopes = rows[:, 1:] / scale
            # A gap adds nothing itself, so its mean must not enter the intercept.
            present = np.array([not any(pattern >> b & 1 and p == place - 1 for b, place in enumerate(places)) for p in range(size - 1)])
            slopes = slopes * present
            weights[pattern] = np.column_stack([rows[:, 0] + centre[np.array(places) - 1] - slopes @ centre, slopes])
    return Imputer(predictors, columns, weights)


def impute_by_regression(spark: SparkSession, lake: Lakehouse, frame: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Every patient with the gaps filled; the regressions and their error are stored.

    The error comes from a tenth of the recorded values, hidden by a hash of the
    person, on which the regressions and the plain means are compared.
    """
    imputer = fit_imputer(frame, spec)
    lake.write(imputer.table(spark).coalesce(1), lake.models, "imputation")
    hide = {c: F.pmod(F.xxhash64(F.lit(c), "person_id"), F.lit(10)) == 0 for c in FILLED}
    hidden = frame.select("*", *[F.when(hide[c], F.col(c)).alias(f"true_{c}") for c in FILLED]).withColumns(
        {c: F.when(~hide[c], F.col(c)) for c in FILLED})
    means = {row["predictor"]: row["fill_value"] for row in imputation_means(hidden, spec).collect()}
    guesses = fit_imputer(hidden, spec).fill(hidden)

    def error(guess: Column, column: str) -> Column:
        return F.sqrt(F.avg(F.pow(guess - F.col(f"true_{column}"), 2)))

    compared = [F.struct(F.lit(c).alias("column"), error(F.col(c), c).alias("regression_error"), error(F.lit(means[c]), c).alias("mean_error")) for c in FILLED]
    lake.write(guesses.agg(F.array(*compared).alias("e")).select(F.inline("e")).coalesce(1), lake.models, "imputation_error")
    return imputer.fill(frame).select("person_id", "held_out", *FILLED, "filled")
