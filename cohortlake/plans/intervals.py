"""How sure held-out metrics are: intervals from resampled patients.

Every patient enters every resample as often as a Poisson variable with mean 1
says, which is drawn from a hash of the patient's id. Reruns and other cluster
sizes therefore give the same intervals, and all resamples are computed in one
pass over the scored rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.ranks import dealt
from cohortlake.plans import models as M
from cohortlake.sources.tables import Lakehouse

RESAMPLES, CHUNK = 1000, 4096
_SEEDS = (np.arange(RESAMPLES, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# The first column is the sample itself: every patient once.
_WIDTH = RESAMPLES + 1
#: Patient groups: the sexes that each takes in.
GROUPS = {"all": (0, 1), "male": (1,), "not male": (0,)}


def resampled(hashes: np.ndarray) -> np.ndarray:
    """How often each patient enters the sample itself (once) and each resample."""
    x = hashes.astype(np.uint64)[:, None] ^ _SEEDS
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    draws = np.searchsorted(_POISSON, (x >> np.uint64(11)).astype(float) / (1 << 53), "right")
    return np.column_stack([np.ones(len(hashes), np.int64), draws])


def _groups() -> Column:
    """The patient groups that a row belongs to."""
    return F.filter(F.array(*[F.when(F.col("gender_male").isin(*sexes), F.lit(name)) for name, sexes in GROUPS.items()]), lambda g: g.isNotNull())


def _long_form(scored: DataFrame) -> DataFrame:
    """One row per patient, model, patient group and class: its score, and whether the patient belongs to the class."""
    streams = []
    for m in M.MODELS:
        probabilities = F.col("predicted_state_probs" if m.multiclass else f"predicted_{m.target}_probs")
        for label in (("0", "1", "2", "3") if m.multiclass else (1,)):
            score = F.coalesce(M.class_probability(probabilities, label), F.lit(0.0))
            streams.append(F.struct(F.lit(m.name).alias("model"), F.lit(str(label)).alias("label"), score.alias("score"), (F.col(m.target) == label).alias("positive")))
    hashed = F.xxhash64("person_id").alias("hash")
    return scored.select(hashed, _groups().alias("groups"), F.inline(F.array(*streams))).select("hash", F.explode("groups").alias("patients"), "model", "label", "score", "positive")


def _pair_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For one range of scores of each model, group and class: patients in and out of the class, and ordered pairs among them.

    The rows come sorted. Patients with equal scores count as half a pair.
    """
    key, sums, open_ = None, None, None

    def close() -> pd.DataFrame:
        inside, outside, pairs = sums
        return pd.DataFrame([[*key, *[total.astype(float).tobytes() for total in (inside, outside, pairs)]]], columns=["part", "patients", "model", "label", "inside", "outside", "pairs"])

    def settle() -> None:
        inside, outside = open_[1:]
        sums[2] += inside * (sums[1] + outside / 2)
        sums[0] += inside
        sums[1] += outside

    for frame in frames:
        changes = (frame[["patients", "model", "label"]] != frame[["patients", "model", "label"]].shift()).any(axis=1).cumsum()
        for _, run in frame.groupby(changes, sort=False):
            own = (int(run.part.iloc[0]), *run.iloc[0][["patients", "model", "label"]])
            if own != key:
                if key is not None:
                    settle()
                    yield close()
                key, sums, open_ = own, [np.zeros(_WIDTH) for _ in range(3)], (None, np.zeros(_WIDTH), np.zeros(_WIDTH))
            for first in range(0, len(run), CHUNK):
                piece = run.iloc[first : first + CHUNK]
                weights, positive = resampled(piece.hash.to_numpy()), piece.positive.to_numpy()
                score = piece.score.to_numpy()
                starts = np.flatnonzero(np.append(True, np.diff(score) != 0))
                inside = np.add.reduceat(weights * positive[:, None], starts)
                outside = np.add.reduceat(weights * ~positive[:, None], starts)
                if open_[0] == score[0]:
                    inside[0] += open_[1].astype(np.int64)
                    outside[0] += open_[2].astype(np.int64)
                else:
                    settle()
                before = sums[1] + np.cumsum(outside, axis=0) - outside
                sums[2] += (inside * (before + outside / 2))[:-1].sum(0)
                sums[0] += inside[:-1].sum(0)
                sums[1] += outside[:-1].sum(0)
                open_ = (score[-1], inside[-1].astype(float), outside[-1].astype(float))
    if key is not None:
        settle()
        yield close()


def _areas(ranges: pd.DataFrame) -> np.ndarray:
    """ROC AUC of every resample from its score ranges in order; NaN where a class is missing."""
    inside, outside, pairs = np.zeros(_WIDTH), np.zeros(_WIDTH), np.zeros(_WIDTH)
    for row in ranges.sort_values("part").itertuples():
        here = [np.frombuffer(values) for values in (row.inside, row.outside, row.pairs)]
        pairs += here[2] + here[0] * outside
        inside += here[0]
        outside += here[1]
    with np.errstate(invalid="ignore"):
        return pairs / (inside * outside)


def _cells(scored: DataFrame) -> DataFrame:
    """One row per patient, model and group: true and predicted class."""
    models = [F.struct(F.lit(m.name).alias("model"), F.col(m.target).cast("string").alias("truth"),
                       F.col("predicted_state" if m.multiclass else f"predicted_{m.target}").cast("string").alias("guess")) for m in M.MODELS]
    return scored.select(F.xxhash64("person_id").alias("hash"), _groups().alias("groups"), F.inline(F.array(*models))).select("hash", F.explode("groups").alias("patients"), "model", "truth", "guess")


def _cell_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[tuple, np.ndarray] = {}
    for frame in frames:
        for cell, own in frame.groupby(["patients", "model", "truth", "guess"]):
            for first in range(0, len(own), CHUNK):
                counts = resampled(own.hash.to_numpy()[first : first + CHUNK]).sum(0)
                totals[cell] = totals.get(cell, 0) + counts
    yield pd.DataFrame([[*cell, i, int(n)] for cell, counts in totals.items() for i, n in enumerate(counts)], columns=["patients", "model", "truth", "guess", "place", "n"])


def _f1(cells: dict[tuple[str, str], np.ndarray], multiclass: bool) -> np.ndarray:
    """F1 of every resample: of class 1, or the mean over all classes that occur or are predicted; NaN for empty resamples."""
    scores, seen = [], []
    zero = np.zeros(_WIDTH)
    for label in sorted({label for cell in cells for label in cell}) if multiclass else ["1"]:
        true = sum((n for (truth, _), n in cells.items() if truth == label), zero)
        guessed = sum((n for (_, guess), n in cells.items() if guess == label), zero)
        hit = cells.get((label, label), zero)
        scores.append(np.divide(2 * hit, true + guessed, out=np.zeros(_WIDTH), where=true + guessed > 0))
        seen.append((true + guessed > 0) if multiclass else sum(cells.values(), zero) > 0)
    with np.errstate(invalid="ignore"):
        return np.sum(np.array(scores) * seen, axis=0) / np.sum(seen, axis=0)


def metric_intervals(spark: SparkSession, lake: Lakehouse, fitted: dict[str, M.FittedModel], frame: DataFrame) -> DataFrame:
    """ROC AUC and F1 of the three models on held-out patients, with 95% intervals, for all and by sex.

    Intervals are the middle 95% of 1,000 resamples; those in which a metric has
    no value are left out.
    """
    scored = frame.where("held_out")
    for m in M.MODELS:
        scored = M.score(fitted[m.name], scored)
    lake.write(scored, lake.models, "held_out_scores")
    scored = lake.read(spark, lake.models, "held_out_scores")
    order = ["patients", "model", "label", "score"]
    sorted_ = dealt(_long_form(scored), *order).sortWithinPartitions(*order)
    ranges = sorted_.mapInPandas(_pair_counts, "part int, patients string, model string, label string, inside binary, outside binary, pairs binary").toPandas()
    counts = _cells(scored).mapInPandas(_cell_counts, "patients string, model string, truth string, guess string, place int, n long").groupBy(
        "patients", "model", "truth", "guess", "place").agg(F.sum("n").alias("n")).toPandas()
    rows = []
    for m in M.MODELS:
        for patients in GROUPS:
            own = counts[(counts.model == m.name) & (counts.patients == patients)]
            cells = {cell: part.sort_values("place").n.to_numpy(float) for cell, part in own.groupby(["truth", "guess"])}
            size = int(sum(n[0] for n in cells.values()))
            areas = [_areas(part) for _, part in ranges[(ranges.model == m.name) & (ranges.patients == patients)].groupby("label")]
            with np.errstate(invalid="ignore"):
                known = ~np.isnan(areas) if areas else np.zeros((1, _WIDTH), bool)
                area = np.nansum(areas, axis=0) / known.sum(0) if areas else np.full(_WIDTH, np.nan)
            for metric, values in (("roc_auc", area), ("f1_score", _f1(cells, m.multiclass) if cells else np.full(_WIDTH, np.nan))):
                draws = values[1:][~np.isnan(values[1:])]
                low, high = np.quantile(draws, [0.025, 0.975]).tolist() if len(draws) else (None, None)
                value = None if np.isnan(values[0]) else float(values[0])
                rows.append((m.name, patients, metric, size, value, low, high))
    return spark.createDataFrame(rows, "model string, patients string, metric string, rows long, value double, lower double, upper double")
