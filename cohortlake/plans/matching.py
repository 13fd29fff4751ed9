"""Patients who were given a drug, each beside a similar patient who was not.

Patients are similar when their propensities, the modelled probabilities of
being given the drug, differ by no more than a caliper. Propensities are cut
into ranges and both sides of a range are paired by rank, so no pairs are ever
tried out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.ranks import dealt, ranked
from cohortlake.sources.tables import Lakehouse
from cohortlake.spec import DEFAULT_SPEC, StudySpec

LABELS = ("label_obese", "label_diabetes")
#: Ranges in the first turn for each caliper, so that most pairs are much nearer than the caliper.
FINE = 64


def with_propensity(frame: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """``frame`` with ``propensity``, the probability of ``exposed`` by plain logistic regression on the predictors.

    Missing predictors take their mean over all rows (0 if there is none). The
    propensity is NULL where all or no rows are exposed.
    """
    means = frame.agg(F.count_if("exposed").alias("exposed"), F.count(F.lit(1)).alias("rows"), *[F.avg(F.col(p).cast("double")).alias(p) for p in spec.predictors]).first()
    if means["exposed"] in (0, means["rows"]):
        return frame.withColumn("propensity", F.lit(None).cast("double"))
    filled = frame.select("*", *[F.coalesce(F.col(p).cast("double"), F.lit(means[p] or 0.0)).alias(f"__{p}") for p in spec.predictors], F.col("exposed").cast("double").alias("__y"))
    assembled = VectorAssembler(inputCols=[f"__{p}" for p in spec.predictors], outputCol="__x").transform(filled)
    model = LogisticRegression(featuresCol="__x", labelCol="__y", probabilityCol="__p", rawPredictionCol="__r", predictionCol="__c",
                               maxIter=spec.max_iter, tol=spec.tol).fit(assembled)
    return model.transform(assembled).select(*frame.columns, vector_to_array("__p")[1].alias("propensity"))


def match(spark: SparkSession, lake: Lakehouse, rows: DataFrame, caliper: float = 0.05) -> DataFrame:
    """``(person_id, control_id)`` pairs of exposed rows and others whose ``propensity`` differs by at most ``caliper``.

    Nobody is used twice, and nobody stays alone while an unused partner is near
    enough. Four turns see to that. The first two pair both sides of a fine and
    of a wide range by rank; everybody in a range as wide as the caliper is near
    enough. Only one side of each range is left then. It can still find partners
    in the next range up and down: the highest of the lower range is paired with
    the lowest of the upper one, the second with the second and so on, until a
    pair is too far apart, and with it all that remain.
    """
    free = rows.where("propensity IS NOT NULL").select("person_id", "exposed", "propensity")
    wide = F.floor(F.col("propensity") / caliper)
    exposed = F.col("exposed")
    turns = [("near", F.floor(F.col("propensity") / (caliper / FINE)), False), ("same", wide, False),
             ("above", F.when(exposed, wide).otherwise(wide - 1), True), ("below", F.when(exposed, wide - 1).otherwise(wide), True)]
    pairs = []
    for name, cell, facing in turns:
        # In facing ranges the lower side counts down and the upper side counts up.
        lower = exposed if name == "above" else ~exposed
        order: Column = F.when(lower, -F.col("propensity")).otherwise(F.col("propensity")) if facing else F.col("propensity")
        lake.write(dealt(free.select("*", cell.alias("cell"), order.alias("order")), "cell", "exposed", "order", "person_id"), lake.curated, f"match_{name}")
        numbered = ranked(lake.read(spark, lake.curated, f"match_{name}"), ["cell", "exposed"], ["order", "person_id"], "place")
        one, other = numbered.where("exposed"), numbered.where("NOT exposed").select("cell", "place", F.col("person_id").alias("control_id"), F.col("propensity").alias("__p"))
        near = one.join(other, ["cell", "place"]).where(F.abs(F.col("propensity") - F.col("__p")) <= caliper)
        lake.write(near.select("person_id", "control_id"), lake.curated, f"pairs_{name}")
        pairs.append(lake.read(spark, lake.curated, f"pairs_{name}"))
        used = pairs[-1].select(F.explode(F.array("person_id", "control_id")).alias("person_id"))
        free = free.join(used, "person_id", "left_anti")
    return reduce(DataFrame.unionByName, pairs)


def balance(rows: DataFrame, pairs: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Mean of each predictor and label among exposed and other patients, before (all) and after matching (pairs only)."""
    matched = pairs.select(F.explode(F.array("person_id", "control_id")).alias("person_id"))
    sides = rows.select("*", F.lit("before").alias("stage")).unionByName(rows.join(matched, "person_id", "left_semi").select("*", F.lit("after").alias("stage")))
    measured = [*spec.predictors, *LABELS]
    means = sides.groupBy("stage").agg(*[F.struct(
        F.avg(F.when(F.col("exposed"), F.col(c))).alias("exposed_mean"), F.avg(F.when(~F.col("exposed"), F.col(c))).alias("other_mean")).alias(c) for c in measured])
    each = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"{c}.exposed_mean"), F.col(f"{c}.other_mean")) for c in measured])
    return means.select("stage", F.inline(each))


def compare_matched(spark: SparkSession, lake: Lakehouse, frame: DataFrame, drugs: DataFrame, drug_code: str = "5511602",
                    spec: StudySpec = DEFAULT_SPEC, caliper: float = 0.05) -> DataFrame:
    """Labels of every member who was given the drug beside those of a matched member who was not.

    ``frame`` is a training frame and ``drugs`` has OMOP drug exposures. How well
    both groups agree before and after matching is stored as ``match_balance``.
    """
    given = drugs.where(F.col("drug_source_value") == drug_code).select("person_id", F.lit(True).alias("__given")).distinct()
    exposed = frame.join(given, "person_id", "left").withColumn("exposed", F.coalesce("__given", F.lit(False))).drop("__given")
    lake.write(exposed, lake.curated, "match_frame")
    lake.write(with_propensity(lake.read(spark, lake.curated, "match_frame"), spec), lake.curated, "propensities")
    rows = lake.read(spark, lake.curated, "propensities")
    pairs = match(spark, lake, rows, caliper)
    lake.write(balance(rows, pairs, spec).coalesce(1), lake.curated, "match_balance")
    controls = rows.where("NOT exposed").select(F.col("person_id").alias("control_id"), F.col("propensity").alias("control_propensity"), *[F.col(c).alias(f"control_{c}") for c in LABELS])
    return rows.where("exposed").select("person_id", "propensity", *LABELS).join(pairs, "person_id", "left").join(controls, "control_id", "left").select(
        "person_id", "propensity", *LABELS, "control_id", "control_propensity", *[f"control_{c}" for c in LABELS])
