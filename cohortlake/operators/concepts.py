"""Standard concept ids for coded OMOP rows, from a vocabulary of ``concept_id, system, code``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.spec import LOINC_SYSTEM


def _pairs() -> Column:
    """A coding list without displays, which do not matter for its concept."""
    return F.transform("codings", lambda c: F.struct(c["system"].alias("system"), c["code"].alias("code")))


def coding_concepts(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(codings, concept_id)`` of each different coding list in ``rows`` with a concept in the vocabulary.

    The first coding of a list that is in the vocabulary counts. A missing
    system or code never matches. Rows share few different lists.
    """
    lists = rows.select(_pairs().alias("codings")).where(F.size("codings") > 0).distinct()
    each = lists.select("codings", F.posexplode("codings").alias("__place", "__coding"))
    known = vocabulary.select(F.col("system").alias("__system"), F.col("code").alias("__code"),
                              F.col("concept_id").alias("__concept"))
    matches = (F.col("__coding.system") == F.col("__system")) & (F.col("__coding.code") == F.col("__code"))
    first = F.min(F.struct("__place", "__concept"))["__concept"]
    return each.join(known, matches).groupBy("codings").agg(first.alias("concept_id"))


def fill_concepts(rows: DataFrame, answers: DataFrame, concept_column: str) -> DataFrame:
    """Set ``concept_column`` from the :func:`coding_concepts` of the rows' ``codings``, else to 0, and drop ``codings``.

    Store the answers first: the planner then sees how small they are and sends
    them to the rows, which stay where they are.
    """
    found = answers.select(F.col("codings").alias("__codings"), F.col("concept_id").alias("__concept"))
    filled = rows.drop(concept_column).withColumn("codings", _pairs()).join(found, F.col("codings") == F.col("__codings"), "left")
    return filled.withColumn(concept_column, F.coalesce("__concept", F.lit(0)).cast("long")).select(*[c for c in rows.columns if c != "codings"])


def by_loinc_concept(measurement: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Measurements with the LOINC code of their concept as source value; NULL where it has none."""
    loinc = vocabulary.where(F.col("system") == LOINC_SYSTEM).select(F.col("concept_id").alias("measurement_concept_id"), "code")
    return measurement.join(loinc, "measurement_concept_id", "left").withColumn("measurement_source_value", F.col("code")).drop("code")


def mapping_report(rows: DataFrame, vocabulary: DataFrame, table: str, prefix: str) -> DataFrame:
    """Rows of an OMOP table per source value and concept, with the concept's system and code (NULL for concept 0)."""
    counts = rows.groupBy(F.col(f"{prefix}_source_value").alias("source_value"),
                          F.col(f"{prefix}_concept_id").alias("concept_id")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(vocabulary, "concept_id", "left").select(
        F.lit(table).alias("t"), "source_value", F.col("system").alias("concept_system"),
        F.col("code").alias("concept_code"), "concept_id", "row_count")
