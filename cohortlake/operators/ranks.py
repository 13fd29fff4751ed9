"""Ranks within large groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dealt(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` in ranges of ``order``, numbered in column ``part``. Write the result before using it."""
    return rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())


def ranked(stored: DataFrame, groups: list[str], order: list, name: str) -> DataFrame:
    """Stored :func:`dealt` rows with their rank from 1 within their groups, by ``order``.

    ``order`` must agree with the order in which the rows were dealt. A row's
    rank is its place within its range, after the counts of earlier ranges.
    """
    counts = stored.groupBy(*groups, "part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(*groups, "part").orderBy(*order))
    return stored.withColumn(name, place).join(offsets, [*groups, "part"]).withColumn(name, F.col(name) + F.col("__before")).drop("__before", "part")
