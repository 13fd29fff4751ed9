"""Dense surrogate ids 1..N without funnelling rows through one partition.

An unordered global ``row_number()`` would run in a single task. Two ways
avoid that, both with a broadcast table whose size is bounded by a partition
or bucket count rather than by the data:

* :func:`with_row_ids` for frames read straight from files (scan, filter,
  project; no shuffle). A small aggregate counts rows per input partition, a
  running total gives each partition its offset, and a row's position in its
  partition completes the id. Nothing is shuffled, no key can skew it, and a
  recomputed partition re-reads the same file split in the same order.
* :func:`with_surrogate_id` for frames that come out of a shuffle. Rows are
  spread over hash buckets of a unique key; ``row_number`` inside a bucket
  (ordered by the key's hash, then the key) adds the position to the bucket's
  offset, so the numbering does not depend on shuffle arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """Buckets scale with the session's shuffle parallelism (a few per partition)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, min(parts * 8, 1 << 16))


def with_surrogate_id(df: DataFrame, key: str, name: str, buckets: int | None = None) -> DataFrame:
    """Prepend column ``name`` holding 1..N, one value per row, ordered by a hash of ``key``."""
    nb = buckets or default_buckets(df)
    cols = df.columns
    keyed = (
        df.withColumn("__h", F.xxhash64(F.col(key)))
        .withColumn("__b", F.pmod(F.col("__h"), F.lit(nb)).cast("int"))
    )
    counts = keyed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__b", (F.sum("__n").over(running) - F.col("__n")).alias("__off"))
    within = Window.partitionBy("__b").orderBy("__h", key)
    numbered = keyed.withColumn("__rn", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(offsets), "__b")
        .select((F.col("__off") + F.col("__rn")).cast("long").alias(name), *cols)
    )


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Prepend column ``name`` holding 1..N, numbered by input partition and position.

    Only for frames whose partitions are deterministic file splits (no
    shuffle between the scan and this call).
    """
    cols = df.columns
    located = df.select(
        F.spark_partition_id().alias("__p"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("__i"),
        *cols,
    )
    counts = located.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__p", (F.sum("__n").over(running) - F.col("__n")).alias("__off"))
    return located.join(F.broadcast(offsets), "__p").select(
        (F.col("__off") + F.col("__i") + F.lit(1)).cast("long").alias(name), *cols
    )


def with_bucket_ids(df: DataFrame, key: str, name: str, bucket: Column, buckets: int, bucket_name: str) -> DataFrame:
    """Prepend column ``name`` with unique positive ids that depend on a row's own bucket alone.

    The n-th row of bucket b, by ``key``, gets ``(n - 1) * buckets + b + 1``. A
    change in one bucket therefore leaves the ids in all others as they are.
    Ids have small gaps where buckets differ in size. The bucket is appended as
    ``bucket_name``, and the rows of a bucket lie together.
    """
    within = Window.partitionBy(bucket_name).orderBy(key)
    place = (F.row_number().over(within).cast("long") - 1) * F.lit(buckets) + F.col(bucket_name) + 1
    return df.withColumn(bucket_name, bucket).select(place.alias(name), *df.columns, bucket_name)
