"""A filter of bounded size that drops most rows whose key is not in a set, before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def may_be_in(rows: DataFrame, key: Column, keys: DataFrame, name: str, how: str = "left") -> DataFrame:
    """``rows`` with a column ``name``: whether the key may be in the one column of ``keys``.

    It is true for every row with such a key. Keys are hashed to one of 2^26
    bits, so the broadcast bitmap takes at most 8 MB for any number of keys; the
    more keys there are, the more other rows it is true for as well. ``how`` can
    be "inner" if only rows with a true value matter: some others are then missing.
    """
    place = F.pmod(F.xxhash64(F.col(f"`{keys.columns[0]}`")), F.lit(BITS))
    bitmap = keys.select(place.alias("_p")).groupBy(F.bitmap_bucket_number("_p").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_p")).alias("_bitmap"))
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(BITS)))
    bit = F.expr("getbit(CAST(conv(hex(substring(_bitmap, CAST(bitmap_bit_position(_place) DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(bitmap_bit_position(_place) % 8 AS INT)) = 1")
    met = placed.join(F.broadcast(bitmap), F.bitmap_bucket_number("_place") == F.col("_bucket"), how)
    return met.withColumn(name, F.coalesce(bit, F.lit(False))).drop("_place", "_bucket", "_bitmap")


def maybe_in(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose key may be in the one column of ``keys``, see :func:`may_be_in`. No row with such a key is lost."""
    return may_be_in(rows, key, keys, "_maybe", "inner").where("_maybe").drop("_maybe")
