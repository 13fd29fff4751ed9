from pyspark.sql import functions as F

from cohortlake.operators.ids import with_surrogate_id


def test_dense_ids_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    a = with_surrogate_id(base.repartition(3), "key", "sid", buckets=64)
    b = with_surrogate_id(base.repartition(11), "key", "sid", buckets=64)
    ids = sorted(r.sid for r in a.collect())
    assert ids == list(range(1, 5001))
    assert {r.key: r.sid for r in a.collect()} == {r.key: r.sid for r in b.collect()}


def test_dense_ids_with_repeated_keys_and_nulls(spark):
    rows = [("x",)] * 5 + [(None,)] * 3 + [("y",)]
    df = spark.createDataFrame(rows, "key string")
    assert sorted(r.sid for r in with_surrogate_id(df, "key", "sid").collect()) == list(range(1, 10))


def test_row_ids_over_file_splits(spark, scratch):
    from cohortlake.operators.ids import with_row_ids

    spark.range(0, 20000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key")) \
        .repartition(7).write.parquet(f"{scratch}/t")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = spark.read.parquet(f"{scratch}/t").where(~F.col("key").endswith("3"))
        a = {r.key: r.rid for r in with_row_ids(df, "rid").collect()}
        b = {r.key: r.rid for r in with_row_ids(df, "rid").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(a.values()) == list(range(1, 18001))
    assert a == b
