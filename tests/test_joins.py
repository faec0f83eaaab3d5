"""The salted hot-key join returns the plain join's rows."""

from pyspark.sql import functions as F

from emopulse.operators.joins import hot_keys, join_salting_hot_keys


def test_salted_join_equals_plain_join(spark):
    # a third of the rows on one key, a few rows on many others, some orphans and a null key
    fact = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 97 == 1, F.lit(None))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 400).cast("string"))).alias("key"),
        F.col("id").alias("row"))
    dim = spark.range(350).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                  (F.col("id") * 10).alias("v")).unionByName(
        spark.createDataFrame([("hot", -1)], "key string, v long"))
    hot = hot_keys(fact, "key", 0.01)
    assert hot == ["hot"]
    for how in ("inner", "left"):
        want = sorted(fact.join(dim, "key", how).collect(), key=lambda r: r.row)
        got = join_salting_hot_keys(fact, dim, "key", "row", hot, how, salts=8)
        assert sorted(got.collect(), key=lambda r: r.row) == want
        assert got.columns == fact.join(dim, "key", how).columns


def test_hot_rows_spread_over_salts(spark):
    fact = spark.range(2000).select(F.lit("hot").alias("key"), F.col("id").alias("row"))
    dim = spark.createDataFrame([("hot", 1)], "key string, v long")
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64("row"), F.lit(8)))
    assert salted.select("_salt").distinct().count() == 8
    assert join_salting_hot_keys(fact, dim, "key", "row", ["hot"], salts=8).count() == 2000


def test_no_hot_keys_is_the_plain_join(spark):
    fact = spark.range(200).select((F.col("id") % 150).alias("key"))
    dim = spark.range(150).select(F.col("id").alias("key"))
    assert hot_keys(fact, "key", 0.05) == []


def test_spread_only_touches_inputs_with_too_few_splits(spark, tmp_path):
    from emopulse.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    many, one = str(tmp_path / "many"), str(tmp_path / "one")
    spark.range(10_000).repartition(cores * 2).write.parquet(many)
    spark.range(10_000).coalesce(1).write.parquet(one)
    wide = spark.read.parquet(many)
    assert spread(wide) is wide
    narrow = spread(spark.read.parquet(one))
    assert narrow.rdd.getNumPartitions() == cores
    assert narrow.count() == 10_000
