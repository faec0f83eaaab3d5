"""Edges of the strict rules: trailing line breaks, replaced tables and bin limits."""

import pytest
from pyspark.sql import functions as F

from emopulse.functions.cleaning import strict_count, strict_timestamp
from emopulse.operators.corpus import equal_width_histogram, label_overview
from emopulse.sources.tables import KEYWORD_STOPWORDS, read_declared


def test_a_trailing_line_break_is_not_part_of_a_time_or_count(spark):
    times = spark.createDataFrame([("2024-01-07 23:59:59",), ("2024-01-07 23:59:59\n",), ("2024-01-07 23:59:59\r\n",)], "t string")
    assert [r.t is None for r in times.select(strict_timestamp(F.col("t")).alias("t")).collect()] == [False, True, True]
    with pytest.raises(Exception, match="not an integer"):
        spark.createDataFrame([("12\n",)], "n string").select(strict_count(F.col("n"), "n")).collect()


def test_a_table_replaced_within_a_session_is_checked_again(spark, tmp_path):
    path = str(tmp_path / "words")
    spark.createDataFrame([("a",)], "word string").write.parquet(path)
    assert read_declared(spark, path, KEYWORD_STOPWORDS).count() == 1
    spark.createDataFrame([(1,)], "other int").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="missing column word"):
        read_declared(spark, path, KEYWORD_STOPWORDS)


def test_a_value_on_a_bin_limit_belongs_to_the_bin_above(spark):
    bins = {r.bin: r for r in equal_width_histogram(spark.createDataFrame([(0,), (33,), (55,)], "x int"), "x", 50).collect()}
    assert [b for b, r in bins.items() if r.n] and {b for b, r in bins.items() if r.n} == {1, 31, 50}


def test_null_labels_count_as_instances(spark):
    row = label_overview(spark.createDataFrame([([3, None],), ([3],)], "labels array<int>")).first()
    assert (row.min_label, row.n_distinct, row.n_instances) == (3, 1, 3)
