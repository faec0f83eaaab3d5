"""Profiling the labelled corpus: sizes, lengths, label counts and histograms.

Corpus order - split train, validation, test, then ascending ID, then list
position - decides ties in the top-k reports, since "first seen" is the
usual tie rule of a counter that walks the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import list_length

SPLIT_ORDER = ("train", "validation", "test")


def split_rank(split: Column) -> Column:
    """Position of a split in corpus order; unknown splits come last."""
    rank = F.lit(len(SPLIT_ORDER))
    for i, name in reversed(list(enumerate(SPLIT_ORDER))):
        rank = F.when(split == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def split_profile(corpus: DataFrame) -> DataFrame:
    """Rows, mean code-point length and mean labels per text, per split."""
    return corpus.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.length("text")).alias("mean_chars"),
        F.avg(list_length(F.col("labels"))).alias("mean_labels"),
    )


def label_overview(corpus: DataFrame) -> DataFrame:
    """Smallest and largest label id, distinct ids and total instances; a null inside a list is an instance without an id."""
    ids = corpus.select(F.explode("labels").alias("label"))
    return ids.agg(
        F.min("label").cast("int").alias("min_label"),
        F.max("label").cast("int").alias("max_label"),
        F.count_distinct("label").alias("n_distinct"),
        F.count("*").alias("n_instances"),
    )


def top_fine_labels(corpus: DataFrame, names: dict[int, str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent fine labels with their share of all instances.

    Ties go to the label seen first in corpus order.
    """
    from ..functions.labels import literal_map

    inst = corpus.select(split_rank(F.col("split")).alias("s"), "ID", F.posexplode("labels").alias("pos", "fine_id"))
    counts = inst.groupBy("fine_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("s", "ID", "pos")).alias("first"))
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("first").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("first").asc()))
    return top.select(
        rank.cast("int").alias("rank"), F.col("fine_id").cast("int"),
        F.try_element_at(literal_map(names, "int", "string"), F.col("fine_id")).alias("fine_name"),
        F.col("n").cast("bigint"), (F.col("n") * F.lit(100.0) / total).alias("pct"),
    )


def text_length_stats(corpus: DataFrame) -> DataFrame:
    """Mean, exact median, minimum and maximum text length in code points."""
    n = F.length("text")
    return corpus.agg(
        F.avg(n).alias("mean_chars"), F.median(n).cast("double").alias("median_chars"),
        F.min(n).cast("int").alias("min_chars"), F.max(n).cast("int").alias("max_chars"),
    )


def label_cardinality_stats(corpus: DataFrame, column: str = "labels") -> DataFrame:
    """Mean, exact median, minimum and maximum labels per text (null lists count as empty)."""
    n = list_length(F.col(column))
    return corpus.agg(
        F.avg(n).alias("mean_labels"), F.median(n).cast("double").alias("median_labels"),
        F.min(n).cast("int").alias("min_labels"), F.max(n).cast("int").alias("max_labels"),
    )


def cardinality_distribution(corpus: DataFrame, column: str = "labels") -> DataFrame:
    """Texts per list length, for the lengths that occur."""
    n = list_length(F.col(column))
    return corpus.groupBy(n.cast("int").alias("n_labels")).agg(F.count(F.lit(1)).alias("n_texts"))


def cardinality_histogram(corpus: DataFrame, column: str = "labels") -> DataFrame:
    """Texts per list length for every length from 1 to the longest, zeros included.

    Empty lists (length 0) are left out, as in a histogram of label counts.
    """
    counts = cardinality_distribution(corpus, column)
    top = counts.agg(F.max("n_labels").alias("hi"))
    grid = top.select(F.explode(F.sequence(F.lit(1), F.greatest(F.col("hi"), F.lit(1)))).alias("n_labels"))
    return (grid.join(counts, "n_labels", "left")
                .select(F.col("n_labels").cast("int"), F.coalesce("n_texts", F.lit(0)).cast("bigint").alias("n_texts")))


def equal_width_histogram(values: DataFrame, value: str, bins: int, stage: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, every bin present.

    Bin i covers ``[lo + (i-1) w, lo + i w)``; the last bin also holds the
    maximum, and a constant column is widened to ``lo - 0.5 .. hi + 0.5``.
    With ``stage``, each stage value gets its own range.  The per-stage range
    table has one row per stage and is broadcast.
    """
    if stage is None:
        hist = equal_width_histogram(values.withColumn("_stage", F.lit(0)), value, bins, "_stage")
        return hist.drop("_stage")
    by = [stage]
    x = F.col(value).cast("double")
    ranges = (values.groupBy(*by).agg(F.min(x).alias("lo0"), F.max(x).alias("hi0"))
                    .select(*by,
                            F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                            F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
                    .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))
    keyed = values.select(*by, x.alias("_x"))
    keyed = keyed.join(F.broadcast(ranges), by, "inner")
    idx = F.least(F.floor((F.col("_x") - F.col("lo")) * F.lit(bins) / (F.col("hi") - F.col("lo"))) + F.lit(1), F.lit(bins)).cast("int")
    counts = keyed.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*by, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*by, "bin"], "left")
                .select(*by, F.col("bin").cast("int"),
                        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                        F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
