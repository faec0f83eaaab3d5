"""Remapping the 44 fine labels to eight emotion classes, and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import coarse_classes, decode, list_length, literal_map, multi_hot
from .corpus import equal_width_histogram, split_rank

CORPUS_COLUMNS = ["split", "ID", "text", "original_labels", "coarse_labels"]


def build_coarse_corpus(corpus: DataFrame, mapping: dict[int, int | None]) -> DataFrame:
    """Rows with at least one emotion class; original labels kept as given."""
    return (corpus.withColumn("coarse_labels", coarse_classes(F.col("labels"), mapping))
                  .where(F.size("coarse_labels") > 0)
                  .select("split", "ID", "text", F.col("labels").alias("original_labels"), "coarse_labels"))


def decode_label_names(corpus: DataFrame, mapping: dict[int, int | None], fine_names: dict[int, str],
                       class_names: dict[int, str]) -> DataFrame:
    """Fine label names in list order and coarse class names, per corpus row."""
    coarse = coarse_classes(F.col("labels"), mapping)
    return corpus.select(
        "ID",
        decode(F.col("labels"), fine_names).alias("fine_names"),
        F.coalesce(decode(coarse, class_names), F.array().cast("array<string>")).alias("coarse_names"),
    )


def taxonomy_summary(fine_labels: DataFrame, emotion_classes: DataFrame) -> DataFrame:
    """Fine labels per class, plus ``mapped``, ``excluded`` and ``unmapped`` totals."""
    fine = fine_labels.select("fine_id", "coarse_id")
    per_class = (emotion_classes.select("class_id", "class_name")
                 .join(fine, F.col("class_id") == F.col("coarse_id"), "left")
                 .groupBy("class_id", "class_name")
                 .agg(F.count("fine_id").alias("n_fine"),
                      F.array_sort(F.collect_list("fine_id")).alias("fine_ids"))
                 .select(F.col("class_name").alias("group"), F.col("class_id").cast("int"), "n_fine", "fine_ids"))
    classes = emotion_classes.select("class_id")
    mapped = fine.join(classes, F.col("coarse_id") == F.col("class_id"), "left_semi").withColumn("group", F.lit("mapped"))
    excluded = fine.where(F.col("coarse_id") == -1).withColumn("group", F.lit("excluded"))
    unmapped = fine.where(F.col("coarse_id").isNull()).withColumn("group", F.lit("unmapped"))
    totals = (mapped.unionByName(excluded).unionByName(unmapped)
                    .groupBy("group")
                    .agg(F.count("fine_id").alias("n_fine"), F.array_sort(F.collect_list("fine_id")).alias("fine_ids")))
    groups = F.array(*[F.lit(g) for g in ("mapped", "excluded", "unmapped")])
    all_totals = (fine_labels.sparkSession.range(1).select(F.explode(groups).alias("group"))
                  .join(totals, "group", "left")
                  .select("group", F.lit(None).cast("int").alias("class_id"),
                          F.coalesce("n_fine", F.lit(0)).cast("bigint").alias("n_fine"),
                          F.coalesce("fine_ids", F.array().cast("array<int>")).alias("fine_ids")))
    return per_class.select("group", "class_id", F.col("n_fine").cast("bigint"), "fine_ids").unionByName(all_totals)


def remap_retention(corpus: DataFrame, mapping: dict[int, int | None]) -> DataFrame:
    """Per split and overall (``all``): rows before and after remapping, percent removed."""
    n_coarse = F.size(coarse_classes(F.col("labels"), mapping))
    kept = F.coalesce(n_coarse, F.lit(0)) > 0
    agg = corpus.rollup("split").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.sum(F.when(kept, 1).otherwise(0)).alias("n_after"),
        F.sum(F.when(kept, n_coarse).otherwise(0)).alias("n_instances_after"),
        F.grouping("split").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        F.col("n_before").cast("bigint"), F.col("n_after").cast("bigint"),
        (F.lit(100.0) * (F.col("n_before") - F.col("n_after")) / F.col("n_before")).alias("pct_removed"),
        F.col("n_instances_after").cast("bigint"),
    )


def coarse_class_distribution(coarse: DataFrame, emotion_classes: DataFrame) -> DataFrame:
    """Count and percent of each class among remapped label instances, all classes listed."""
    counts = coarse.select(F.explode("coarse_labels").alias("class_id")).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n"))
    total = coarse.select(F.sum(F.size("coarse_labels"))).scalar()
    return (emotion_classes.select(F.col("class_id").cast("int"), "class_name")
            .join(counts, "class_id", "left")
            .select("class_id", "class_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .withColumn("pct", F.coalesce(F.try_divide(F.col("n") * F.lit(100.0), total.cast("double")), F.lit(0.0))))


def top_label_combinations(coarse: DataFrame, class_names: dict[int, str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact class sets, ties to the set seen first in corpus order."""
    counts = coarse.groupBy(F.col("coarse_labels").alias("combo")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(split_rank(F.col("split")).alias("s"), F.col("ID"))).alias("first"))
    n_rows = coarse.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("first").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("first").asc()))
    return top.select(rank.cast("int").alias("rank"), "combo",
                      decode(F.col("combo"), class_names).alias("combo_names"),
                      F.col("n").cast("bigint"), (F.col("n") * F.lit(100.0) / n_rows).alias("pct"))


def cardinality_shift(corpus: DataFrame, coarse: DataFrame, bins: int = 20) -> DataFrame:
    """Labels-per-text histograms of the fine and coarse lists, each over its own range."""
    fine = corpus.select(F.lit("fine").alias("stage"), list_length(F.col("labels")).alias("k"))
    remapped = coarse.select(F.lit("coarse").alias("stage"), F.size("coarse_labels").alias("k"))
    return equal_width_histogram(fine.unionByName(remapped), "k", bins, "stage") \
        .select("stage", "bin", "bin_lo", "bin_hi", "n")


def remap_preview(corpus: DataFrame, mapping: dict[int, int | None], fine_names: dict[int, str],
                  class_names: dict[int, str], n: int = 3) -> DataFrame:
    """The ``n`` train rows with the smallest ID: snippet, fine and coarse names."""
    first = corpus.where(F.col("split") == "train").orderBy("ID").limit(n)
    coarse = coarse_classes(F.col("labels"), mapping)
    rank = F.row_number().over(Window.orderBy("ID"))
    return first.select(
        rank.cast("int").alias("rank"), "ID", F.substring("text", 1, 50).alias("snippet"),
        decode(F.col("labels"), fine_names).alias("fine_names"),
        F.coalesce(decode(coarse, class_names), F.array().cast("array<string>")).alias("coarse_names"),
    )


def multi_hot_targets(coarse: DataFrame, n_classes: int = 8) -> DataFrame:
    """Eight-value 0/1 float targets per remapped row."""
    return coarse.select("ID", "split", multi_hot(F.col("coarse_labels"), n_classes).alias("target"))


__all__ = [
    "build_coarse_corpus", "decode_label_names", "taxonomy_summary", "remap_retention",
    "coarse_class_distribution", "top_label_combinations", "cardinality_shift", "remap_preview",
    "multi_hot_targets", "literal_map",
]
