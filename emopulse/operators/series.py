"""Weekly emotion series from scored comments.

A comment is emotional when its labels hold a class other than ``other``.
Per group (a week, optionally per section or any ``by`` columns) one
aggregation computes the support (emotional comments), per-class counts and
per-class weights, where a comment with k classes adds 1/k to each.

Weights are summed as integers ``840 div k`` (840 is the least common
multiple of 1..8) and divided once at the end, so the result is exact and
does not depend on how rows were partitioned or combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import Classifier

WEIGHT_UNIT = 840
MIN_SUPPORT = 50


def emotion_aggregates(scored: DataFrame, clf: Classifier, by: Sequence[str]) -> DataFrame:
    """Support, per-class counts ``n_<i>`` and integer weights ``w_<i>`` per group.

    Emotional comments are counted with conditional sums rather than a filter:
    a filter would be pushed below the scoring projection and evaluate the
    classifier expression a second time.  Groups without emotional comments
    are dropped after the aggregation.
    """
    flags = [F.array_contains(F.col("pred_labels"), ko) for ko in clf.names_ko]
    k = sum((F.when(f, 1).otherwise(0) for f in flags[1:]), F.when(flags[0], 1).otherwise(0))
    rows = scored.select(*by, k.alias("_k"),
                         *[f.alias(f"_has_{i}") for i, f in enumerate(flags)])
    aggs = [F.sum(F.when(F.col("_k") > 0, 1).otherwise(0)).alias("support")]
    for i in range(len(flags)):
        has = F.col(f"_has_{i}")
        aggs.append(F.sum(F.when(has, 1).otherwise(0)).alias(f"n_{i}"))
        aggs.append(F.sum(F.when(has, F.lit(WEIGHT_UNIT) / F.col("_k")).otherwise(0).cast("bigint")).alias(f"w_{i}"))
    return rows.groupBy(*by).agg(*aggs).where(F.col("support") > 0)


def weekly_aggregates(scored: DataFrame, clf: Classifier, by: Sequence[str] = (),
                      week: str = "comment_week") -> DataFrame:
    """The aggregates of each week, per ``by`` group."""
    return emotion_aggregates(scored.withColumn("week_start", F.col(week)), clf, [*by, "week_start"])


def weekly_emotion_counts(scored: DataFrame, clf: Classifier, min_support: int = MIN_SUPPORT) -> DataFrame:
    """One wide row per week with enough support: a count column per class and the support."""
    agg = weekly_aggregates(scored, clf).where(F.col("support") >= min_support)
    return agg.select(
        "week_start",
        *[F.col(f"n_{i}").cast("bigint").alias(name.lower()) for i, name in enumerate(clf.names)],
        F.col("support").cast("bigint").alias("total_comments"),
    )


def ratio_rows(agg: DataFrame, clf: Classifier, by: Sequence[str] = ()) -> DataFrame:
    """Long format: one row per group and class with ``ratio = 100 * weight / support``."""
    per_class = F.array(*[
        F.struct(F.lit(name).alias("emotion"),
                 (F.col(f"w_{i}").cast("double") * F.lit(100.0)
                  / (F.col("support").cast("double") * F.lit(float(WEIGHT_UNIT)))).alias("ratio"))
        for i, name in enumerate(clf.names)
    ])
    return agg.select(*by, "week_start", F.col("support").cast("bigint").alias("support"), F.inline(per_class)) \
              .select(*by, "week_start", "emotion", "support", "ratio")


def weekly_emotion_ratios(scored: DataFrame, clf: Classifier, min_support: int = MIN_SUPPORT,
                          by: Sequence[str] = ()) -> DataFrame:
    """Weighted weekly share of each emotion, eight rows per kept week (per ``by`` group)."""
    agg = weekly_aggregates(scored, clf, by).where(F.col("support") >= min_support)
    return ratio_rows(agg, clf, by)


def emotion_series(ratios: DataFrame, emotion: str, by: Sequence[str] = ()) -> DataFrame:
    """One emotion's ratio per kept week: ``*by, week_start, ratio``."""
    return ratios.where(F.col("emotion") == F.lit(emotion)).select(*by, "week_start", "ratio")


def emotion_features(ratios: DataFrame, emotions: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide table of several emotions' ratios per kept week, one column per emotion (lower case)."""
    return (ratios.where(F.col("emotion").isin(*emotions))
                  .groupBy(*by, "week_start")
                  .pivot("emotion", list(emotions))
                  .agg(F.first("ratio"))
                  .select(*by, "week_start", *[F.coalesce(F.col(e), F.lit(0.0)).alias(e.lower()) for e in emotions]))


def composite_series(ratios: DataFrame, emotions: Sequence[str] = ("Anger", "Disgust"),
                     by: Sequence[str] = ()) -> DataFrame:
    """Sum of the chosen emotions' ratios per kept week, named like ``Anger+Disgust ratio``."""
    name = "+".join(emotions) + " ratio"
    return (ratios.where(F.col("emotion").isin(*emotions))
                  .groupBy(*by, "week_start")
                  .agg(F.sum("ratio").alias("value"))
                  .select(*by, "week_start", F.lit(name).alias("series_name"), "value"))
