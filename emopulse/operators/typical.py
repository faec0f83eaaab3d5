"""The comments that stand for an emotion in a section's week: those nearest to the mean vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_unicode_space
from .scoring import Classifier
from .series import MIN_SUPPORT

WEEK = ["section_code", "week_start"]
GROUP = [*WEEK, "emotion"]


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def weekly_typical_comments(scored: DataFrame, clf: Classifier, k: int = 5, min_support: int = MIN_SUPPORT) -> DataFrame:
    """The ``k`` texts most similar to the mean vector of each section, week and emotion.

    ``scored`` needs ``cls_vec`` and should be a stored table, since it is read three times.  Weeks with fewer than
    ``min_support`` emotional comments are left out.  Texts that differ only in edge white space count once.
    """
    names = F.create_map(*[F.lit(x) for pair in zip(clf.names_ko, clf.names) for x in pair])
    rows = scored.withColumnRenamed("comment_week", "week_start")
    kept = (rows.where(~F.array_contains("pred_labels", "other")).groupBy(*WEEK).count()
            .where(F.col("count") >= min_support).select(*WEEK))
    labelled = (rows.join(kept, WEEK).select(*WEEK, "comment_row", "content", "cls_vec", F.explode("pred_labels").alias("ko"))
                .withColumn("emotion", names[F.col("ko")]).where("emotion is not null"))
    centres = labelled.groupBy(*GROUP).agg(F.array(*[F.avg(F.col("cls_vec")[i]) for i in range(clf.head.dim)]).alias("centre"))
    lengths = F.sqrt(_dot(F.col("cls_vec"), F.col("cls_vec"))) * F.sqrt(_dot(F.col("centre"), F.col("centre")))
    similarity = F.coalesce(F.try_divide(_dot(F.col("cls_vec"), F.col("centre")), lengths), F.lit(0.0))
    best = F.max(F.struct("similarity", (-F.col("comment_row")).alias("order"), "content")).alias("best")
    texts = (labelled.join(centres, GROUP).select(*GROUP, "comment_row", "content", similarity.alias("similarity"))
             .groupBy(*GROUP, strip_unicode_space(F.col("content")).alias("text")).agg(best).select(*GROUP, "best.*"))
    ranked = texts.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("similarity"), F.desc("order"))))
    return ranked.where(F.col("rank") <= k).select(*GROUP, "rank", (-F.col("order")).alias("comment_row"), "content", "similarity")
