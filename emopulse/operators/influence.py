"""Which article moves a section's weekly emotion ratio most, and whether an unusual week stays unusual without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .anomaly import normal_cutoff, zscore_anomalies
from .scoring import Classifier
from .series import MIN_SUPPORT, WEIGHT_UNIT, emotion_aggregates, ratio_rows

TIE = 1e-9
"""Changes of a ratio that differ by no more than this count as equal."""
WEEK = ["section_code", "week_start"]


def article_sums(scored: DataFrame, clf: Classifier) -> DataFrame:
    """Support and emotion weights of every article in each section and week."""
    return emotion_aggregates(scored.withColumnRenamed("comment_week", "week_start"), clf, [*WEEK, "article_id"])


def weekly_article_influence(articles: DataFrame, clf: Classifier, min_support: int = MIN_SUPPORT) -> DataFrame:
    """One row per section, emotion and kept week with its most influential article.

    ``articles`` comes from ``article_sums`` and should be a stored table, since it is read three times.  Sums are whole
    numbers, so an article is left out by subtraction.  The largest change is found first and the smallest id that
    reaches it second: both are plain aggregates, so a week's articles never meet in one task.
    """
    weights = [f"w_{i}" for i in range(clf.n_classes)]
    weeks = articles.groupBy(*WEEK).agg(*[F.sum(c).alias(c) for c in ("support", *weights)]).where(F.col("support") >= min_support)
    series = [*WEEK[:1], "emotion"]
    flagged = zscore_anomalies(ratio_rows(weeks, clf, WEEK[:1]), "ratio", series)

    rest = weeks.select(*WEEK, F.col("support").alias("all"), *[F.col(w).alias(f"all_{w}") for w in weights])
    left = F.col("all") - F.col("support")
    cells = F.array(*[
        F.struct(F.lit(name).alias("emotion"),
                 (F.lit(100.0) * F.col(f"all_{w}") / (F.col("all") * F.lit(float(WEIGHT_UNIT)))).alias("whole"),
                 F.when(left > 0, F.lit(100.0) * (F.col(f"all_{w}") - F.col(w)) / (left * F.lit(float(WEIGHT_UNIT)))).alias("without"))
        for name, w in zip(clf.names, weights)
    ])
    changes = (articles.join(rest, WEEK).select(*WEEK, "article_id", "support", left.alias("left"), F.inline(cells))
               .withColumn("change", F.coalesce(F.abs(F.col("without") - F.col("whole")), F.lit(0.0))))
    largest = changes.groupBy(*WEEK, "emotion").agg(F.max("change").alias("largest"))
    chosen = (changes.join(largest, [*WEEK, "emotion"]).where(F.col("change") >= F.col("largest") - TIE)
              .groupBy(*WEEK, "emotion").agg(F.min(F.struct("article_id", "support", "left", "without")).alias("top")))

    # The series with one ratio replaced: its mean moves by a share of the change, and so do the squared deviations.
    window = Window.partitionBy(*series)
    n, mean = F.count("ratio").over(window), F.avg("ratio").over(window)
    spread = F.coalesce(F.var_samp("ratio").over(window), F.lit(0.0)) * (n - 1)
    replaced = flagged.select("*", n.alias("n"), mean.alias("mean"), spread.alias("spread")).join(chosen, [*WEEK, "emotion"])
    old, new = F.col("ratio") - F.col("mean"), F.col("top.without") - F.col("mean")
    shift = (new - old) / F.col("n")
    squares = F.col("spread") - old * old + new * new - F.col("n") * shift * shift
    z = (new - shift) / F.sqrt(F.when((squares > TIE * TIE) & (F.col("n") > 1), squares) / (F.col("n") - 1))
    unusual = (F.col("top.left") >= min_support) & F.coalesce(F.abs(z) > normal_cutoff(), F.lit(False))
    return replaced.select("section_code", "emotion", "week_start", "ratio", "is_anomaly", "top.article_id",
                           F.col("top.support").cast("bigint").alias("n_comments"), F.col("top.without").alias("ratio_without"),
                           unusual.alias("anomaly_without"))
