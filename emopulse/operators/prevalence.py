"""True shares of emotions, from predicted ones and the classifier's known error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import Classifier


def error_rates(sums: DataFrame, clf: Classifier) -> DataFrame:
    """``emotion, hit_rate, false_rate`` from the counts of ``evaluation.classification_sums``; null over no rows."""
    rates = []
    for i, name in enumerate(clf.names):
        having = F.col(f"tp_{i}") + F.col(f"fn_{i}")
        rates.append(F.struct(F.lit(name).alias("emotion"), F.try_divide(F.col(f"tp_{i}"), having).alias("hit_rate"),
                              F.try_divide(F.col(f"fp_{i}"), F.col("n_rows") - having).alias("false_rate")))
    return sums.select(F.inline(F.array(*rates)))


def corrected_prevalence(scored: DataFrame, rates: DataFrame, clf: Classifier) -> DataFrame:
    """Observed and corrected share of each emotion among all scored comments of a section and week.

    A class that a share ``p`` of comments truly carries is predicted for ``p * hit_rate + (1 - p) * false_rate`` of
    them; this is solved for ``p`` and cut to 0..1.  A classifier no better than chance tells nothing: null.
    """
    counts = [F.count_if(F.array_contains("pred_labels", ko)).alias(f"n_{i}") for i, ko in enumerate(clf.names_ko)]
    weeks = scored.groupBy("section_code", F.col("comment_week").alias("week_start")).agg(F.count(F.lit(1)).alias("n_comments"), *counts)
    shares = F.array(*[F.struct(F.lit(name).alias("emotion"), (F.col(f"n_{i}") / F.col("n_comments")).alias("observed"))
                       for i, name in enumerate(clf.names)])
    solved = (F.col("observed") - F.col("false_rate")) / (F.col("hit_rate") - F.col("false_rate"))
    prevalence = F.when(F.col("hit_rate") > F.col("false_rate"), F.least(F.greatest(solved, F.lit(0.0)), F.lit(1.0)))
    return (weeks.select("section_code", "week_start", "n_comments", F.inline(shares)).join(rates, "emotion")
            .select("section_code", "week_start", "emotion", "n_comments", "observed", "hit_rate", "false_rate", prevalence.alias("prevalence")))
