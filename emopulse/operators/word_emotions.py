"""Which headline words draw which emotions from readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keep_token, token_parts
from .scoring import Classifier
from .series import WEIGHT_UNIT, emotion_aggregates


def headline_word_emotions(scored: DataFrame, clf: Classifier, stopwords: DataFrame, min_comments: int = 50) -> DataFrame:
    """``word, emotion, n_comments, ratio, overall_ratio, lift`` for every headline word with enough emotional comments.

    Comments are summed per article first, in whole weight units, so each title is split once and one article's many
    comments never meet in one task.  A word counts once for each title that holds it.  ``ratio`` is the emotion's
    share of the word's comments, ``overall_ratio`` that of all emotional comments, those under titles without a keyword
    included; ``lift`` is their quotient, null where nobody feels the emotion.
    """
    weights = [f"w_{i}" for i in range(clf.n_classes)]
    per_article = emotion_aggregates(scored, clf, ["article_id", "title"]).select("title", "support", *weights)
    sums = [F.sum(c).alias(c) for c in ("support", *weights)]
    overall = per_article.agg(*sums).first()
    words = per_article.select(F.explode(F.array_distinct(token_parts(F.col("title")))).alias("word"), "support", *weights)
    kept = words.where(keep_token(F.col("word"))).join(stopwords.select("word"), "word", "left_anti")
    per_word = kept.groupBy("word").agg(*sums).where(F.col("support") >= min_comments)

    def share(weight, support):
        return F.lit(100.0) * weight / (support * F.lit(float(WEIGHT_UNIT)))

    rows = F.array(*[
        F.struct(F.lit(name).alias("emotion"), share(F.col(w), F.col("support")).alias("ratio"),
                 share(F.lit(overall[w] or 0), F.lit(overall.support or 1)).alias("overall_ratio"))
        for name, w in zip(clf.names, weights)
    ])
    per_class = per_word.select("word", F.col("support").cast("bigint").alias("n_comments"), F.inline(rows))
    return per_class.select("word", "emotion", "n_comments", "ratio", "overall_ratio", F.try_divide("ratio", "overall_ratio").alias("lift"))
