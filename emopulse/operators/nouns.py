"""Monthly counts of Korean nouns, with all forms of a noun that differ by a particle counted as one word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import token_parts

PARTICLES = "은 는 이 가 을 를 의 에 도 만 로 와 과 에서 으로 까지 부터".split()
MIN_VARIETY = 3


def monthly_words(texts: DataFrame, name: str) -> DataFrame:
    """``month, word, <name>``: occurrences of each Hangul word in ``texts (month, text, n)``, where ``n`` counts equal texts."""
    words = texts.select("month", "n", F.explode(token_parts(F.col("text"))).alias("word")).where(F.length("word") >= 2)
    return words.groupBy("month", "word").agg(F.sum("n").alias(name))


def noun_of_words(words: DataFrame, min_variety: int = MIN_VARIETY) -> DataFrame:
    """``word, noun``: the stem that each distinct word of ``words (word)`` is a form of.

    Every way to cut a particle off gives a candidate of two syllables or more.  True nouns occur with many particles,
    so the candidate seen with the most wins, the longer one on ties; words whose best stem has fewer than
    ``min_variety`` forms are left out.  Particles are bits of a number, so counting them needs no sets.
    """
    word, size = F.col("word"), F.length("word")
    cuts = [F.struct(word.alias("stem"), F.lit(1).alias("form"))]
    for i, p in enumerate(PARTICLES, 1):
        stem = F.when(word.endswith(p) & (size >= len(p) + 2), F.substring(word, F.lit(1), size - len(p)))
        cuts.append(F.struct(stem.alias("stem"), F.lit(1 << i).alias("form")))
    stems = words.select("word", F.inline(F.array(*cuts))).where("stem is not null")
    variety = stems.groupBy("stem").agg(F.bit_count(F.bit_or("form")).alias("variety")).where(F.col("variety") >= min_variety)
    best = F.max(F.struct("variety", F.length("stem").alias("size"), "stem"))
    return stems.join(variety, "stem").groupBy("word").agg(best.alias("best")).select("word", F.col("best.stem").alias("noun"))


def noun_monthly_trend(counts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``month, noun, n_headlines, n_comments`` from ``counts (month, word, n_headlines, n_comments)``.

    ``counts`` should be a stored table, since it is read twice.  Stop words are nouns to leave out.
    """
    nouns = noun_of_words(counts.select("word").distinct()).join(stopwords.select(F.col("word").alias("noun")), "noun", "left_anti")
    return (counts.join(nouns, "word").groupBy("month", "noun")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_headlines", "n_comments")]))
