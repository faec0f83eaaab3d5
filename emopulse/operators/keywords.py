"""Headline and comment keywords: per day, per week, corpus-wide and per month.

Headline words are counted per comment: a title with n comments on a day
counts n times that day.  Instead of tokenizing the title once per comment,
comments are first counted per (day, article) - a map-side combined
aggregate - and each title is tokenized once per group, weighted by its count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_hangul, keep_token, keyword_tokens, token_parts
from ..runtime import bounded_rows

MAX_STOPWORDS = 100_000


def stopword_list(stopwords: DataFrame) -> list[str]:
    """The stop-word table as a list, for filters inside an array; other jobs join the table."""
    return [r.word for r in bounded_rows(stopwords.select("word"), MAX_STOPWORDS, "keyword_stopwords")]


def title_keyword_tokens(articles: DataFrame, stopwords: Sequence[str]) -> DataFrame:
    """``article_row, article_id, clean_title, tokens`` per cleaned article line."""
    return articles.select(
        "article_row", "article_id",
        F.coalesce(clean_hangul(F.col("title")), F.lit("")).alias("clean_title"),
        keyword_tokens(F.col("title"), stopwords).alias("tokens"),
    )


def explode_tokens(df: DataFrame, text: str, stopwords: DataFrame, keep: Sequence[str],
                   with_position: bool = False, min_len: int = 2) -> DataFrame:
    """One row per kept keyword token of ``text`` (with its position in the text if asked).

    Exploding first and filtering rows keeps the whole step in generated
    code.  Spark broadcasts the stop words only while they are few.  Positions count from the start of the text, so their order is the
    text order.
    """
    parts = token_parts(F.col(text))
    gen = F.posexplode(parts).alias("pos", "word") if with_position else F.explode(parts).alias("word")
    words = df.select(*keep, gen).where(keep_token(F.col("word"), min_len))
    return words.join(stopwords.select("word"), "word", "left_anti")


def _top_k_per(df: DataFrame, group: str, score: str, tiebreak: str, k: int | None) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tiebreak).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def daily_headline_keywords(enriched: DataFrame, stopwords: DataFrame, k: int | None = 20) -> DataFrame:
    """Top ``k`` headline words per comment day, ties to the earliest occurrence.

    ``n`` is the number of (comment, title position) occurrences that day; the
    earliest occurrence is ordered by ``comment_row`` and then by position in
    the title.  ``k=None`` keeps every word.
    """
    # the title is fixed per article id, so grouping by it too changes nothing
    # and keeps the aggregation hash-based (a string any_value would sort)
    per_article = enriched.groupBy("comment_day", "article_id", "title").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.min("comment_row").alias("first_row"),
    )
    words = explode_tokens(per_article, "title", stopwords, ["comment_day", "n_comments", "first_row"],
                           with_position=True)
    per_word = words.groupBy("comment_day", "word").agg(
        F.sum("n_comments").alias("n"),
        F.min(F.struct("first_row", "pos")).alias("first"),
    )
    top = _top_k_per(per_word, "comment_day", "n", "first", k)
    return top.select("comment_day", F.col("rank").cast("int"), "word", F.col("n").cast("bigint"))


def weekly_top_keywords(daily: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` words per Monday-based week, summing the daily lists.

    Words outside a day's list add nothing that day; ties go to the earliest
    (day, rank) appearance.
    """
    per_word = (daily.withColumn("week_start", F.trunc("comment_day", "week"))
                     .groupBy("week_start", "word")
                     .agg(F.sum("n").alias("score"), F.min(F.struct("comment_day", "rank")).alias("first")))
    top = _top_k_per(per_word, "week_start", "score", "first", k)
    return top.select("week_start", F.col("rank").cast("int"), "word", F.col("score").cast("bigint"))


def days_in_weeks(daily: DataFrame, weeks: DataFrame) -> DataFrame:
    """Daily rows whose Monday-based week is one of ``weeks`` (a ``week_start`` column)."""
    keyed = daily.withColumn("week_start", F.trunc("comment_day", "week"))
    return keyed.join(weeks.select("week_start").distinct(), "week_start", "left_semi").drop("week_start")


def keyword_digest(daily: DataFrame, n_days: int = 3) -> DataFrame:
    """``word(n), word(n), ...`` in rank order for each of the first ``n_days`` days."""
    first_days = daily.select("comment_day").distinct().orderBy("comment_day").limit(n_days)
    rows = daily.join(F.broadcast(first_days), "comment_day", "left_semi")
    entries = F.array_sort(F.collect_list(F.struct("rank", "word", "n")))
    return rows.groupBy("comment_day").agg(
        F.array_join(F.transform(entries, lambda e: F.format_string("%s(%d)", e["word"], e["n"])), ", ").alias("digest")
    )


def content_word_counts(enriched: DataFrame, stopwords: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts of Hangul keyword tokens in comment texts, optionally per ``by``."""
    words = explode_tokens(enriched, "content", stopwords, list(by))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def corpus_word_frequency(enriched: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent comment words; ties to the word first by code points."""
    counts = content_word_counts(enriched, stopwords)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", F.col("n").cast("bigint"))


def monthly_word_counts(enriched: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Counts of comment words per month; each month also has one row with a null word, even if it has no words."""
    parts = F.coalesce(token_parts(F.col("content")), F.array().cast("array<string>"))
    words = enriched.select("comment_month", F.explode(F.concat(parts, F.array(F.lit(None).cast("string")))).alias("word"))
    return (words.where(F.col("word").isNull() | keep_token(F.col("word"), 2))
                 .join(stopwords.select("word"), "word", "left_anti")
                 .groupBy("comment_month", "word").agg(F.count(F.lit(1)).alias("n")))


def monthly_keyword_trend(counts: DataFrame, k: int = 100) -> DataFrame:
    """Monthly counts of the ``k`` most frequent words of ``monthly_word_counts``, zero where a word is absent.

    The months are listed on the driver; their number is bounded by the calendar.
    """
    months = [r.comment_month for r in counts.where("word is null").select("comment_month").distinct().collect()]
    month_list = F.array(*[F.lit(m) for m in months]).cast(f"array<{counts.schema['comment_month'].dataType.simpleString()}>")
    counts = counts.where("word is not null")
    top = counts.groupBy("word").agg(F.sum("n").alias("total")).orderBy(F.col("total").desc(), "word").limit(k)
    grid = top.select(F.explode(month_list).alias("comment_month"), "word")
    return (grid.join(counts, ["comment_month", "word"], "left")
                .select("comment_month", "word", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def headline_word_totals(enriched: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Headline word counts over the whole span, one occurrence per comment.

    Comments are first counted per article, so each title is tokenized once.
    """
    per_article = enriched.groupBy("article_id", "title").agg(F.count(F.lit(1)).alias("n_comments"))
    words = explode_tokens(per_article, "title", stopwords, ["n_comments"])
    return words.groupBy("word").agg(F.sum("n_comments").alias("n"))


def top_headline_words(enriched: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent headline words over the whole span.

    The counts are exact, which is within any error bound; the per-article
    pre-aggregation keeps the work proportional to articles, not comments,
    and the final top-k is a bounded take-ordered.
    """
    totals = headline_word_totals(enriched, stopwords)
    return (totals.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
                  .select("word", F.col("n").cast("bigint").alias("n_est")))


def weekly_keyword_shift(enriched: DataFrame, stopwords: DataFrame, k: int = 10,
                         lookback_weeks: int = 4) -> DataFrame:
    """Headline words whose share of a week's headline tokens rose most against the weeks before.

    Tokens are counted as in the daily keywords (a title once per comment,
    all sections).  For week w, ``share`` is the word's count over all token
    occurrences of w, and ``prev_share`` the same ratio over the
    ``lookback_weeks`` weeks before w (weeks without comments count as
    empty).  Weeks with no earlier tokens in that range have no rows.  Per
    week, the ``k`` words with the largest positive ``rise = share -
    prev_share`` are kept; ties go to the word first by code points.

    Both windows are bounded by the calendar: one per word over its weeks,
    one over the weekly totals.
    """
    per_article = enriched.groupBy("comment_week", "article_id", "title").agg(
        F.count(F.lit(1)).alias("n_comments"))
    words = explode_tokens(per_article, "title", stopwords, ["comment_week", "n_comments"])
    counts = (words.groupBy(F.col("comment_week").alias("week_start"), "word")
                   .agg(F.sum("n_comments").alias("n"))
                   .withColumn("_d", F.datediff("week_start", F.lit("1970-01-05").cast("date"))))
    lo, hi = -7 * lookback_weeks, -7
    totals = (counts.groupBy("week_start", "_d").agg(F.sum("n").alias("total"))
                    .withColumn("prev_total", F.sum("total").over(Window.orderBy("_d").rangeBetween(lo, hi))))
    prev_n = F.sum("n").over(Window.partitionBy("word").orderBy("_d").rangeBetween(lo, hi))
    shifted = (counts.withColumn("prev_n", F.coalesce(prev_n, F.lit(0)))
                     .join(F.broadcast(totals.select("week_start", "total", "prev_total")), "week_start")
                     .where(F.col("prev_total") > 0)
                     .withColumn("share", F.col("n") / F.col("total"))
                     .withColumn("prev_share", F.col("prev_n") / F.col("prev_total"))
                     .withColumn("rise", F.col("share") - F.col("prev_share"))
                     .where(F.col("rise") > 0))
    top = _top_k_per(shifted, "week_start", "rise", "word", k)
    return top.select("week_start", F.col("rank").cast("int"), "word", F.col("n").cast("bigint"),
                      "share", "prev_share", "rise")
