"""Cleaning the raw article and comment exports.

Order matters and is kept: null tokens become nulls, incomplete rows are
dropped, duplicates are resolved, and only then are times parsed, so a first
copy with an unusable time still shadows a later good copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import article_id_from_url, nullify_tokens, strict_count, strict_timestamp

ARTICLE_COLUMNS = ["article_row", "article_id", "url", "title", "section_code", "pub_datetime", "press"]
COMMENT_COLUMNS = [
    "comment_row", "article_id", "content", "comment_date",
    "recommend_count", "unrecommend_count", "crawled_at",
]


def normalize_null_tokens(raw: DataFrame) -> DataFrame:
    """Every string value equal to a null token becomes null; nothing else changes."""
    return nullify_tokens(raw)


def extract_article_id(raw_articles: DataFrame) -> DataFrame:
    """``article_row, url, article_id`` for every raw article line."""
    return raw_articles.select("article_row", "url", article_id_from_url(F.col("url")).alias("article_id"))


def usable_article_lines(raw_articles: DataFrame) -> DataFrame:
    """Null tokens nulled, incomplete lines dropped, article id derived."""
    complete = nullify_tokens(raw_articles).na.drop("any")
    return complete.withColumn("article_id", article_id_from_url(F.col("url")))


def first_copy_per_article(lines: DataFrame) -> DataFrame:
    """Keep the line with the smallest ``article_row`` per ``article_id``.

    Written as ``min(struct(article_row, ...))`` rather than a ranking window:
    the aggregate combines map-side, so an id repeated on a third of all lines
    (for example the null id of list pages) costs no more than any other.
    Null ids form one group, as in a group-by.
    """
    rest = [c for c in lines.columns if c not in ("article_id", "article_row")]
    first = lines.groupBy("article_id").agg(F.min(F.struct("article_row", *rest)).alias("first"))
    return first.select("article_id", "first.*")


def clean_articles(raw_articles: DataFrame) -> DataFrame:
    """One row per article id: the first usable line in file order, time parsed."""
    deduped = first_copy_per_article(usable_article_lines(raw_articles))
    return deduped.withColumn("pub_datetime", strict_timestamp(F.col("pub_datetime"))).select(*ARTICLE_COLUMNS)


def clean_comments(raw_comments: DataFrame) -> DataFrame:
    """Null tokens nulled, incomplete rows dropped, crawler section removed,
    vote counts typed strictly (the job fails on a non-integer) and the
    comment time parsed (an unusable time becomes null; the row stays)."""
    complete = nullify_tokens(raw_comments).na.drop("any").drop("section_code")
    return complete.select(
        "comment_row",
        "article_id",
        "content",
        strict_timestamp(F.col("comment_date")).alias("comment_date"),
        strict_count(F.col("recommend_count"), "recommend_count").alias("recommend_count"),
        strict_count(F.col("unrecommend_count"), "unrecommend_count").alias("unrecommend_count"),
        "crawled_at",
    )
