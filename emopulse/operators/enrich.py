"""Joining comments to articles, calendar buckets, and section summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import hot_keys, join_salting_hot_keys

ENRICHED_COLUMNS = [
    "comment_row", "article_id", "content", "comment_date", "recommend_count", "unrecommend_count",
    "crawled_at", "article_row", "url", "title", "section_code", "pub_datetime", "press",
    "comment_day", "comment_week", "comment_month",
]


def calendar_buckets(df: DataFrame, ts: str = "comment_date", prefix: str = "comment") -> DataFrame:
    """Add the day, the Monday that starts its week, and ``yyyy-MM``."""
    day = F.to_date(F.col(ts))
    return (df.withColumn(f"{prefix}_day", day)
              .withColumn(f"{prefix}_week", F.trunc(F.col(f"{prefix}_day"), "week"))
              .withColumn(f"{prefix}_month", F.date_format(F.col(f"{prefix}_day"), "yyyy-MM")))


def enrich_comments(comments: DataFrame, articles: DataFrame, hot_articles: list | None = None) -> DataFrame:
    """Cleaned comments joined to cleaned articles, with calendar columns.

    Many-to-one inner equi-join on the exact ``article_id`` string.  The
    article table grows with the crawl, so no broadcast is forced for it as a
    whole.  The comments of viral articles (an id may carry a large share of
    all comments) are salted over several sub-keys, so no task receives all
    of them (see ``joins``).  ``hot_articles`` lists those ids; by default they
    are counted from ``comments``, and callers with the raw export can pass
    ids counted from its key column alone.
    """
    arts = articles.select("article_id", "article_row", "url", "title", "section_code", "pub_datetime", "press")
    hot = hot_keys(comments.select("article_id"), "article_id") if hot_articles is None else hot_articles
    joined = join_salting_hot_keys(comments, arts, "article_id", "comment_row", hot, "inner").where(
        F.col("comment_date").isNotNull() & F.col("pub_datetime").isNotNull()
    )
    return calendar_buckets(joined).select(*ENRICHED_COLUMNS)


def unmatched_comments(comments: DataFrame, articles: DataFrame, hot_articles: list | None = None) -> DataFrame:
    """Cleaned comments that enrichment drops, with the first reason that applies."""
    arts = articles.select("article_id", F.col("pub_datetime"), F.lit(True).alias("_matched"))
    hot = hot_keys(comments.select("article_id"), "article_id") if hot_articles is None else hot_articles
    joined = join_salting_hot_keys(comments.select("comment_row", "article_id", "comment_date"), arts,
                                   "article_id", "comment_row", hot, "left")
    reason = (F.when(F.col("_matched").isNull(), "no_article")
               .when(F.col("comment_date").isNull(), "bad_comment_date")
               .when(F.col("pub_datetime").isNull(), "bad_pub_datetime"))
    return (joined.select("comment_row", "article_id", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def section_summary(enriched: DataFrame, section: str = "100") -> DataFrame:
    """Distinct commented articles and comment rows of one section (zeros if none)."""
    rows = enriched.where(F.col("section_code") == F.lit(section))
    return rows.agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.count(F.lit(1)).alias("n_comments"),
    ).select(F.lit(section).alias("section_code"), "n_articles", "n_comments")


def distinct_articles_estimate(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct commented articles per section and month.

    A fixed-size sketch per group, merged map-side: memory does not grow with
    the number of articles, unlike an exact distinct count.
    """
    return (enriched.groupBy("section_code", "comment_month")
                    .agg(F.approx_count_distinct("article_id", rsd).alias("n_articles_est")))
