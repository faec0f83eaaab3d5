"""Streaming and incremental jobs over the tables in ``base_dir``.

Each job runs its query until the available input is consumed
(``availableNow``) and returns the result table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest
from ..runtime import new_workspace, write_table
from ..sources.tables import read_table, table_path
from ..streaming import article_merge, comments
from . import news


def export_source(base: str) -> str:
    return table_path(base, "news_comments")


def run_ingest(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    q = comments.start_ingest(spark, source, f"{out}/comments", f"{out}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/comments")


def run_scoring(spark: SparkSession, base: str, source: str, out: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    q = comments.start_scoring(spark, source, news.vectors(spark, base), news.classifier(spark, base),
                               f"{out}/scored", f"{out}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return comments.read_scored(spark, f"{out}/scored")


def static_articles(spark: SparkSession, base: str, out: str) -> DataFrame:
    return write_table(ingest.clean_articles(news.raw_articles(spark, base)), f"{out}/articles")


def run_daily_keywords(spark: SparkSession, base: str, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    q = comments.start_daily_keywords(spark, source, static_articles(spark, base, out), news.stopwords(spark, base),
                                      f"{out}/daily_keywords", f"{out}/checkpoint",
                                      max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return comments.read_daily_keywords(spark, f"{out}/daily_keywords")


def run_weekly_counts(spark: SparkSession, base: str, source: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    q = comments.start_weekly_counts(spark, source, static_articles(spark, base, out), news.vectors(spark, base),
                                     news.classifier(spark, base), f"{out}/weekly_counts", f"{out}/checkpoint",
                                     max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return comments.read_weekly_counts(spark, f"{out}/weekly_counts")


def stream_ingest_comments(spark: SparkSession, base: str) -> DataFrame:
    return run_ingest(spark, export_source(base), new_workspace(spark, "stream_ingest_comments"))


def stream_score_comments(spark: SparkSession, base: str) -> DataFrame:
    return run_scoring(spark, base, export_source(base), new_workspace(spark, "stream_score_comments"))


def stream_daily_keywords(spark: SparkSession, base: str) -> DataFrame:
    return run_daily_keywords(spark, base, export_source(base), new_workspace(spark, "stream_daily_keywords"))


def stream_weekly_emotion_counts(spark: SparkSession, base: str) -> DataFrame:
    return run_weekly_counts(spark, base, export_source(base), new_workspace(spark, "stream_weekly_emotion_counts"))


def merge_article_dimension(spark: SparkSession, base: str, n_batches: int = 4) -> DataFrame:
    """The article table maintained by merging the export in ``n_batches`` row ranges."""
    root = new_workspace(spark, "merge_article_dimension")
    return article_merge.merge_in_batches(spark, read_table(spark, base, "news_articles"), root, n_batches)
