"""Streaming jobs over the comment export: ingest, scoring, keywords, weekly counts."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.keywords import explode_tokens
from ..operators.enrich import calendar_buckets, enrich_comments
from ..operators.ingest import clean_comments
from ..operators.joins import hot_keys
from ..operators.scoring import Classifier, score_emotions, score_enriched
from ..sources.tables import COMMENTS_RAW
from ..operators.series import weekly_aggregates
from .tables import append_batch, latest_groups, read_if_exists, read_latest


def comment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw comment export as a file stream with the declared string schema.

    ``source`` is a folder where export files land, oldest crawl first, or
    ``folder/<file name pattern>`` to pick some files of a folder.
    """
    reader = spark.readStream.schema(COMMENTS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, pattern = source.rstrip("/").rpartition("/")
    if _is_local_file(source) or any(ch in pattern for ch in "*?["):
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(source)


def _is_local_file(path: str) -> bool:
    """True for a single local file; a file stream must watch its folder instead."""
    parsed = urlparse(path)
    return parsed.scheme in ("", "file") and os.path.isfile(parsed.path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean arriving comments exactly as the batch job does and append them to ``table``.

    The file sink records committed files in its metadata log, so a restart
    from ``checkpoint`` neither loses nor duplicates rows.
    """
    cleaned = clean_comments(comment_stream(spark, source, max_files_per_trigger))
    writer = cleaned.writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, available_now)


def start_scoring(spark: SparkSession, source: str, vectors: DataFrame, clf: Classifier, table: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Score arriving comments by their vectors and upsert by ``comment_row``."""
    arriving = comment_stream(spark, source, max_files_per_trigger).select("comment_row")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(score_emotions(batch, vectors_in_range(vectors, batch), clf), table, batch_id)

    return _start(arriving.writeStream.foreachBatch(upsert), checkpoint, available_now)


def vectors_in_range(vectors: DataFrame, comments: DataFrame) -> DataFrame:
    """The vectors between the first and the last row of ``comments``.

    Comments arrive roughly in row order, so the scan of a vector table sorted by ``comment_row`` skips nearly all
    of it, however large it has grown.
    """
    first, last = comments.agg(F.min("comment_row"), F.max("comment_row")).first()
    return vectors.where(F.col("comment_row").between(F.lit(first), F.lit(last)))


def read_scored(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, "comment_row").select("comment_row", "pred_probs", "pred_labels")


def _enriched_stream(spark: SparkSession, source: str, articles: DataFrame,
                     max_files_per_trigger: int | None) -> DataFrame:
    comments = clean_comments(comment_stream(spark, source, max_files_per_trigger))
    arts = articles.select("article_id", "title", "section_code", "pub_datetime")
    joined = comments.join(arts, "article_id", "inner").where(
        F.col("comment_date").isNotNull() & F.col("pub_datetime").isNotNull())
    return calendar_buckets(joined)


def start_daily_keywords(spark: SparkSession, source: str, articles: DataFrame, stopwords: DataFrame,
                         table: str, checkpoint: str, k: int = 20, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the daily top-``k`` headline words of ``table`` current as comments arrive.

    Running per-(day, word) totals and first occurrences live in the state
    store; each micro-batch emits the changed pairs with their new totals.
    Counts only grow and first occurrences only move earlier, so a day's new
    top ``k`` lies within its old top ``k`` plus the changed words: only the
    changed days are re-ranked and written, as a new version.
    """
    enriched = _enriched_stream(spark, source, articles, max_files_per_trigger)
    words = explode_tokens(enriched, "title", stopwords, ["comment_day", "comment_row"], with_position=True)
    totals = words.groupBy("comment_day", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("comment_row", "pos")).alias("first"))

    def rerank(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _rerank(batch, batch_id)
        finally:
            batch.unpersist()

    def _rerank(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("comment_day", "word", "n", "first.comment_row", "first.pos") \
                       .withColumnRenamed("comment_row", "first_row").withColumnRenamed("pos", "first_pos")
        if changed.isEmpty():
            return
        old = read_if_exists(batch.sparkSession, table)
        if old is not None:
            # a replayed batch must not read what it wrote before it failed
            old = latest_groups(old.where(F.col("batch_id") < batch_id), ["comment_day"])
            days = changed.select("comment_day").distinct()
            previous = old.join(F.broadcast(days), "comment_day", "left_semi") \
                          .select("comment_day", "word", "n", "first_row", "first_pos")
            changed = (previous.unionByName(changed).groupBy("comment_day", "word")
                       .agg(F.max("n").alias("n"), F.min(F.struct("first_row", "first_pos")).alias("f"))
                       .select("comment_day", "word", "n", "f.first_row", "f.first_pos"))
        w = Window.partitionBy("comment_day").orderBy(F.col("n").desc(), "first_row", "first_pos")
        top = changed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        append_batch(top.select("comment_day", "rank", "word", "n", "first_row", "first_pos"), table, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(rerank)
    return _start(writer, checkpoint, available_now)


def read_daily_keywords(spark: SparkSession, table: str) -> DataFrame:
    return latest_groups(spark.read.parquet(table), ["comment_day"]).select("comment_day", F.col("rank").cast("int"), "word",
                                            F.col("n").cast("bigint"))


def start_weekly_counts(spark: SparkSession, source: str, articles: DataFrame, vectors: DataFrame,
                        clf: Classifier, table: str, checkpoint: str, t: float = 0.8,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-section weekly emotion counts current; late comments add to their week.

    Each micro-batch is enriched and scored by the batch operators, so the comments of a viral article are spread over
    several tasks, and writes what it adds to every week as rows of its own; readers sum them up.  A replayed batch
    overwrites its rows, so nothing counts twice.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            cleaned = clean_comments(batch)
            enriched = enrich_comments(cleaned, articles, hot_keys(cleaned.select("article_id"), "article_id"))
            counts = weekly_aggregates(score_enriched(enriched, vectors_in_range(vectors, batch), clf, t), clf, by=["section_code"])
            per_class = F.array(*[F.struct(F.lit(name).alias("emotion"), F.col(f"n_{i}").cast("bigint").alias("n_emotion"))
                                  for i, name in enumerate(clf.names)])
            append_batch(counts.select("section_code", "week_start", F.col("support").cast("bigint"), F.inline(per_class)), table, batch_id)
        finally:
            batch.unpersist()

    writer = comment_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add)
    return _start(writer, checkpoint, available_now)


def read_weekly_counts(spark: SparkSession, table: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("support", "n_emotion")]
    return spark.read.parquet(table).groupBy("section_code", "week_start", "emotion").agg(*sums).select("section_code", "week_start", "emotion", "support", "n_emotion")
