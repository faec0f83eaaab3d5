"""Maintaining the article table by merging export batches.

The article export arrives in batches of ascending ``article_row``.  Each
batch is cleaned like the batch job and merged into the stored table keyed by
``article_id``: a stored row survives unless an incoming row has a smaller
``article_row``.

Storage is append-only with merge on read.  A batch writes, into its own
folder, only its rows that are new ids or beat the stored row; deciding that
scans the stored ``(article_id, article_row)`` columns, not the articles.
Readers take the first copy per id over all committed batch folders.
A one-row commit record with the highest merged ``article_row`` follows each
batch folder: a restarted run resumes above that row, however much the export has
grown and however it is cut into batches; an uncommitted folder is ignored and
overwritten, and re-running a committed batch adds nothing new - after the
last batch the table equals the batch ingest.  Only Spark reads and writes
are used, so the folder may live on any shared file system.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import strict_timestamp
from ..operators.ingest import ARTICLE_COLUMNS, first_copy_per_article, usable_article_lines
from .tables import read_if_exists

_COMMITS = "_commits"
_PARTS = "parts"


def clean_batch(raw_batch: DataFrame) -> DataFrame:
    """One batch cleaned as in the batch ingest (dedup within the batch, time parsed)."""
    deduped = first_copy_per_article(usable_article_lines(raw_batch))
    return deduped.withColumn("pub_datetime", strict_timestamp(F.col("pub_datetime"))).select(*ARTICLE_COLUMNS)


def last_commit(spark: SparkSession, root: str) -> int | None:
    """The last committed batch number, if any."""
    commits = read_if_exists(spark, f"{root}/{_COMMITS}")
    if commits is None:
        return None
    row = commits.agg(F.max("batch").alias("b")).first()
    return row["b"] if row and row["b"] is not None else None


def merged_up_to(spark: SparkSession, root: str) -> int | None:
    """The highest ``article_row`` that a committed batch covers, if any."""
    commits = read_if_exists(spark, f"{root}/{_COMMITS}")
    return None if commits is None else commits.agg(F.max("last_row")).first()[0]


def _committed_parts(spark: SparkSession, root: str) -> DataFrame | None:
    last = last_commit(spark, root)
    parts = read_if_exists(spark, f"{root}/{_PARTS}") if last is not None else None
    return None if parts is None else parts.where(F.col("batch") <= last)


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The article table: first copy per id over all committed batch folders."""
    parts = _committed_parts(spark, root)
    if parts is None:
        return None
    return first_copy_per_article(parts.select(*ARTICLE_COLUMNS)).select(*ARTICLE_COLUMNS)


def merge_batch(spark: SparkSession, raw_batch: DataFrame, root: str, batch: int, last_row: int | None = None) -> DataFrame:
    """Merge one raw batch into the stored table and commit it as ``batch``, covering the export up to ``last_row``."""
    incoming = clean_batch(raw_batch)
    parts = _committed_parts(spark, root)
    if parts is not None:
        # compare with the other batches only, so re-running a batch rewrites the same rows
        parts = parts.where(F.col("batch") != batch)
        ids = incoming.select("article_id").distinct()
        stored = (parts.select("article_id", "article_row")
                       .join(ids, parts["article_id"].eqNullSafe(ids["article_id"]), "left_semi")
                       .groupBy("article_id").agg(F.min("article_row").alias("_stored_row")))
        incoming = (incoming.join(stored, incoming["article_id"].eqNullSafe(stored["article_id"]), "left")
                            .where(F.col("_stored_row").isNull() | (F.col("article_row") < F.col("_stored_row")))
                            .select(*[incoming[c] for c in ARTICLE_COLUMNS]))
    incoming.write.mode("overwrite").parquet(f"{root}/{_PARTS}/batch={batch:08d}")
    (spark.createDataFrame([(last_row,)], "last_row long")
          .write.mode("overwrite").parquet(f"{root}/{_COMMITS}/batch={batch:08d}"))
    return current_table(spark, root)


def batch_bounds(raw: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Contiguous ``article_row`` ranges covering the export in ``n_batches`` parts."""
    lo, hi = raw.agg(F.min("article_row"), F.max("article_row")).first()
    if lo is None:
        return []
    width = max(1, math.ceil((hi - lo + 1) / n_batches))
    return [(lo + i * width, min(hi, lo + (i + 1) * width - 1)) for i in range(n_batches) if lo + i * width <= hi]


def merge_in_batches(spark: SparkSession, raw: DataFrame, root: str, n_batches: int = 4,
                     stop_after: int | None = None) -> DataFrame | None:
    """Merge the export in ``n_batches`` ranges of rows, resuming above the last committed row.

    ``stop_after`` stops once that many batches were merged in this call (a
    planned stop); calling again continues where it left off.
    """
    last, merged = last_commit(spark, root), merged_up_to(spark, root)
    if merged is not None:
        raw = raw.where(F.col("article_row") > merged)
    for done, (lo, hi) in enumerate(batch_bounds(raw, n_batches)[:stop_after]):
        batch = done if last is None else last + 1 + done
        merge_batch(spark, raw.where(F.col("article_row").between(lo, hi)), root, batch, hi)
    return current_table(spark, root)
