"""The classifier head as a weight table: one row per class, weights and bias.

Saving writes parquet; loading checks the schema and returns the same rows,
bit for bit, since parquet stores doubles exactly.

A model folder keeps every published head and a table of commits, whose latest
row names the current one.  A head is written first and committed second, so a job that
dies in between leaves the old model current.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .tables import EMOTION_HEAD, read_declared


def save_head(head: DataFrame, path: str) -> str:
    """Write the head (``class_id, weights, bias``) to ``path``."""
    (head.select("class_id", "weights", "bias")
         .coalesce(1)
         .write.mode("overwrite").parquet(path))
    return path


def load_head(spark: SparkSession, path: str) -> DataFrame:
    """Read a head written by :func:`save_head`."""
    return read_declared(spark, path, EMOTION_HEAD, "classifier head")


def _latest_commit(spark: SparkSession, models: str):
    try:
        commits = spark.read.schema("version long, name string").parquet(f"{models}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.orderBy("version", "name", ascending=False).first()


def publish_head(head: DataFrame, models: str) -> int:
    """Make ``head`` the current model of the folder ``models``; returns its version, from 1."""
    spark = head.sparkSession
    latest = _latest_commit(spark, models)
    version, name = (latest.version if latest else 0) + 1, uuid.uuid4().hex
    save_head(head, f"{models}/heads/{name}")
    spark.createDataFrame([(version, name)], "version long, name string").coalesce(1).write.mode("append").parquet(f"{models}/commits")
    return version


def load_current_head(spark: SparkSession, models: str) -> DataFrame:
    """The head published last in the folder ``models``."""
    latest = _latest_commit(spark, models)
    if latest is None:
        raise FileNotFoundError(f"no model has been published in {models}")
    return load_head(spark, f"{models}/heads/{latest.name}")
