"""Idempotent table updates for ``foreachBatch`` sinks.

Spark's file sink only appends.  Here every micro-batch writes a folder of its
own, and readers take the latest version: of each row (``read_latest``), or of all
rows of a group together (``latest_groups``).  Nothing that an earlier batch wrote is
changed, so a batch that dies halfway loses nothing; its replay overwrites its own
folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_groups(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of the last batch that wrote each group (by ``keys``); a batch writes a group as a whole."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return versions.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest")


def append_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay overwrites the same folder."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows of a per-batch table, keeping the row of the latest batch for each key."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "batch_id"]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), "batch_id").alias("r"))
    return latest.select(key, "r.*")

