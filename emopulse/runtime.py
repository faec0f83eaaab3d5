"""Session-level helpers: where jobs write their tables, and bounded collects."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and result tables below it, and reliable
    ``DataFrame.checkpoint()`` calls use it too.  When the setting is missing we
    only invent one in local mode (tests, a laptop); on a cluster a machine-local
    folder would be lost with the executor, so we refuse instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="emopulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/emopulse/{job}/{uuid.uuid4().hex}"


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small fixed table, failing if it is not as small as promised.

    Used for the reference tables (taxonomy, classes, stop words, classifier
    head) that are inlined into expressions.  Reading ``max_rows + 1`` rows
    proves the bound without ever pulling a large table to the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a small reference table")
    return rows


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame that reads it back.

    Reading the written table cuts the lineage, so a lost executor never forces
    a recomputation of everything upstream.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.parquet(path)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as soon as it ends, for jobs that write every step as a table."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when they are sent to Python workers.

    Executors then need no installed copy of this package for the few
    pandas-UDF helpers (isolation forest, report formatting, gradients).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
