"""Raw exports as files: CSV with every column a string, and per-split corpus files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import nullify_tokens
from .csv_export import read_csv_export
from .tables import LABELED_CORPUS, check_schema


def scan_csv_strings(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header, every column as text, null tokens as nulls.

    Large files are split although quoted values may hold line breaks (see ``csv_export``).
    With ``schema`` the header must provide its columns, in any order.
    """
    return nullify_tokens(read_csv_export(spark, path, None if schema is None else schema.fieldNames()))


def scan_labeled_splits(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """Load one file set per split (``{"train": path, ...}``) as one corpus with a ``split`` column."""
    parts = []
    for split, path in paths.items():
        df = spark.read.format(fmt).load(path)
        declared = T.StructType([f for f in LABELED_CORPUS.fields if f.name != "split"])
        check_schema(df.schema, declared, f"{split} split at {path}")
        parts.append(df.select("ID", F.lit(split).alias("split"), "text", "labels"))
    if not parts:
        raise ValueError("no split paths given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
