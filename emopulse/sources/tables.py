"""Declared schemas of the input tables and a reader that enforces them.

Raw exports keep every text column as a string: cleaning decides what is a
null, a number or a time, never the reader.  ``read_declared`` checks the file
schema against the declaration before any data is read, so a missing or
retyped column fails the job at once instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_RAW = T.StructType([
    T.StructField("article_row", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("section_code", T.StringType()),
    T.StructField("pub_datetime", T.StringType()),
    T.StructField("press", T.StringType()),
])

COMMENTS_RAW = T.StructType([
    T.StructField("comment_row", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("comment_date", T.StringType()),
    T.StructField("recommend_count", T.StringType()),
    T.StructField("unrecommend_count", T.StringType()),
    T.StructField("section_code", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

COMMENT_VECTORS = T.StructType([
    T.StructField("comment_row", T.LongType()),
    T.StructField("cls_vec", T.ArrayType(T.FloatType())),
])

LABELED_CORPUS = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])

LABELED_VECTORS = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("cls_vec", T.ArrayType(T.FloatType())),
])

FINE_LABELS = T.StructType([
    T.StructField("fine_id", T.IntegerType()),
    T.StructField("fine_name", T.StringType()),
    T.StructField("coarse_id", T.IntegerType()),
])

EMOTION_CLASSES = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("class_name_ko", T.StringType()),
])

EMOTION_HEAD = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])

KEYWORD_STOPWORDS = T.StructType([T.StructField("word", T.StringType())])

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "news_articles": ARTICLES_RAW,
    "news_comments": COMMENTS_RAW,
    "comment_vectors": COMMENT_VECTORS,
    "labeled_comments": LABELED_CORPUS,
    "labeled_vectors": LABELED_VECTORS,
    "fine_labels": FINE_LABELS,
    "emotion_classes": EMOTION_CLASSES,
    "emotion_head": EMOTION_HEAD,
    "keyword_stopwords": KEYWORD_STOPWORDS,
    "word_vectors": WORD_VECTORS,
}


def _type_matches(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _type_matches(found.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(found) is type(declared)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise if a declared column is missing or has another type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _type_matches(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read a parquet table, enforce ``schema`` and return only its columns.

    The stored schema is looked up on every call, so a table replaced within a
    session is checked again; it is then read with the schema that was checked.
    """
    found = spark.read.parquet(path).schema
    check_schema(found, schema, what or path)
    return spark.read.schema(found).parquet(path).select(*[f.name for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the crawl; the others are small fixed reference tables.
GROWING = {"news_articles", "news_comments", "comment_vectors", "labeled_comments", "labeled_vectors"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table scans as many splits and is returned as it is; a file that
    cannot be split (one row group, one gzip file) would otherwise keep every
    narrow step before the first shuffle - regex cleaning, tokenizing,
    scoring - on a single core.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``base_dir/<name>.parquet``."""
    df = read_declared(spark, table_path(base_dir, name), SCHEMAS[name], name)
    return spread(df) if name in GROWING else df
