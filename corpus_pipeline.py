"""The stages that turn crawled documents into training data, each on all that the stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emopulse.llm.byte_bpe import encode_documents, read_ranks, vocabulary_path
from emopulse.llm.decontamination import benchmark_leaks
from emopulse.llm.near_duplicates import near_duplicates
from emopulse.llm.quality import quality_verdicts
from emopulse.llm.repeated_spans import remove_repeated_spans
from emopulse.runtime import new_workspace, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_verdicts(docs).where("quality.kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose five-word shingles have four fifths in common: that with the smallest id.

    Rows are numbered first, so those that repeat an id or have none are told apart.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered = write_table(numbered, f"{new_workspace(spark, 'numbered-documents')}/rows")
    groups = near_duplicates(numbered.select("row", "doc.text"), id_col="row", shingle_words=5, percent=80)
    ranked = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "row")
    kept = (groups.select("row", "component_id").join(numbered.select("row", ranked.alias("rank")), "row")
            .groupBy("component_id").agg(F.min("rank").alias("first")).select("first.row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that repeat across documents from all but their first place."""
    shorter = remove_repeated_spans(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, and count them."""
    encoded = encode_documents(docs, read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken")))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_workspace(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
