"""Jobs over the crawl tables ``documents``, ``pages`` and ``benchmark`` in ``base_dir``, with production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emopulse.llm.byte_bpe import Vocabulary, encode_documents, read_ranks, vocabulary_path
from emopulse.llm.decontamination import benchmark_leaks
from emopulse.llm.near_duplicates import near_duplicates
from emopulse.llm.phrases import collocations
from emopulse.llm.pitman_yor import score_documents
from emopulse.llm.quality import quality_verdicts
from emopulse.llm.repeated_spans import remove_repeated_spans
from emopulse.llm.shards import shard_documents
from emopulse.llm.token_counts import count_tokens, read_byte_level_tokenizer
from emopulse.llm.token_files import read_token_files, write_token_files
from emopulse.llm.toxicity import score_toxicity
from emopulse.llm.url_rules import judge_urls
from emopulse.runtime import new_workspace, ship_by_value

ship_by_value(__name__)

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its repeated passages removed from all but their first place."""
    return remove_repeated_spans(table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies: two-word shingles, four fifths in common."""
    return near_duplicates(table(spark, base_dir, "documents"), shingle_words=2, percent=80)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with the verdict of the longest url rule that fits it."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, copied or edited."""
    return benchmark_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_verdicts(table(spark, base_dir, "documents").select("doc_id", "lang", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    return judged.select("doc_id", *[F.col(f"quality.{n}") for n in names])


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and give each document's place and checksum."""
    path = f"{new_workspace(spark, 'token-files')}/tokens"
    write_token_files(table(spark, base_dir, "documents"), vocabulary_path("word_bpe_49k.json"), path, end_id=2)

    ids = F.col("token_ids")
    return read_token_files(spark, path, as_bytes=True).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded bytes."""
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(table(spark, base_dir, "documents").select("doc_id", "text"), ranks)

    known = Vocabulary(ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            rows = [x.values.to_numpy() for x in ids]
            sums = [[hashlib.sha256(x).hexdigest() for x in column] for column in ((i.astype("<u4").tobytes() for i in rows), map(known.decode, rows))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids.value_lengths().cast("int64"), *(pa.array(x, "string") for x in sums)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, read_byte_level_tokenizer(vocabulary_path("byte_bpe_50k.json")))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    dealt = shard_documents(table(spark, base_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document by a language model that learns from nine tenths of them."""
    return score_documents(table(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words whose parts attract each other most."""
    return collocations(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
