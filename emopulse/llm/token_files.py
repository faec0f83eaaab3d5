"""Token ids of a corpus as compact files in document order.

A table of token files is Parquet with one row for each block of consecutive
documents: ``part`` and ``block`` give the order, ``n_tokens`` the ids of each document,
``first_word`` where its Simple-8b words begin, ``words`` and ``escapes`` the packed ids
(little-endian).  A document's place in the stream of all ids follows from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from emopulse.llm.piece_cache import PieceCache, ranges
from emopulse.llm.plain_words import WordEncoder, read_settings
from emopulse.llm.simple8b import pack, unpack
from emopulse.llm.wordhash import split_words, text_blocks
from emopulse.runtime import ship_by_value

ship_by_value(__name__)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``id_col``.

    The tokenizer must drop white space, so that each word's ids do not depend on its
    neighbours; each distinct word is encoded once.  ``end_id`` is appended to every
    document.  Null and blank texts have no other ids.  Null ids come first, rows with
    equal ids stand in any order.
    """
    settings = read_settings(Path(tokenizer_path).read_text(encoding="utf-8"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cache, block = WordEncoder(settings), PieceCache(limit=300_000), 0
        part = TaskContext.get().partitionId()
        # A few hundred rows at a time: a batch's texts as Python strings would take as much room again.
        for batch in (whole.slice(k, 500) for whole in batches for k in range(0, len(whole), 500)):
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts, 500_000):
                words = split_words(texts[a:b], fold=False)
                joined = b" ".join((t or "").encode("utf-8", "surrogatepass") for t in texts[a:b])

                def new_words(index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    distinct = [joined[i:j].decode("utf-8", "replace") for i, j in zip(words.starts[index].tolist(), words.ends[index].tolist())]
                    return model.encode(distinct)

                place, count = cache.find(words.hashes, new_words)
                first = np.concatenate(([0], np.cumsum(count)))[words.first]
                ids = cache.ids[ranges(place, count)]
                if end_id is not None:
                    ids = np.insert(ids, first[1:], end_id)
                    first = first + np.arange(len(first))
                packed, first_word, escaped = pack(ids, first)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "ids": batch.column("id").slice(a, b - a).to_pylist(), "n_tokens": np.diff(first).tolist(),
                    "first_word": first_word.tolist(), "words": packed.astype("<u8").tobytes(), "escapes": escaped.astype("<u4").tobytes(),
                }], schema=arrow)
                block += 1

    schema = StructType([
        StructField("part", IntegerType()), StructField("block", IntegerType()), StructField("ids", ArrayType(docs.schema["id"].dataType)),
        StructField("n_tokens", ArrayType(LongType())), StructField("first_word", ArrayType(LongType())),
        StructField("words", BinaryType()), StructField("escapes", BinaryType())])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    docs.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", as_bytes: bool = False) -> DataFrame:
    """The documents in the files at ``path``: ``id_col``, ``start`` (ids of all documents before it) and ``token_ids``.

    ``token_ids`` is an array, or with ``as_bytes`` the ids as little-endian unsigned
    32-bit integers, which take half the room.
    """
    files = spark.read.parquet(path)
    sizes = files.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    # Parts are as few as the partitions that wrote them; blocks are summed inside their part.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("part", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("block_start"))
    starts = blocks.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                n = np.array(batch.column("n_tokens")[row].as_py(), np.int64)
                ids = unpack(np.frombuffer(batch.column("words")[row].as_py(), "<u8"), np.array(batch.column("first_word")[row].as_py(), np.int64), n,
                             np.frombuffer(batch.column("escapes")[row].as_py(), "<u4"))
                first = np.concatenate(([0], np.cumsum(n)))
                if as_bytes:
                    lists = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                else:
                    lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int64)))
                start = batch.column("start")[row].as_py() + first[:-1]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(start), lists], [id_col, "start", "token_ids"])

    schema = StructType([StructField(id_col, files.schema["ids"].dataType.elementType), StructField("start", LongType()), StructField("token_ids", BinaryType() if as_bytes else ArrayType(LongType(), False))])
    return files.join(starts, ["part", "block"]).mapInArrow(decode, schema)
