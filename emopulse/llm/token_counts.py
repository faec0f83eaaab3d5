"""Token counts of documents without their tokens: each distinct piece is counted once, then summed by document.

A byte-level BPE tokenizer never merges across the pieces that its pattern cuts, so a
text has as many tokens as its pieces have together.  A task counts the distinct
pieces of its documents with the tokenizer and joins these counts to the pieces of
each document; neither ids nor pieces leave the task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emopulse.llm.byte_bpe import PieceCutter
from emopulse.llm.piece_cache import PieceCache
from emopulse.llm.wordhash import byte_slice_hashes, text_blocks
from emopulse.runtime import ship_by_value

ship_by_value(__name__)

AT_ONCE = 2_000
"""Pieces given to the library in one call: its results are large."""


def read_byte_level_tokenizer(path: str) -> str:
    """The text of a tokenizer file, if its counts are the sums of its pieces' counts."""
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    cutter = spec["pre_tokenizer"] or {}
    plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
    if spec["normalizer"] or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return text


def split_specials(texts: list[str | None], specials: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The parts of the texts between special tokens, each part's text, and the number of special tokens in each text."""
    found = np.zeros(len(texts), np.int64)
    pattern = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
    parts, owner = [], []
    for i, text in enumerate(texts):
        pieces = pattern.split(text or "")
        found[i] = len(pieces) - 1
        parts += pieces
        owner += [i] * len(pieces)
    return parts, np.array(owner, np.int64), found


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with its text replaced by ``count_col``, the number of tokens that the tokenizer gives for it.

    ``tokenizer`` comes from :func:`read_byte_level_tokenizer`.  Special tokens that stand in a
    text count as one each; none are added.  Null and empty texts have 0.  Other
    columns are passed on, except one named ``count_col``.
    """
    others = [c for c in docs.columns if c not in (text_col, count_col)]
    given = docs.select(F.struct(F.lit(0).alias("row"), *others).alias("others"), F.col(text_col).alias("text"))
    specials = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    cutter = PieceCutter()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        model, cache = Tokenizer.from_str(tokenizer), PieceCache()
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                parts, owner, total = split_specials(texts[a:b], specials)
                raw, start, end, first = cutter.cut(parts)

                def new_pieces(index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    joined = raw.tobytes()
                    pieces = [joined[i:j].decode("utf-8", "replace") for i, j in zip(start[index].tolist(), end[index].tolist())]
                    counts = [len(e.ids) for k in range(0, len(pieces), AT_ONCE) for e in model.encode_batch_fast(pieces[k:k + AT_ONCE], add_special_tokens=False)]
                    return np.zeros(0, np.uint32), np.array(counts, np.int64)

                _, tokens = cache.find(byte_slice_hashes(raw, start, end), new_pieces)
                sums = np.concatenate(([0], np.cumsum(tokens)))
                np.add.at(total, owner, sums[first[1:]] - sums[first[:-1]])
                yield pa.RecordBatch.from_arrays([batch.column("others").slice(a, b - a), pa.array(total)], ["others", "n"])

    schema = StructType([given.schema["others"], StructField("n", LongType())])
    return given.mapInArrow(count, schema).select(*[F.col("others").getField(c).alias(c) for c in others], F.col("n").alias(count_col))
