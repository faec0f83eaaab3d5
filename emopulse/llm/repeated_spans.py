"""Passages that repeat across a corpus: hashed runs of sentences, joined globally, cut from all but their first place.

Sentences end after ``.``, ``!`` or ``?`` before white space, and at line breaks.  From
every sentence one run starts that takes as many following sentences as it needs for
``min_words`` words, two at least unless the first alone has twice that many.  Likewise one
run ends with every sentence, so that both ends of a repeated passage are covered.  A run's
hash is that of its words, so layout and the case of A-Z do not matter.  Where a run occurs
more than once, its first place (smallest id, then smallest position) stays and the
sentences of every other place go.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emopulse.llm.wordhash import slice_hashes, split_words, text_blocks
from emopulse.runtime import new_workspace, ship_by_value, write_table

ship_by_value(__name__)

MIN_WORDS = 25
"""Words that a repeated run must have: below half of the shortest passage worth removing, above stock phrases."""


class Sentences(NamedTuple):
    words: np.ndarray
    """Hashes of all words."""
    begin: np.ndarray
    """Index of each sentence's first word, and the number of words at the end."""
    first: np.ndarray
    """Index of each text's first sentence, and the number of sentences at the end."""
    place: np.ndarray
    """Byte at which each sentence starts in its own text."""


def split_sentences(raw: list[bytes], texts: list[str | None]) -> Sentences:
    """The sentences of each text; ``raw`` are the same texts in UTF-8."""
    words = split_words(texts)
    joined = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    offsets = np.cumsum([0, *(len(r) + 1 for r in raw)])
    opens = np.zeros(len(words.hashes) + 1, bool)
    opens[words.first] = True
    last = joined[words.ends[:-1] - 1]
    breaks = np.cumsum(joined == ord("\n"))
    opens[1:-1] |= np.isin(last, [ord("."), ord("!"), ord("?")]) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]- 1])
    begin = np.flatnonzero(opens[:-1])
    first = np.searchsorted(begin, words.first)
    place = words.starts[begin] - np.repeat(offsets[:-1], np.diff(first))
    return Sentences(words.hashes, np.append(begin, len(words.hashes)), first, place)


def sentence_runs(found: Sentences, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first sentence, sentence after the last, and hash of every run; sentences count from each text's first."""
    begin, n = found.begin, len(found.begin) - 1
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    k = np.arange(n)
    after = np.maximum(np.searchsorted(begin, begin[:-1] + min_words), k + 2)
    after = np.where(np.diff(begin) >= 2 * min_words, k + 1, after)
    fits = after <= found.first[owner + 1]
    before = np.minimum(np.searchsorted(begin, begin[1:] - min_words, side="right") - 1, k - 1)
    before = np.where(np.diff(begin) >= 2 * min_words, k, before)
    reaches = before >= found.first[owner]
    # Many runs are the shortest from either end, and count once.
    run, after = np.divmod(np.unique(np.concatenate([k[fits] * (n + 1) + after[fits], before[reaches] * (n + 1) + k[reaches] + 1])), n + 1)
    hashes = slice_hashes(found.words, begin[run], begin[after])
    base = found.first[owner[run]]
    return owner[run], run - base, after - base, hashes.view(np.int64)


def find_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """All runs of ``docs (id, text_key, text)``; ``again`` marks those that stand earlier in the same text."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts[a:b]]
                owner, start, stop, hashes = sentence_runs(split_sentences(raw, texts[a:b]), min_words)
                order = np.lexsort((start, hashes, owner))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (owner[order[1:]] == owner[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]])
                ids = batch.select(["id", "text_key"]).slice(a, b - a).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(hashes), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(again)],
                    ["id", "text_key", "run", "start", "stop", "again"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(runs, f"id {kind}, text_key long, run long, start int, stop int, again boolean")


def cut_sentences(texts: list[str | None], cuts: list[list[int] | None]) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Each text without the sentences in its cuts (``start, stop, start, stop, ...``), its sentences, and how many went."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    found = split_sentences(raw, texts)
    removed = np.zeros(len(texts), np.int64)
    out = list(texts)
    for i, cut in enumerate(cuts):
        if cut:
            place = found.place[found.first[i]:found.first[i + 1]]
            gone = np.zeros(len(place) + 1, np.int64)
            np.add.at(gone, cut[::2], 1)
            np.add.at(gone, cut[1::2], -1)
            gone = np.cumsum(gone)[:-1] > 0
            removed[i] = gone.sum()
            bounds = [*place.tolist(), len(raw[i])]
            parts = [raw[i][bounds[k]:bounds[k + 1]] for k in np.flatnonzero(~gone)]
            out[i] = b"".join(parts).decode("utf-8", "surrogatepass").rstrip()
    return out, np.diff(found.first), removed


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Cut from each text the sentences of every repeated run that is not the run's first place.

    Returns the rows and columns of ``docs`` with the shortened text, and the columns
    ``n_sentences`` and ``n_removed`` (replaced if ``docs`` has them).  A text that
    repeats others throughout becomes empty; null, empty and blank texts stay as they
    are.  Rows with the same id and text are one place, so neither loses anything to
    the other.  A row without an id comes after all that have one; runs found only in
    such rows stay.
    """
    folder = new_workspace(docs.sparkSession, "repeated-spans")
    key = F.xxhash64(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("text_key"), F.col(text_col).alias("text"))
    runs = write_table(find_runs(rows, min_words), f"{folder}/runs")
    # Of each run, the number of places and the first id: both are summed before the shuffle, however common the run.
    repeated = (runs.where("not again").groupBy("run").agg(F.min("id").alias("first_id"), F.count("*").alias("places"))
                .where("places > 1 and first_id is not null").select("run", "first_id"))
    later = runs.where("not again").join(repeated, "run").where("id is null or id > first_id").select("id", "text_key", "start", "stop")
    cuts = (later.union(runs.where("again").select("id", "text_key", "start", "stop"))
            .groupBy("id", "text_key").agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("cuts")))
    # The other columns travel in one struct, so their names cannot clash with ours.
    others = [c for c in docs.columns if c not in (text_col, "n_sentences", "n_removed")]
    whole = docs.select(F.struct(*others).alias("others"), F.col(id_col).alias("id"), key.alias("text_key"), F.col(text_col).alias("text"))
    whole = (whole.alias("d").join(cuts.alias("c"), F.expr("d.id <=> c.id and d.text_key = c.text_key"), "left")
             .select("others", "text", "cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column("text").to_pylist(), batch.column("cuts").to_pylist()
            for a, b in text_blocks(texts):
                columns = [pa.array(x) for x in cut_sentences(texts[a:b], cuts[a:b])]
                columns[0] = columns[0].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("others").slice(a, b - a), *columns], ["others", "text", "n_sentences", "n_removed"])

    schema = StructType([whole.schema["others"], StructField("text", StringType()),
                         StructField("n_sentences", LongType()), StructField("n_removed", LongType())])
    done = whole.mapInArrow(cut, schema)
    kept = [F.col("text").alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in docs.columns if c in (text_col, *others)]
    return done.select(*kept, "n_sentences", "n_removed")
