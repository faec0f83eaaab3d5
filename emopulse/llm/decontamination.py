"""Training passages that copy benchmark items: shared word pairs count as seeds, then local alignment.

An item is aligned with a passage by Smith-Waterman (equal words 2, other pairs -1, gaps
-1).  The score is the share of what the item scores against itself, so edited copies
still score high.

Only places that can reach the least score ``s`` are aligned, and all of them are.  An
alignment of an item of ``L`` words with ``m`` equal words and ``e`` edits reaches it if
``2m - e >= 2sL``.  So at most ``m - sL`` of the ``m - 1`` steps from one equal word to the next
hold two edits or more, and ``sL - 1`` steps or more hold one at most: there both words stand
at most two places apart, in the item and in the text.  The alignment covers at most
``(3 - 2s)L`` words of the text, so these pairs lie close together.

Items are the query set: they are sent to the tasks in blocks of bounded size, each
block meets all documents, and more items mean more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emopulse.llm.wordhash import Words, mix, split_words, text_blocks
from emopulse.runtime import ship_by_value

ship_by_value(__name__)

MIN_WORDS = 3
MIN_SCORE = 0.5
BLOCK_CHARS = 8_000_000
"""Characters of benchmark text that are sent to the tasks at once."""
_FILTER_BITS = 22
_MAX_HITS = 4_000_000
"""Hits that are held at once, unless one text alone has more."""


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every two words of one text that stand one or two places apart."""
    end = np.repeat(words.first[1:], np.diff(words.first))
    at = [np.flatnonzero(np.arange(len(end)) + apart < end) for apart in (1, 2)]
    hashes = [mix(words.hashes[a] * np.uint64(3) + words.hashes[a + apart]) for apart, a in enumerate(at, 1)]
    return np.concatenate(hashes), np.concatenate(at)


class Seeds:
    """Word pairs of the items, sorted by hash, with the word of all items' words where each starts."""

    def __init__(self, items: Words):
        hashes, word = word_pairs(items)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.word = hashes[order], word[order]
        self.item = np.repeat(np.arange(len(items.first) - 1), np.diff(items.first))
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text, word in the text, and word of the items of every shared pair, for some texts at a time."""
        pairs, at = word_pairs(words)
        maybe = np.flatnonzero(self.seen[pairs >> np.uint64(64 - _FILTER_BITS)])
        maybe = maybe[np.argsort(at[maybe], kind="stable")]
        pairs, at = pairs[maybe], at[maybe]
        low, high = (np.searchsorted(self.hashes, pairs, side=s) for s in ("left", "right"))
        found = np.flatnonzero(high > low)
        at, low, count = at[found], low[found], (high - low)[found]
        until = np.concatenate(([0], np.cumsum(count)))
        bounds = np.searchsorted(at, words.first)
        start = 0
        while start < len(bounds) - 1:
            fits = np.searchsorted(until[bounds], until[bounds[start]] + _MAX_HITS, side="right") - 1
            stop = max(start + 1, int(fits))
            part = slice(bounds[start], bounds[stop])
            n = count[part]
            seed = np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)
            place = np.repeat(at[part], n)
            text = np.searchsorted(words.first, place, side="right") - 1
            yield text, place - words.first[text], self.word[seed]
            start = stop


def likely_places(words: Words, items: Words, seeds: Seeds, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, item, and first and last word but one of every passage that shares enough pairs with the item."""
    size = np.diff(items.first)
    reach = np.ceil((3 - 2 * min_score) * size).astype(np.int64)
    need = np.maximum(1, np.ceil(min_score * size - 1 - 1e-9))
    places = [np.empty((0, 3), np.int64)]
    for text, at, word in seeds.hits(words):
        # Text and stretch, then the item's word: each word of an item counts once in a stretch.
        stretches = int(at.max(initial=0)) + 1
        found = np.unique((text * stretches + at // reach[seeds.item[word]]) * len(seeds.item) + word)
        where, item = found // len(seeds.item), seeds.item[found % len(seeds.item)]
        first = np.flatnonzero(np.concatenate(([True], (where[1:] != where[:-1]) | (item[1:] != item[:-1])))[:len(found)])
        n, where, item = np.diff(np.append(first, len(found))), where[first], item[first]
        order = np.lexsort((where, item))
        n, where, item = n[order], where[order], item[order]
        # An alignment lies in two neighbouring stretches at most.
        follows = (item[1:] == item[:-1]) & (where[1:] == where[:-1] + 1) & (where[1:] % stretches > 0)
        both = n + np.append(n[1:] * follows, 0)[:len(n)]
        enough = both >= need[item]
        places.append(np.stack([where // stretches, item, where % stretches], axis=1)[enough])
    text, item, stretch = np.concatenate(places).T
    low = np.maximum(words.first[text], words.first[text] + (stretch - 1) * reach[item])
    high = np.minimum(words.first[text + 1], words.first[text] + (stretch + 2) * reach[item])
    return text, item, low, high


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the item's score against itself."""
    lengths = np.array([len(i) for i in items])
    a = np.zeros((len(items), lengths.max()), np.uint64)
    b = np.ones((len(items), max(map(len, passages))), np.uint64)
    for k, (item, passage) in enumerate(zip(items, passages)):
        a[k, :len(item)], b[k, :len(passage)] = item, passage
    step = np.arange(1, b.shape[1] + 1, dtype=np.int32)
    row, best = np.zeros((len(items), b.shape[1] + 1), np.int32), np.zeros(len(items), np.int32)
    for i in range(a.shape[1]):
        cell = np.maximum(row[:, :-1] + np.where(b == a[:, i, None], 2, -1), row[:, 1:] - 1)
        # A gap along the passage costs 1 a word: the best earlier cell less its distance.
        row[:, 1:] = np.maximum(np.maximum.accumulate(np.maximum(cell, 0) + step, axis=1) - step, 0)
        best = np.maximum(best, row.max(axis=1))
    return best / (2 * lengths)


def score_places(words: Words, items: Words, seeds: Seeds, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and best score of each pair of a text and an item that may reach ``min_score``."""
    text, item, low, high = likely_places(words, items, seeds, min_score)
    size = np.diff(items.first)[item]
    scores = np.zeros(len(text))
    order = np.argsort(size, kind="stable")
    start = 0
    while start < len(order):
        stop = start + max(1, min(512, 4_000_000 // int(6 * size[order[start]] + 1)))
        part = order[start:stop]
        part = part[size[part] <= 2 * size[part[0]]]
        scores[part] = alignment_scores([items.hashes[items.first[i]:items.first[i + 1]] for i in item[part]],
                                        [words.hashes[a:b] for a, b in zip(low[part], high[part])])
        start += len(part)
    pairs, back = np.unique(np.stack([text, item], axis=1), axis=0, return_inverse=True)
    best = np.zeros(len(pairs))
    np.maximum.at(best, back.ravel(), scores)
    return pairs[:, 0], pairs[:, 1], best


def _leaks_of_block(docs: DataFrame, rows: list, schema: StructType, min_score: float) -> DataFrame:
    items = split_words([row.text for row in rows])
    seeds = Seeds(items)
    item_ids = pa.array([row.id for row in rows])  # sent with the task, as the seeds are

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                text, item, score = score_places(split_words(texts[a:b]), items, seeds, min_score)
                leaked = score >= min_score
                if leaked.any():
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(a + text[leaked])), item_ids.take(pa.array(item[leaked])), pa.array(score[leaked])],
                        schema.names)

    return docs.mapInArrow(align, schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", min_words: int = MIN_WORDS, min_score: float = MIN_SCORE,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that hold a copy of a benchmark item: ``id_col``, ``item_id_col`` and the best ``score`` (``min_score`` to 1).

    A document has one row for each item that it leaks, and none if it is clean.  Null
    and blank texts leak nothing.  Items with fewer than ``min_words`` words cannot
    be told from ordinary phrases and are left out.  Repeated rows on either side give
    repeated rows; null ids are passed on.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    items = items.where(F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")) >= min_words)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    schema = StructType([StructField(id_col, docs.schema["id"].dataType), StructField(item_id_col, items.schema["id"].dataType),
                         StructField("score", DoubleType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        if rows:
            out = out.union(_leaks_of_block(docs, rows, schema, min_score))
    return out
