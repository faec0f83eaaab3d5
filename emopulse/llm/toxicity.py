"""How likely each text is toxic, judged by its words after their disguise is taken off.

A noisy channel turns words into look-alikes: digits and signs for letters, signs or spaces between
letters, letters said many times.  ``restore`` undoes it by a Viterbi search through all readings of
a disguised word, under a model of which letters follow which in the whole corpus.  A
logistic model then weighs the restored text's words and word beginnings; it
learns from a bounded sample of labelled documents, everything else covers all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emopulse.llm.wordhash import SPACE, byte_slice_hashes, mix, text_blocks
from emopulse.runtime import bounded_rows, new_workspace, ship_by_value, write_table

ship_by_value(__name__)

SAMPLE_DOCUMENTS = 10_000
"""Labelled documents that the weights are fitted on, about: they are drawn by a hash of the id."""
FEATURES = 500
"""Words and word beginnings that have a weight."""
BEGINNINGS = (3, 4, 5)
"""Lengths in bytes of the word beginnings that are weighed besides whole words."""

LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SWAPPED, SKIPPED, REPEATED, APART, NO_LETTER = 1.0, 0.5, 0.5, 1.0, 7.0
"""Price, in natural logarithms, of a look-alike, an ignored sign, a letter said over and over, a sign that does part two words, and a look-alike that does."""

LETTERS = 28
"""Letters the model tells apart: word end, a to z, and all others as one."""
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 27
_SWAP = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES if c != "!"])
_SIGN = (_LETTER == 0) & ~SPACE


def letter_counts(joined: np.ndarray) -> np.ndarray:
    """How often each letter follows each two others within words, as a flat table."""
    codes = _LETTER[joined].astype(np.int64)
    codes = codes[(codes > 0) | np.concatenate(([True], codes[:-1] > 0))]
    codes = np.repeat(codes, np.where(codes, 1, 2))
    return np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Price of each letter after two others: the negative logarithm of its probability."""
    table = counts.reshape(LETTERS, LETTERS, LETTERS).astype(float)
    pairs = table.sum(axis=0) + 0.1
    pairs /= pairs.sum(axis=1, keepdims=True)
    return -np.log((table + 5 * pairs) / (table.sum(axis=2, keepdims=True) + 5))


def _readings(sign: str, times: int) -> Iterator[tuple[str, float]]:
    """What a sign that stands ``times`` times in a row may mean, with the price."""
    price = REPEATED if times > 2 else 0.0
    if sign.isalpha():
        for n in ([times] if times < 3 else [1, 2]):
            yield sign * n, price
        return
    for letter in LOOKALIKES.get(sign, ""):
        for n in ([times] if times < 3 else [1, 2]):
            yield letter * n, price + SWAPPED * n
    yield " ", NO_LETTER if sign in LOOKALIKES else APART
    if sign not in LOOKALIKES:
        yield "", SKIPPED


def restore(word: str, prices: Sequence[Sequence[Sequence[float]]]) -> str:
    """The likeliest plain reading of a disguised word in lower case; it may be several words."""
    paths = {(0, 0): (0.0, None)}
    for sign, run in groupby(word):
        longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        readings = list(_readings(sign, sum(1 for _ in run)))
        for (a, b), (cost, path) in paths.items():
            for text, price in readings:
                x, y, total = a, b, cost + price
                for letter in text:
                    if letter == " ":
                        total += prices[x][y][0] if y else 0.0
                        x = y = 0
                    else:
                        code = ord(letter) - 96 if "a" <= letter <= "z" else 27
                        total += prices[x][y][code]
                        x, y = y, code
                if (x, y) not in longer or total < longer[x, y][0]:
                    longer[x, y] = total, (path, text) if text else path
        paths = longer
    _, path = min(((cost + (prices[a][b][0] if b else 0.0), path) for (a, b), (cost, path) in paths.items()), key=lambda end: end[0])
    parts = []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts)).strip()


class Spans(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray


def _runs(mask: np.ndarray) -> Spans:
    edges = np.diff(np.concatenate(([0], mask.view(np.int8), [0])))
    return Spans(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def disguised_words(joined: np.ndarray) -> Spans:
    """Words with a look-alike, a sign between letters or a letter three times in a row, and rows of three or more lone letters."""
    words = _runs(~SPACE[joined])
    letter = _LETTER[joined] > 0

    def count(mask: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))

    letters = count(letter)
    has_letter = letters[words.ends] > letters[words.starts]
    again = np.zeros(len(joined), bool)
    again[2:] = letter[2:] & (joined[2:] == joined[1:-1]) & (joined[2:] == joined[:-2])
    odd = count(_SWAP[joined] | again)
    odd = odd[words.ends] > odd[words.starts]
    # Signs between the first and the last letter of a word.
    places = np.flatnonzero(letter)
    signs = count(_SIGN[joined])
    if len(places):
        first = places[np.minimum(letters[words.starts], len(places) - 1)]
        last = places[np.maximum(letters[words.ends] - 1, 0)]
        odd |= has_letter & (signs[np.maximum(last, first)] > signs[first])
    odd &= has_letter
    lone = (words.ends - words.starts == 1) & has_letter
    rows = _runs(lone)
    long_ = rows.ends - rows.starts >= 3
    in_row = np.zeros(len(lone) + 1, np.int64)
    np.add.at(in_row, rows.starts[long_], 1)
    np.add.at(in_row, rows.ends[long_], -1)
    odd &= np.cumsum(in_row)[:-1] == 0
    return Spans(np.concatenate((words.starts[odd], words.starts[rows.starts[long_]])), np.concatenate((words.ends[odd], words.ends[rows.ends[long_] - 1])))


class Reader:
    """Reads texts as sets of features: their words and word beginnings, restored where disguised."""

    def __init__(self, prices: np.ndarray, known: int = 100_000):
        self.prices, self.limit = prices.tolist(), known
        self.known: dict[bytes, bytes] = {}

    def _restored(self, word: bytes) -> bytes:
        if word not in self.known:
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[word] = restore(word.decode("utf-8", "replace"), self.prices).encode()
        return self.known[word]

    def features(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Text and feature of every distinct pair."""
        raw = [(text or "").lower().encode("utf-8", "replace") for text in texts]
        joined = np.frombuffer(b" \n ".join([b"", *raw, b""]), np.uint8).copy()
        offsets = np.cumsum([3, *(len(r) + 3 for r in raw)])
        # Lone letters of two texts are no row: a sign stands between them.
        joined[offsets - 2] = ord("#")
        hidden = disguised_words(joined)
        text = joined.tobytes()
        plain = [self._restored(text[a:b]) for a, b in zip(hidden.starts.tolist(), hidden.ends.tolist())]
        for a, b in zip(hidden.starts.tolist(), hidden.ends.tolist()):
            joined[a:b] = 0x20
        extra = np.frombuffer(b" ".join([b"", *plain, b""]), np.uint8)
        owner = np.searchsorted(offsets, hidden.starts, side="right") - 1
        plain_ends = np.cumsum([1, *(len(p) + 1 for p in plain)])
        parts = []
        for data, owners, bounds in ((joined, np.arange(len(raw)), offsets), (extra, owner, plain_ends)):
            words = _runs(_LETTER[data] > 0)
            if len(words.starts):
                _, place, back = np.unique(byte_slice_hashes(data, *words), return_index=True, return_inverse=True)
                begin, end = words.starts[place], words.ends[place]
                kinds = [byte_slice_hashes(data, begin, end)]
                for n in BEGINNINGS:
                    kinds.append(np.where(end - begin >= n, mix(byte_slice_hashes(data, begin, np.minimum(begin + n, end)) + np.uint64(n)), kinds[0]))
                of = owners[np.searchsorted(bounds, words.starts, side="right") - 1]
                # Each word once for each text, then its features.
                pair = np.unique(of * len(place) + back)
                of, word = np.divmod(pair, len(place))
                parts += [(of, kind[word]) for kind in kinds]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*parts))


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((text, feature))
    text, feature = text[order], feature[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return text[new], feature[new]


def corpus_letters(docs: DataFrame) -> np.ndarray:
    """``letter_counts`` of all texts; the driver gets one row for each of the table's cells."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                total += letter_counts(np.frombuffer(" ".join(["", *(t or "" for t in texts[a:b]), ""]).lower().encode("utf-8", "replace"), np.uint8))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    rows = docs.select("text").mapInArrow(counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(LETTERS**3, np.int64)
    for row in bounded_rows(rows, LETTERS**3, "letter counts"):
        table[row.cell] = row.n
    return table


def telling_features(sample: DataFrame, prices: np.ndarray) -> np.ndarray:
    """The features whose presence says most about the label of ``sample (text, toxic)``, ascending."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(prices)
        for batch in batches:
            texts, toxic = batch.column("text").to_pylist(), batch.column("toxic").to_numpy()
            for a, b in text_blocks(texts):
                text, feature = _distinct(*reader.features(texts[a:b]))
                found, back = np.unique(feature, return_inverse=True)
                marked = np.bincount(back, toxic[a:b][text], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(back, minlength=len(found))), pa.array(marked)],
                                                 ["feature", "n", "marked"])

    total, marked = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    found = sample.mapInArrow(counts, "feature long, n long, marked long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
    # Deviation from the number expected by chance, in standard errors.
    share = marked / total if total else 0.0
    telling = F.abs(F.col("marked") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    rows = found.where("n > 2").orderBy(telling.desc(), "feature").limit(FEATURES).select("feature").collect()
    return np.sort(np.array([r.feature for r in rows], np.int64).view(np.uint64))


def present(reader: Reader, texts: Sequence[str | None], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and index of each of ``features`` that stands in it."""
    text, feature = reader.features(texts)
    if not len(features):
        return text[:0], text[:0]
    index = np.minimum(np.searchsorted(features, feature), len(features) - 1)
    hit = features[index] == feature
    return np.divmod(np.unique(text[hit] * len(features) + index[hit]), len(features))


def fit_weights(rows: Sequence[tuple[Sequence[int], int]], features: int, steps: int = 300, decay: float = 0.3) -> np.ndarray:
    """Weights of a logistic model, the last one for all texts, from each text's features and label."""
    weights = np.zeros(features + 1)
    if not rows:
        return weights
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    index = np.concatenate([np.asarray(r[0], np.int64) for r in rows])
    label = np.array([r[1] for r in rows], float)
    share = (label.sum() + 0.5) / (len(label) + 1)
    weights[-1] = np.log(share / (1 - share))
    mean, square = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.bincount(owner, weights[index], minlength=len(label)) - weights[-1])) - label
        slope = np.append(np.bincount(index, error[owner], minlength=features) + decay * weights[:-1], error.sum()) / len(label)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``id, held_out, score`` of every document: the probability that its label would be 1.

    ``labels`` has the columns ``id_col`` and ``label_col`` (0 or 1; others and nulls are not used).  Documents where
    ``held_out``, an expression over ``docs``, is true teach nothing about labels.  The score depends on the text alone: equal texts
    score alike, and null, empty and blank texts get the score of a text without any telling word.  Without labels every
    score is one half.  Repeated rows stay; other columns of ``docs`` are not used.
    """
    folder = new_workspace(docs.sparkSession, "toxicity")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    prices = letter_model(corpus_letters(rows))
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
    marked = rows.where("not held_out").select("id").join(marks, "id").count()
    drawn = marks.where(F.pmod(F.xxhash64("id"), F.lit(max(marked, 1))) < SAMPLE_DOCUMENTS)
    sample = write_table(rows.where("not held_out").join(drawn, "id").select("text", "toxic"), f"{folder}/sample")
    features = telling_features(sample.repartition(sample.sparkSession.sparkContext.defaultParallelism), prices)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(prices)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                text, index = present(reader, texts[a:b], features)
                bounds = np.searchsorted(text, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(index, pa.int32())), batch.column("toxic").slice(a, b - a)],
                                                 ["found", "toxic"])

    # A row for each document of the sample, with at most as many numbers as there are features.
    known = sample.mapInArrow(read, "found array<int>, toxic int").orderBy(F.hash("found"), "found", "toxic").collect()
    weights = fit_weights([(r.found, r.toxic) for r in known], len(features))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(prices)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts):
                text, index = present(reader, texts[a:b], features)
                total = np.bincount(text, weights[index], minlength=b - a) + weights[-1]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), pa.array(1 / (1 + np.exp(-total)))], [id_col, "held_out", "score"])

    schema = StructType([StructField(id_col, rows.schema["id"].dataType), rows.schema["held_out"], StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema)
