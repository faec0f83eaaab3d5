"""Phrases whose words stand together more often than their parts would suggest, per language.

Texts are split into pieces at punctuation and line breaks, and pieces into words.  They
are written as blocks of one language with plain separators, about a megabyte each.  In each
block every run of up to ``longest`` words gets a Rabin-Karp fingerprint from running
polynomial sums; a block sends each distinct fingerprint once, with its count and a pointer
to one of its places, so a phrase costs the same however common it is.  Fingerprints are
dealt by their first bits into buckets, in several turns if there are very many, until a
bucket fits into a task.  Only those found often enough are looked up in the blocks at all
their pointers: there they become strings, and counts are summed by string, so phrases that
share a fingerprint are told apart and counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emopulse.llm.wordhash import LOWER, mix, slice_hashes
from emopulse.runtime import new_workspace, ship_by_value, write_table

ship_by_value(__name__)

BLOCK_BYTES = 1_000_000
"""Text whose phrases are counted together; it bounds a task's memory."""
BUCKET_ENTRIES = 500_000
"""Fingerprints of all blocks that are compared at once, on average."""
BITS_AT_ONCE = 10
"""Most bits by which one shuffle deals out fingerprints, so that what a block sends to one bucket stays worth a row."""

SPARE_BITS = 12
"""Bits of a fingerprint beyond those that would number all entries, so that few phrases share one."""

_WORD_END, _PIECE_END = ord(" "), ord("\n")
_GAP = np.zeros(256, np.uint8)
_GAP[[0x20, 0x09]] = 1
_GAP[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 2


def plain_pieces(text: bytes) -> np.ndarray:
    """The words of ``text`` in lower case, each with one byte after it: a space, or a line break where its piece ends."""
    joined = LOWER[np.frombuffer(b"\n" + text + b"\n", np.uint8)]
    gap = _GAP[joined]
    starts = np.flatnonzero((gap[1:] == 0) & (gap[:-1] > 0)) + 1
    ends = np.flatnonzero((gap[1:] > 0) & (gap[:-1] == 0)) + 1
    breaks = np.append(np.cumsum(gap == 2), len(gap) + 1)
    piece_ends = breaks[np.append(starts[1:] - 1, len(gap))[:len(ends)]] > breaks[ends - 1]
    joined[ends] = np.where(piece_ends, _PIECE_END, _WORD_END)
    keep = gap == 0
    keep[ends] = True
    return joined[keep]


def squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def write_blocks(docs: DataFrame, path: str) -> DataFrame:
    """The words of ``docs (lang, text)`` as a table of blocks ``(block, lang, size, words)``, with compressed words of ``size`` bytes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def flush(langs: list[str]) -> Iterator[pa.RecordBatch]:
            for lang in langs:
                words = plain_pieces(b"\n".join(waiting.pop(lang))).tobytes()
                del size[lang]
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([len(words)]), pa.array([squeeze(words)], pa.binary())], ["lang", "size", "words"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                waiting.setdefault(lang, []).append(raw)
                size[lang] = size.get(lang, 0) + len(raw) + 1
                if size[lang] >= BLOCK_BYTES:
                    yield from flush([lang])
                elif sum(size.values()) >= 4 * BLOCK_BYTES:
                    yield from flush(list(size))
        yield from flush(list(size))

    found = docs.mapInArrow(blocks, "lang string, size long, words binary")
    return write_table(found.select(F.monotonically_increasing_id().alias("block"), "lang", "size", "words"), path)


def equal_slices(joined: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from each place ``a`` equal those from ``b``."""
    words = np.ndarray(len(joined) + 1, "<u8", np.concatenate((joined, np.zeros(8, np.uint8))), strides=(1,))
    same, open_, at = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(open_):
        unused = (np.uint64(8) * (8 - np.minimum(size[open_] - at, 8)).astype(np.uint64))
        differ = (words[a[open_] + at] ^ words[b[open_] + at]) << unused != 0
        same[open_[differ]] = False
        at += 8
        open_ = open_[~differ & (size[open_] > at)]
    return same


def block_phrases(words: np.ndarray, seed: np.uint64, longest: int, print_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, count and place of each distinct phrase of a block, by ascending fingerprint.

    A place is ``first word * (longest + 1) + number of words``.  All places that one entry counts hold the same text.
    """
    ends = np.flatnonzero((words == _WORD_END) | (words == _PIECE_END))
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(np.int64)[:len(ends)]
    pieces = np.concatenate(([0], np.cumsum(words[ends] == _PIECE_END)))
    first, last = [], []
    for n in range(1, longest + 1):
        count = max(0, len(ends) - n + 1)
        # Only the last word of a phrase may end its piece.
        first.append(np.flatnonzero(pieces[n - 1:n - 1 + count] == pieces[:count]).astype(np.int32))
        last.append(first[-1] + n - 1)
    first, last = np.concatenate(first), np.concatenate(last)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, size = starts[first], ends[last] - starts[first]
    hashes = mix(slice_hashes(words, begin, ends[last]) ^ seed) >> np.uint64(64 - print_bits)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    opens = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    leader = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    again = np.flatnonzero(~opens)
    size = size[order]
    unlike = size[again] != (ends[last] - begin)[leader[again]]
    unlike |= ~equal_slices(words, begin[order[again]], begin[leader[again]], np.where(unlike, 0, size[again]))
    # Other texts with the same fingerprint become entries of their own.
    alone = np.zeros(len(order), bool)
    alone[again[unlike]] = True
    entry = np.flatnonzero(opens | alone)
    count = np.where(alone[entry], 1, 0)
    count[~alone[entry]] = np.add.reduceat(~alone, np.flatnonzero(opens), dtype=np.int64)
    return hashes[entry], count, first[order[entry]].astype(np.int64) * (longest + 1) + (last - first)[order[entry]] + 1


def pack_planes(*columns: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones: bytes that hardly change then take no room."""
    return squeeze(np.ascontiguousarray(np.stack([np.asarray(c).astype("<u8") for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)).tobytes())


def unpack_planes(packed: bytes, columns: int) -> np.ndarray:
    """The columns packed by ``pack_planes``."""
    planes = np.frombuffer(unsqueeze(packed), np.uint8).reshape(columns, 8, -1)
    return planes.transpose(0, 2, 1).copy().view("<u8").reshape(columns, -1)


def _deal(prints: np.ndarray, shift: int) -> Iterator[tuple[int, slice]]:
    """Buckets by all but the last ``shift`` bits of ascending fingerprints, with the entries of each."""
    bucket = (prints >> np.uint64(shift)).astype(np.int64)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)])) if len(bucket) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(bucket[a]), slice(a, b)


_ENTRIES = "bucket long, block long, body binary"


def _entry_rows(block: int, columns: np.ndarray, shift: int) -> pa.RecordBatch:
    """Rows of ``_ENTRIES`` for the entries (fingerprint, count, place) of a block."""
    rows = []
    for bucket, part in _deal(columns[0], shift):
        prints, counts, places = columns[:, part]
        rows.append((bucket, pack_planes(np.concatenate((prints[:1], np.diff(prints))), counts, places)))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([block] * len(rows), pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
        ["bucket", "block", "body"])


def _read_entries(body: bytes) -> np.ndarray:
    columns = unpack_planes(body, 3)
    columns[0] = np.cumsum(columns[0])
    return columns


def fingerprint_entries(blocks: DataFrame, longest: int, bits: int) -> DataFrame:
    """All blocks' phrases as packed rows ``(bucket, block, body)``, with ``2 ** bits`` buckets."""

    print_bits = min(bits + (BUCKET_ENTRIES - 1).bit_length() + SPARE_BITS, 62)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, seed, words in zip(batch.column("block").to_pylist(), batch.column("seed").to_pylist(), batch.column("words")):
                found = block_phrases(np.frombuffer(unsqueeze(words.as_py()), np.uint8), np.uint64(seed & (2**64 - 1)), longest, print_bits)
                yield _entry_rows(block, np.stack([c.astype(np.uint64) for c in found]), print_bits - min(bits, BITS_AT_ONCE))

    def finer(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, body in zip(batch.column("block").to_pylist(), batch.column("body").to_pylist()):
                    yield _entry_rows(block, _read_entries(body), print_bits - width)

        return split

    dealt = blocks.select("block", F.xxhash64("lang").alias("seed"), "words").mapInArrow(entries, _ENTRIES)
    for width in range(2 * BITS_AT_ONCE, bits + BITS_AT_ONCE, BITS_AT_ONCE):
        dealt = dealt.repartition("bucket").mapInArrow(finer(min(width, bits)), _ENTRIES)
    return dealt


def frequent_places(entries: DataFrame, min_count: int) -> DataFrame:
    """Places and counts, as packed rows ``(block, body)``, of all entries whose fingerprint occurs ``min_count`` times in all blocks."""

    def frequent(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_numpy()
        parts = [_read_entries(body.as_py()) for body in table.column("body")]
        prints, counts, places = np.concatenate(parts, axis=1)
        order = np.argsort(prints, kind="stable")
        opens = np.flatnonzero(np.concatenate(([True], np.diff(prints[order]) != 0)))
        total = np.add.reduceat(counts[order], opens)
        keep = np.zeros(len(order), bool)
        keep[order] = np.repeat(total >= min_count, np.diff(np.append(opens, len(order))))
        bounds = np.cumsum([0, *(p.shape[1] for p in parts)])
        rows = [(block, pack_planes(places[a:b][keep[a:b]], counts[a:b][keep[a:b]])) for block, a, b in zip(blocks, bounds[:-1], bounds[1:]) if keep[a:b].any()]
        return pa.table({"block": pa.array([r[0] for r in rows], pa.int64()), "body": pa.array([r[1] for r in rows], pa.binary())})

    return entries.groupBy("bucket").applyInArrow(frequent, "block long, body binary")


def phrase_counts(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Exact counts ``(lang, phrase, count)`` of all phrases that occur ``min_count`` times in their language.

    ``docs`` has the columns ``lang`` and ``text``.  The row of each language without a phrase counts all its words.
    """
    folder = new_workspace(docs.sparkSession, "phrases")
    blocks = write_blocks(docs, f"{folder}/blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(size * longest / 12 / BUCKET_ENTRIES, 1))))
    places = frequent_places(fingerprint_entries(blocks, longest, bits), min_count)
    # What a block gets back is never more than it sent.
    places = places.groupBy("block").agg(F.collect_list("body").alias("bodies"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, bodies in zip(batch.column("lang").to_pylist(), batch.column("words"), batch.column("bodies").to_pylist()):
                text = unsqueeze(words.as_py())
                ends = np.flatnonzero(np.isin(np.frombuffer(text, np.uint8), (_WORD_END, _PIECE_END)))
                place, count = np.concatenate([unpack_planes(b, 2) for b in bodies or []] or [np.zeros((2, 0), np.uint64)], axis=1).astype(np.int64)
                first, n = np.divmod(place, longest + 1)
                starts = np.concatenate(([0], ends + 1))
                phrases = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first + n - 1].tolist())] if len(place) else []
                for k in range(0, len(phrases) + 1, 50_000):
                    part = [*phrases[k:k + 50_000], *([None] if k + 50_000 > len(phrases) else [])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), pa.array(part, pa.binary()).cast(pa.string(), safe=False),
                         pa.array(np.append(count, len(ends))[k:k + len(part)])],
                        ["lang", "phrase", "count"])

    spelled = (blocks.join(places, "block", "left").select("lang", "words", "bodies")
               .mapInArrow(spell, "lang string, phrase string, count long"))
    counts = spelled.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(f"phrase is null or count >= {min_count}")
    return write_table(counts, f"{folder}/counts")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10, longest: int = 3,
                 inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts attract each other.

    A phrase found ``a`` times, cut in two parts found ``l`` and ``r`` times, scores ``1000000 * a * a / (l * r)``, rounded
    down; its weakest cut counts, the first one on ties.  A phrase is left out if a longer one that holds it
    occurs at least ``inside_percent`` percent as often.  Rows without a language count as ``und``; null, empty and
    blank texts hold no words; repeated rows count each time.  Other columns of ``docs`` are not used.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the language's number of words.
    """
    counts = phrase_counts(docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")), min_count, longest)
    total = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    known = counts.where("phrase is not null")
    found = known.where("contains(phrase, ' ')").withColumn("word", F.split("phrase", " ")).withColumn("words", F.size("word"))

    def joined(begin, size):
        return F.array_join(F.slice("word", begin, size), " ")

    cuts = found.select("lang", "phrase", "words", F.col("count").alias("a"), "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    big = {c: f"cast({c} as decimal(16, 0))" for c in "alr"}
    score = F.expr(f"({big['a']} * {big['a']} * 1000000BD) div ({big['l']} * {big['r']})")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = found.where("words > 2").select("lang", "count", "word", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "count", "word", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("begin"))
    inner = inner.groupBy("lang", joined(F.col("begin"), F.col("size")).alias("phrase")).agg(F.max("count").alias("longer"))
    scored = (scored.join(inner, ["lang", "phrase"], "left")
              .where(f"longer is null or 100 * longer < {inside_percent} * a").drop("longer"))

    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salts = 1 + known.count() // 100_000
    scored = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(salts)))
    for keys in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(f"rank <= {top}")
    return scored.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
