"""Byte-level BPE, encoding and decoding, over whole blocks of texts at once.

Texts are cut into pieces by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression: each character has a class, each class is a
transition function between a few states, and a scan that composes these functions
gives the state before every character, hence where pieces begin.  Composition is
associative, so the scan runs over many stretches of the text at the same time.
Pieces are then merged pair by pair, lowest rank first, once for each distinct piece.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from emopulse.llm.piece_cache import PieceCache, ranges
from emopulse.llm.wordhash import byte_slice_hashes, text_blocks
from emopulse.runtime import ship_by_value

ship_by_value(__name__)

# Character classes: a letter, a number, another visible character, the space, other white space, the end of a text.
LETTER, NUMBER, OTHER, SPACE, WHITE, END = range(6)
# The same with what follows taken into account: white space before a visible character, and apostrophes that open
# a contraction of one or two letters.
LAST_SPACE, LAST_WHITE, SHORT, LONG = range(6, 10)
# States after a character: nothing open; inside letters, numbers, others; after a space that joins the next piece;
# inside white space; one or two letters of a contraction to come.
FREE, LETTERS, NUMBERS, OTHERS, JOIN, BLANK, ONE, TWO = range(8)

WHITE_SPACE = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_classes() -> np.ndarray:
    """Class of each code point, and of the end mark one above them all."""
    first = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    out = np.full(len(first) + 1, OTHER, np.uint8)
    out[:-1][first == "L"], out[:-1][first == "N"] = LETTER, NUMBER
    out[WHITE_SPACE] = WHITE
    out[0x20], out[-1] = SPACE, END
    return out


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for each state and class."""
    step, begins = np.zeros((8, 10), np.uint8), np.ones((8, 10), bool)
    for kind, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        step[:, kind] = state
        begins[[state, JOIN], kind] = False
    for kind, state in ((SHORT, ONE), (LONG, TWO)):
        step[:, kind] = state
        step[[OTHERS, JOIN], kind] = OTHERS
        begins[[OTHERS, JOIN], kind] = False
    step[ONE, LETTER], step[TWO, LETTER] = FREE, ONE
    begins[[ONE, TWO], LETTER] = False
    step[:, LAST_SPACE], step[:, LAST_WHITE], step[:, END] = JOIN, FREE, FREE
    step[:, [SPACE, WHITE]] = BLANK
    begins[BLANK, SPACE] = begins[BLANK, WHITE] = False
    return step, begins


def closure(step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of classes give, the single classes first, and the table that composes two of them."""
    functions = [tuple(column) for column in step.T.tolist()]
    known = {}
    for f in functions:
        known.setdefault(f, len(known))
    listed = list(known)
    for f in listed:  # grows while it is read
        for g in functions:
            h = tuple(g[state] for state in f)
            if h not in known:
                known[h] = len(listed)
                listed.append(h)
    table = np.array([[known[tuple(g[state] for state in f)] for g in listed] for f in listed], np.uint16)
    return np.array(listed, np.uint8), table


class PieceCutter:
    """Finds where the pieces of texts begin."""

    def __init__(self) -> None:
        self.classes = character_classes()
        self.step, self.begins = transitions()
        self.functions, self.compose = closure(self.step)
        first = {tuple(f): k for k, f in reversed(list(enumerate(self.functions.tolist())))}
        self.function_of = np.array([first[tuple(column)] for column in self.step.T.tolist()], np.uint16)

    def prefixes(self, functions: np.ndarray) -> np.ndarray:
        """The composition of all functions up to each place."""
        width = int(np.sqrt(len(functions))) + 1
        if width < 8:
            out = functions.copy()
            for i in range(1, len(out)):
                out[i] = self.compose[out[i - 1], out[i]]
            return out
        # Stretches of the sequence stand side by side; one step composes the next function of all of them.
        padded = np.full(width * width, self.function_of[END], np.uint16)
        padded[:len(functions)] = functions
        grid = np.ascontiguousarray(padded.reshape(width, width).T)
        for i in range(1, width):
            grid[i] = self.compose[grid[i - 1], grid[i]]
        carried = self.prefixes(grid[-1])[:-1]
        grid[:, 1:] = self.compose[carried, grid[:, 1:]]
        return grid.T.ravel()[:len(functions)]

    def cut(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes joined, each piece's first byte and the byte after its last, and the index of each text's first piece."""
        joined = "\n".join([*(text or "" for text in texts), ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        raw = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        marks = np.cumsum([len(text or "") + 1 for text in texts]) - 1
        codes[marks] = len(self.classes) - 1
        kind = self.classes[codes]
        visible = np.append(kind[1:] <= OTHER, False)
        kind[(kind == SPACE) & visible] = LAST_SPACE
        kind[(kind == WHITE) & visible] = LAST_WHITE
        quote = np.flatnonzero(codes[:-1] == ord("'"))
        one = codes[quote + 1]
        two = codes[np.minimum(quote + 2, len(codes) - 1)]
        kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kind[quote[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG

        state = np.zeros(len(kind), np.uint8)
        state[1:] = self.functions[self.prefixes(self.function_of[kind])[:-1], FREE]
        start = np.flatnonzero(self.begins[state, kind])
        place = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[np.append(start, len(kind))]
        piece = kind[start] != END
        first = np.concatenate(([0], np.cumsum(piece)[kind[start] == END]))
        return raw, place[:-1][piece], place[1:][piece], first


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in Path(path).read_bytes().splitlines() if line)}


class Vocabulary:
    """The bytes of every token, joined, with each id's offset and length."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)
        self.ids = np.array([ranks[t] for t in tokens])
        length = np.array([len(t) for t in tokens])
        self.size, self.place = np.zeros(self.ids[-1] + 1, np.int64), np.zeros(self.ids[-1] + 1, np.int64)
        self.size[self.ids], self.place[self.ids] = length, np.cumsum(length) - length

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, copied by each id's offset."""
        return self.joined[ranges(self.place[ids], self.size[ids])].tobytes()


class ByteBpe:
    """Encodes blocks of texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.cutter, self.cache = PieceCutter(), PieceCache()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = np.array([p for p, _ in pairs], np.int64), np.array([r for _, r in pairs], np.int64)
        known = Vocabulary(ranks)
        start = known.place[known.ids]
        hashes = byte_slice_hashes(known.joined, start, start + known.size[known.ids])
        order = np.argsort(hashes)
        self.token_hashes, self.token_ids = hashes[order], known.ids[order]

    def merge(self, tokens: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs inside each piece, lowest rank first, until none is left; ``piece`` ascends."""
        none = np.int64(2**62)
        done = []
        while len(tokens):
            keys = tokens[:-1] << 32 | tokens[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.append(np.where((self.pairs[at] == keys) & (piece[1:] == piece[:-1]), self.merged[at], none), none)
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(piece))))
            ready = lowest == none
            done.append((tokens[ready], piece[ready]))
            # In a run such as "aaa" the pairs overlap; every second one, from the left, is merged.
            hit = (rank == lowest) & ~ready
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= run % 2 == 1
            tokens = np.where(hit, rank, tokens)
            left = ~ready
            left[1:] &= ~hit[:-1]
            tokens, piece = tokens[left], piece[left]
        tokens, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return tokens[order], piece[order]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the index of each text's first id with the number of ids at the end."""
        raw, start, end, first = self.cutter.cut(texts)
        hashes = byte_slice_hashes(raw, start, end)

        def new_pieces(index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(self.token_hashes, hashes[index]), len(self.token_hashes) - 1)
            whole = self.token_hashes[at] == hashes[index]
            rest = np.flatnonzero(~whole)
            size = (end - start)[index[rest]]
            tokens, piece = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(rest):
                tokens, piece = self.merge(self.bytes[raw[ranges(start[index[rest]], size)]].astype(np.int64), np.repeat(rest, size))
            count = np.bincount(piece, minlength=len(index)) + whole
            ids = np.zeros(count.sum(), np.int64)
            place = np.cumsum(count) - count
            ids[place[whole]] = self.token_ids[at[whole]]
            ids[ranges(place[rest], count[rest])] = tokens
            return ids, count

        place, count = self.cache.find(hashes, new_pieces)
        total = np.concatenate(([0], np.cumsum(count)))
        return self.cache.ids[ranges(place, count)], total[first]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with its text replaced by ``ids_col``, the text's token ids (an existing column of that name is replaced).

    Null and empty texts have an empty list.  Strings that look like special tokens are ordinary text.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    given = docs.select(F.struct(F.lit(0).alias("row"), *others).alias("others"), F.col(text_col).alias("text"))

    bpe = ByteBpe(ranks)  # built once and sent with the tasks

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_blocks(texts, 500_000):
                ids, first = bpe.encode(texts[a:b])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("others").slice(a, b - a), lists], ["others", "ids"])

    schema = StructType([given.schema["others"], StructField("ids", ArrayType(IntegerType(), False))])
    return given.mapInArrow(encode, schema).select(*[F.col("others").getField(c).alias(c) for c in others], F.col("ids").alias(ids_col))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``bytes_col``, the UTF-8 bytes of the text that each row's ids stand for."""
    columns = [c for c in encoded.columns if c != bytes_col]

    known = Vocabulary(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [known.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*columns, bytes_col])

    return encoded.select(columns).mapInArrow(decode, StructType([*encoded.select(columns).schema, StructField(bytes_col, BinaryType())]))
