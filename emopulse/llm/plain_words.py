"""Token ids of words by a tokenizer file, with a short way for plain words.

Most of the tokenizer library's time goes into normalizing and splitting a text by
regular expressions.  Words of Latin-1 letters, digits and ASCII punctuation need
neither: they are folded and split here, and the library only merges their pieces.
All other words, and all words of a tokenizer with other settings, take the library's
full way.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np

from emopulse.llm.piece_cache import ranges
from emopulse.runtime import ship_by_value

ship_by_value(__name__)

# The settings for which the short way holds: lower case, pieces of letters, single digits or other signs.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

# Every ASCII sign but the apostrophe, which begins pieces of its own, and the letters that lower case keeps in Latin-1.
PLAIN = r"[!-&(-~ß-öø-ÿ]+"
PIECES = r"\n|[a-zß-öø-ÿ]+|[0-9]|[^\na-z0-9ß-öø-ÿ]+"

AT_ONCE = 2000
"""Words given to the library in one call: its results are large."""
KNOWN_PIECES = 150_000
"""Pieces held at most; then they are forgotten, which costs time, not results."""


class Settings(NamedTuple):
    """A tokenizer file made ready once, so that tasks need not take it apart."""

    full: str
    merge: str | None
    """The tokenizer without its normalizer and splitter; null if the short way does not hold."""
    special: str
    ends_piece: np.ndarray
    """Whether an id ends a word."""


def read_settings(tokenizer: str) -> Settings:
    settings = json.loads(tokenizer)
    special = "|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)"
    vocabulary = settings["model"]["vocab"]
    ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
    split = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if (settings["normalizer"] != {"type": "Sequence", "normalizers": NORMALIZERS} or split.get("pattern") != {"Regex": SPLIT}
            or settings["model"].get("end_of_word_suffix") != WORD_END):
        return Settings(tokenizer, None, special, ends_piece)
    ends_piece[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
    bytes_only = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    settings |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, bytes_only]}}
    return Settings(tokenizer, json.dumps(settings), special, ends_piece)


class WordEncoder:
    """Encodes words, each as if it stood alone in a text."""

    def __init__(self, settings: Settings):
        from tokenizers import Tokenizer

        # Spark gives a task one core; threads of the library's own would each hold buffers beyond it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(settings.full)
        self.merge = settings.merge and Tokenizer.from_str(settings.merge)
        self.special, self.ends_piece = re.compile(settings.special), settings.ends_piece
        self.plain, self.pieces = re.compile(PLAIN), re.compile(PIECES)
        self._forget()

    def _forget(self) -> None:
        # Words are joined by line breaks, which count as a piece without ids.
        self.known, self.size, self.ids = {"\n": 0}, np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and the number of each."""
        short = np.zeros(len(words), bool)
        if self.merge:
            short[:] = [m is not None for m in map(self.plain.fullmatch, words)]
            if self.special.search("\n".join(words)):
                short &= np.array([m is None for m in map(self.special.search, words)], bool)
        parts = [self._encode_plain([w for w, s in zip(words, short) if s]), self._encode_full([w for w, s in zip(words, short) if not s])]
        ids, count = (np.concatenate(x) for x in zip(*parts))
        # Back to the order of ``words``.
        place = np.empty(len(words), np.int64)
        place[np.concatenate((np.flatnonzero(short), np.flatnonzero(~short)))] = np.arange(len(words))
        return ids[ranges((np.cumsum(count) - count)[place], count[place])], count[place]

    def _encode_full(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for k in range(0, len(words), AT_ONCE) for e in self.full.encode_batch_fast(words[k:k + AT_ONCE], add_special_tokens=False)]
        return np.array(list(chain.from_iterable(ids)), np.uint32), np.array(list(map(len, ids)), np.int64)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        pieces = self.pieces.findall("\n".join(words).lower() + "\n")
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.known]
        if new:
            lines = [" ".join(new[k:k + 100]) for k in range(0, len(new), 100)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for k in range(0, len(lines), 50) for e in self.merge.encode_batch_fast(lines[k:k + 50], add_special_tokens=False)])
            # The last id of a piece, and no other, ends a word of the vocabulary.
            sizes = np.diff(np.flatnonzero(self.ends_piece[ids]) + 1, prepend=0)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.size, self.ids = np.concatenate((self.size, sizes)), np.concatenate((self.ids, ids))
        row = np.array([self.known[piece] for piece in pieces], np.int64)
        start = np.cumsum(self.size) - self.size
        sizes = self.size[row]
        return self.ids[ranges(start[row], sizes)], np.diff(np.cumsum(sizes)[row == 0], prepend=0)
