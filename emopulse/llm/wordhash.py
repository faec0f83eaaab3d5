"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than ASCII white space (space and
``\\t`` to ``\\r``), with A-Z lower-cased.  Texts are handled in blocks of bounded size
so that a task's memory does not depend on how many rows Spark hands it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from emopulse.runtime import ship_by_value

ship_by_value(__name__)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_PRIME = np.uint64(2**31 - 1)
_BITS = np.uint64(31)
_POINTS = (1_389_796_501, 736_338_717)
"""Where the polynomials are evaluated: two points of a prime field, since modulo a power of two some unequal texts always agree."""
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
"""Masks for the first bytes of a 64-bit word."""
_LONG = 256
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    hashes: np.ndarray
    """Hash of each word, texts one after the other."""
    first: np.ndarray
    """Index of each text's first word, and the number of words at the end."""
    starts: np.ndarray
    """Byte position of each word in the joined texts."""
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder by the prime; below twice the prime if ``x`` is below its square."""
    return (x & _PRIME) + (x >> _BITS)


def _powers(point: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of a point and of its inverse in the prime field, kept for later blocks."""
    known = _POWERS.get(point)
    if known is None or len(known[0]) < n:
        known = tuple(np.ones(1, np.uint64) for _ in range(2))
        for _ in range(max(n - 1, 1).bit_length()):
            step = len(known[0])
            known = tuple(np.concatenate((x, x * np.uint64(pow(b, step, int(_PRIME))) % _PRIME)) for x, b in zip(known, (point, pow(point, -1, int(_PRIME)))))
        _POWERS[point] = known
    return known


def slice_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for every slice, from running sums of polynomials over all symbols.

    ``symbols`` are 64-bit values, of which 62 bits count; equal slices have equal hashes wherever they stand.
    """
    out = np.zeros(len(starts), np.uint64)
    for point, shift in zip(_POINTS, (np.uint64(0), _BITS)):
        up, down = _powers(point, len(symbols) + 1)
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(_fold(((symbols >> shift) & _PRIME) * up[:len(symbols)]), out=sums[1:])
        value = _fold(_fold(sums[ends] - sums[starts])) * down[starts]
        value = _fold(_fold(_fold(value)))
        out |= np.where(value >= _PRIME, value - _PRIME, value) << shift
    return mix(out ^ ((ends - starts).astype(np.uint64) << np.uint64(40)))


def byte_slice_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte slice; equal to that of the same bytes anywhere else.

    Slices are mixed in eight bytes at a time, all slices at once, since most are short; the
    few of over ``_LONG`` bytes are hashed one by one.
    """
    data = np.concatenate((joined, np.zeros(8, np.uint8)))
    words = np.ndarray(len(joined) + 1, "<u8", data, strides=(1,))
    size = ends - starts
    hashes = mix(size.astype(np.uint64) + np.uint64(_BASE))
    left = np.minimum(size, 8)
    hashes = mix(hashes ^ (words[starts] & _KEEP[left]))
    more = np.flatnonzero((size > 8) & (size <= _LONG))
    place, left = starts[more] + 8, size[more] - 8
    while len(more):
        hashes[more] = mix(hashes[more] * np.uint64(_BASE) ^ (words[place] & _KEEP[np.minimum(left, 8)]))
        on = left > 8
        more, place, left = more[on], place[on] + 8, left[on] - 8
    for i in np.flatnonzero(size > _LONG).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(joined[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes


def text_blocks(texts: Sequence[str | None], max_chars: int = 1_000_000, max_texts: int = 2_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``max_chars`` characters in all; one longer text is a range of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and (total + size > max_chars or i - start >= max_texts):
            yield start, i
            start, total = i, 0
        total += size
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: Sequence[str | None], fold: bool = True) -> Words:
    """The words of each text; null and blank texts have none.  Without ``fold``, A-Z differ from a-z."""
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    joined = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    space = SPACE[joined]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    hashes = byte_slice_hashes(LOWER[joined] if fold else joined, starts, ends)
    offsets = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words (``len(hashes) - n + 1`` of them), in order."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)


class ShingleSets(NamedTuple):
    hashes: np.ndarray
    """Distinct shingle hashes, ascending within each text."""
    first: np.ndarray
    """Index of each text's first shingle, and the number of shingles at the end."""


def shingle_sets(texts: Sequence[str | None], n: int) -> ShingleSets:
    """Each text's set of ``n``-word shingles; a text with fewer words has its whole sequence as its only one."""
    words = split_words(texts)
    runs = run_hashes(words.hashes, n)
    parts = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            part = np.sort(runs[a:b - n + 1])
            keep = np.ones(len(part), bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            parts.append(part[keep])
        else:
            parts.append(run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0])
    first = np.cumsum([0, *(len(p) for p in parts)])
    return ShingleSets(np.concatenate(parts) if parts else runs[:0], first)
