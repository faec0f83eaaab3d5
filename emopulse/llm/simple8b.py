"""Simple-8b: token ids packed into 64-bit words.

The top four bits of a word select how many codes it holds and how wide they are; the
other 60 bits hold the codes, the first one lowest.  Codes have 20 bits at most.  An id
that does not fit is coded as ``ESCAPE`` and stands in a separate list.  Every text
begins with a new word, so it can be decoded alone.
"""

from __future__ import annotations

import numpy as np

from emopulse.runtime import ship_by_value

ship_by_value(__name__)

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
ESCAPE = 2**20 - 1


def pack(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, index of each text's first word (with the number of words at the end), and the escaped ids in order."""
    codes = np.minimum(ids, ESCAPE).astype(np.int64)
    place = np.arange(len(codes))
    end = np.repeat(first[1:], np.diff(first))
    selector, held = np.full(len(codes), len(COUNTS) - 1), np.minimum(COUNTS[-1], end - place)
    for s in range(len(COUNTS) - 2, -1, -1):
        # A place where narrower codes fit is one where wider codes, of which a word holds fewer, fit too.
        too_wide = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(codes >= 1 << WIDTHS[s], out=too_wide[1:])
        stop = np.minimum(place + COUNTS[s], end[place])
        place = place[too_wide[stop] == too_wide[place]]
        if not len(place):
            break
        selector[place], held[place] = s, np.minimum(COUNTS[s], end[place] - place)
    starts, steps, at = [], held.tolist(), 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    start = np.array(starts, np.int64)
    words = selector[start].astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        mine = np.flatnonzero(selector[start] == s)
        for k in range(COUNTS[s]):
            mine = mine[held[start[mine]] > k]
            words[mine] |= codes[start[mine] + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
    return words, np.searchsorted(start, first), ids[codes == ESCAPE].astype(np.uint32)


def unpack(words: np.ndarray, first_word: np.ndarray, n_ids: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of all texts, given each text's first word and its number of ids."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A text's last word may hold fewer codes than its selector says.
    before = np.concatenate(([0], np.cumsum(COUNTS[selector])))
    owner = np.repeat(np.arange(len(n_ids)), np.diff(first_word))
    inside = before[:-1] - before[first_word[owner]]
    held = np.minimum(COUNTS[selector], n_ids[owner] - inside)
    out = np.zeros(n_ids.sum(), np.uint32)
    place = np.cumsum(held) - held
    for s in range(len(COUNTS)):
        mine = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            mine = mine[held[mine] > k]
            out[place[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[s])) & np.uint64(2**int(WIDTHS[s]) - 1)
    out[out == ESCAPE] = escaped
    return out
