"""Token ids of text pieces, worked out once for each distinct piece."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from emopulse.runtime import ship_by_value

ship_by_value(__name__)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class PieceCache:
    """Ids by piece hash.  It starts anew when it holds ``limit`` pieces, which costs time, not results."""

    def __init__(self, limit: int = 200_000):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.row: dict[int, int] = {}
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Place of each piece's ids in ``self.ids``, and their number.

        ``encode`` takes indices of pieces not seen before and returns their ids, one
        piece after the other, with the number of each.
        """
        if len(self.row) > self.limit:
            self._clear()
        distinct, index, back = np.unique(hashes, return_index=True, return_inverse=True)
        rows = np.array([self.row.get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            ids, count = encode(index[new])
            rows[new] = np.arange(len(self.count), len(self.count) + len(new))
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(count) - count))
            self.count = np.concatenate((self.count, count))
            self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
            self.row.update(zip(distinct[new].tolist(), rows[new].tolist()))
        return self.start[rows][back], self.count[rows][back]
