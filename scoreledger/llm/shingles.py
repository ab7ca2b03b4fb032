"""Hashed word shingles of a text, computed with numpy."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 20
# Lower-cases A-Z and turns the white-space bytes into spaces; all other bytes stay.
_FOLD = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse."""
    out = []
    for base in (int(_ODD), pow(int(_ODD), -1, 2**64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes. Equal words get equal hashes in
    every process; different shingles collide with a chance of about 2^-64 a pair."""

    def __init__(self, size: int = 5):
        self.size = size
        self.letters = _scramble(np.arange(1, 257, dtype=np.uint64) * _ODD)
        self.up, self.down = _powers(4096)

    def words(self, text: str) -> np.ndarray:
        """One hash per word. Long texts are hashed a piece at a time, cut at spaces."""
        data = text.encode("utf-8", "replace").translate(_FOLD)
        found, at = [], 0
        while at < len(data):
            end = len(data) if len(data) - at <= _PIECE else data.find(b" ", at + _PIECE)
            end = len(data) if end < 0 else end
            found.append(self._words(np.frombuffer(data, np.uint8, end - at, at)))
            at = end
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    def _words(self, data: np.ndarray) -> np.ndarray:
        if len(data) + 1 > len(self.up):
            self.up, self.down = _powers(2 * len(data) + 2)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = data != 32
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=total[1:])
        return _scramble((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.words(text) if text else np.empty(0, np.uint64)
        if not len(words):
            return words
        n = min(self.size, len(words))
        out = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            out = _scramble(out * _ODD + words[k : len(words) - n + 1 + k])
        return np.unique(out)
