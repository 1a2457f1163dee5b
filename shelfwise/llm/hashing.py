"""64-bit hashes of spans of bytes, computed for whole texts at a time with numpy.

The hash of a span is a polynomial in its bytes modulo 2**64. Sums over
prefixes give that of any span in one step, so all windows of a text cost as
much as one pass over it.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)
_powers = [np.ones(1, U), np.ones(1, U)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse; the tables are kept."""
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, U)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n + 1], _powers[1][:n + 1]


class SpanHashes:
    """Hashes of the spans of one text."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, U)
        np.cumsum(_BYTE[data] * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each span of `size` bytes, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n]) if n else np.zeros(0, U)


def word_shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words, A-Z in lower case; of fewer words, one hash of them all."""
    data = _LOWER[np.frombuffer(text.encode(), np.uint8)]
    edge = np.diff(np.concatenate(([True], _BLANK[data], [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    n = len(start)
    if not n:
        return np.zeros(0, U)
    words = SpanHashes(data)(start, end)
    width = min(n, size)
    found = np.full(n - width + 1, width, U)
    for k in range(width):
        found = found * U(0x9E3779B97F4A7C15) + words[k:n - width + 1 + k]
    return np.unique(mix(found))
