"""Words of many texts at once, hashed with numpy inside Arrow tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are handled in slices of about a megabyte, so
memory depends on the longest single text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C55

_is_space = np.zeros(256, bool)
_is_space[list(b" \t\n\x0b\x0c\r")] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_byte_code = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers(_BASE)


@dataclass
class Words:
    """Hashed words of consecutive texts: text ``i`` of the slice has words
    ``bounds[i]`` to ``bounds[i + 1]`` of ``codes``."""

    first: int
    codes: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        self._sums: np.ndarray | None = None

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word sequence ``codes[start:end]``."""
        up, down = _powers.get(len(self.codes) + 1)
        if self._sums is None:
            self._sums = np.concatenate(
                ([np.uint64(0)], np.cumsum(self.codes * up[:len(self.codes)], dtype=np.uint64)))
        content = (self._sums[end] - self._sums[start]) * down[start]
        return mix(content + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and text index of every run of ``n`` words inside one text."""
        counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        start = np.arange(len(owner)) - before[owner] + self.bounds[owner]
        return start, owner


def hashed_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _is_space) -> Iterator[Words]:
    """Split and hash the words of an Arrow text column; null is empty text.

    ``breaks`` says for each of the 256 byte values whether it stands between words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        begins = offsets[first:last + 1] - offsets[first]
        yield _hash_slice(first, data[offsets[first]:offsets[last]], begins, lower, breaks)
        first = last


def _hash_slice(first: int, data: np.ndarray, begins: np.ndarray, lower: bool, breaks: np.ndarray) -> Words:
    inside = ~breaks[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside.copy()
    before[begins[:-1][begins[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return Words(first, np.empty(0, np.uint64), bounds)
    letters = data[inside]
    if lower:
        letters = _lower[letters]
    at = np.cumsum(inside)[starts] - 1
    lengths = np.diff(at, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    up, _ = _powers.get(int(lengths.max()) + 1)
    sums = np.add.reduceat(_byte_code[letters] * up[place], at)
    return Words(first, mix(sums + lengths.astype(np.uint64)), bounds)


def ragged(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, type=kind))
