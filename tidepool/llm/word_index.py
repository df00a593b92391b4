"""An FM-index over word ids that can be searched in both directions.

The index holds the Burrows-Wheeler transform of a text and that of the reversed
text. A phrase is an interval of rows in either of them. Adding a word on one side
narrows the interval there by one rank lookup, and the interval of the other side
follows from how many of its rows go on with smaller words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


class _Transform:
    """Rows are the positions of ``text``, sorted by their next ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.before = np.roll(text, 1)[_sorted_positions(text, depth)]
        order = np.argsort(self.before, kind="stable")
        self._places = self.before[order] << 32 | order

    def first_row(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row where ``word`` in front of what row ``row`` starts with would stand."""
        return np.searchsorted(self._places, word << 32 | row)


def _sorted_positions(text: np.ndarray, depth: int) -> np.ndarray:
    rank, done = text, 1
    while done < depth:
        step = min(done, depth - done)
        rank = np.unique(rank << 32 | np.roll(rank, -step), return_inverse=True)[1]
        done += step
    return np.argsort(rank, kind="stable")


def phrases(text: np.ndarray, depth: int, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All runs of 2 to ``depth`` words in ``text``, shortest first.

    ``text`` holds word ids from 1 to below 2**31; 0 stands between stretches, and no run
    goes over it. For every length yields the distinct runs (one row of ids each) and how
    often each occurs, overlaps included. Phrases grow to the right and to the left in turn.
    ``keep``, if given, says for rows of ids which of them are listed and may grow.
    """
    text = np.concatenate(([0], text)).astype(np.int64)
    onwards, backwards = _Transform(text, depth), _Transform(text[::-1], depth)
    words, counts = np.unique(text, return_counts=True)
    left = np.cumsum(counts) - counts
    words, counts, left = words[words > 0, None], counts[words > 0], left[words > 0]
    right = left
    for size in range(2, depth + 1):
        if size % 2:
            words, counts, left, right = _grown(onwards, words, counts, left, right)
        else:
            words, counts, right, left = _grown(backwards, words[:, ::-1], counts, right, left)
            words = words[:, ::-1]
        if keep is not None:
            kept = keep(words)
            words, counts, left, right = words[kept], counts[kept], left[kept], right[kept]
        yield words, counts


def _grown(side: _Transform, words: np.ndarray, counts: np.ndarray, rows: np.ndarray, mirrored: np.ndarray):
    """Every phrase with each word that stands before it on ``side``."""
    begin = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    pairs, sizes = np.unique(owner << 32 | side.before[np.arange(len(owner)) + (rows - begin)[owner]], return_counts=True)
    smaller = np.cumsum(sizes) - sizes
    owner, word = pairs >> 32, pairs & 0xFFFFFFFF
    smaller = smaller - begin[owner]
    real = word > 0
    owner, word, sizes, smaller = owner[real], word[real], sizes[real], smaller[real]
    return (np.column_stack((word, words[owner])), sizes, side.first_row(word, rows[owner]), mirrored[owner] + smaller)
