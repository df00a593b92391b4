"""Positions that a text's content selects (minimisers).

Of all k-word sequences in a window the one with the smallest hash is the window's
anchor. Equal windows have equal anchors at equal distances, wherever they
stand, so a repeated passage can be found by comparing anchors alone.
"""

from __future__ import annotations

import numpy as np

from tidepool.llm.words import Words

ANCHOR_WORDS = 16
_PLACE_BITS = 28


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every run of ``window`` words inside one text: its first word, its text,
    the first word of its anchor; and the anchors' hashes by position."""
    start, owner = words.grams(window)
    if not len(start):
        return start, owner, start, np.empty(0, np.uint64)
    at = np.arange(len(words.codes) - ANCHOR_WORDS + 1)
    hashes = words.spans(at, at + ANCHOR_WORDS)
    # The position in the low bits makes the leftmost of equal hashes win.
    place = np.uint64((1 << _PLACE_BITS) - 1)
    lowest, reach, want = (hashes & ~place) | at.astype(np.uint64), 1, window - ANCHOR_WORDS + 1
    while 2 * reach <= want:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    if reach < want:
        lowest = np.minimum(lowest[:reach - want], lowest[want - reach:])
    return start, owner, (lowest[start] & place).astype(np.int64), hashes
