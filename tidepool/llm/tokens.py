"""Token ids of many texts, encoding each distinct word once per Python worker."""

from __future__ import annotations

import ctypes
import os
import re
import sys
import types
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidepool.llm.words import mix

_SPACE, _MARK, _PLAIN = (np.zeros(256, bool) for _ in range(3))
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_PLAIN[[c for c in range(128) if chr(c).isalnum()]] = True
_MARK[33:127] = ~_PLAIN[33:127]
#: Separators that a tokenizer may count as white space but ``_SPACE`` doesn't.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

#: New words that the tokenizer encodes at once; what it returns takes about a kilobyte a word.
LEARNT_TOGETHER = 1 << 14
#: New words of letters alone that stand in one line when they are encoded.
LINE = 64
#: Bytes of text whose words are hashed at once; hashing takes some fifty times as much memory.
HASHED_TOGETHER = 1 << 17


def shared_encoder(path: str) -> Encoder:
    """This Python worker's encoder for a tokenizer file.

    Workers outlive tasks while this module travels with each task anew, so the
    encoders and the words they know are held by the interpreter's module table. A task
    has one core, so the tokenizer starts no threads unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    held = sys.modules.setdefault("tidepool_encoders", types.ModuleType("tidepool_encoders"))
    if path not in vars(held):
        setattr(held, path, Encoder(path))
    return getattr(held, path)


class Encoder:
    """Encodes with a tokenizer file whose tokens never reach from a word into
    the white space or punctuation after it.

    Strings of special tokens inside a text are ordinary text. Known words are
    forgotten when they or their ids number more than ``memory`` or eight times
    as many, which costs time but changes no result.
    """

    def __init__(self, path: str, memory: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.digit = self.tokenizer.encode("0", add_special_tokens=False).ids[0]
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known words, ascending, and where the ids of each lie.
        self.known, self.first, self.length = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin; null is empty."""
        if len(self.known) > self.memory or len(self.ids) > 8 * self.memory:
            self._forget()
        parts = [t.encode() if t else b"" for t in texts]
        data = b"".join(parts)
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        if not data:
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        whole = [k for k, t in enumerate(texts) if t and _OTHER_SPACE.search(t)]
        starts = _word_starts(np.frombuffer(data, np.uint8), bounds, whole)
        keys = _word_keys(np.frombuffer(data, np.uint8), starts)
        at = self._places(keys)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new, example, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            ends = np.append(starts[1:], len(data))
            before = np.searchsorted(self.known, new)
            self._learn(new, [data[starts[k]:ends[k]].decode() for k in missing[example]])
            # Known words move up by the new ones that now stand before them.
            at += np.cumsum(np.bincount(before, minlength=len(self.known) + 1))[at]
            at[missing] = (before + np.arange(len(new)))[which]
        length = self.length[at]
        ends = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[at] - ends[:-1], length)]
        return ids, ends[np.searchsorted(starts, bounds)]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Each word's place among the known ones, or -1."""
        if not len(self.known):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        return np.where(self.known[at] == keys, at, -1)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        lengths, ids = [], [self.ids]
        for k in range(0, len(words), LEARNT_TOGETHER):
            found = self._encode_words(words[k:k + LEARNT_TOGETHER])
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        length = np.array(lengths, np.int64)
        at = np.searchsorted(self.known, keys)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.known = np.insert(self.known, at, keys)
        self.ids = np.concatenate(ids)


    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.

        The tokenizer is faster on lines of many words than on single ones. So words of letters
        after a space share lines, with a digit between them, unless a digit and its
        neighbours turn out to have ids in common.
        """
        found: list[list[int]] = [[]] * len(words)
        plain = [k for k, w in enumerate(words) if w[0] == " " and w[1:].isalpha()]
        lines = [plain[k:k + LINE] for k in range(0, len(plain), LINE)]
        alone = sorted(set(range(len(words))).difference(plain))
        for line, ids in zip(lines, self._encode_all(["0".join([words[k] for k in line]) for line in lines]), strict=True):
            cuts = [-1, *[k for k, i in enumerate(ids) if i == self.digit], len(ids)]
            if len(cuts) == len(line) + 1:
                for k, last, end in zip(line, cuts, cuts[1:], strict=False):
                    found[k] = ids[last + 1:end]
            else:
                alone += line
        for k, ids in zip(alone, self._encode_all([words[k] for k in alone]), strict=True):
            found[k] = ids
        return found

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _word_starts(data: np.ndarray, bounds: np.ndarray, whole: list[int]) -> np.ndarray:
    """Where words begin, with the white space and punctuation before them.

    Punctuation after a letter or digit of ASCII begins the next word, so a word is
    known in any company. The texts numbered in ``whole`` count as one word each.
    """
    space = _SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[1:] |= _MARK[data[1:]] & _PLAIN[data[:-1]]
    for k in whole:
        begins[bounds[k]:bounds[k + 1]] = False
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(begins)


def _word_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from all its bytes and their places."""
    bounds = np.append(starts, len(data))
    keys, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + HASHED_TOGETHER, "right")) - 1)
        begins, lengths = bounds[first:last] - bounds[first], np.diff(bounds[first:last + 1])
        part = data[bounds[first]:bounds[last]]
        place = np.arange(len(part)) - np.repeat(begins, lengths)
        sums = np.add.reduceat(mix(((place + 1) << 8 | part).view(np.uint64)), begins)
        keys[first:last] = mix(sums + lengths.astype(np.uint64))
        first = last
    return keys


def encoded(texts: pa.Array, encoder: Encoder, end_id: int):
    """Yields every text's ids, followed by ``end_id``."""
    for first, last in in_portions(texts):
        ids, bounds = encoder.encode(texts[first:last].to_pylist())
        for k in range(last - first):
            yield np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(end_id))


def give_back_memory() -> None:
    """Return freed memory to the machine.

    Python workers stay after their tasks, and what they hold is lacking to the stages that
    follow. Besides Arrow, the C library keeps freed memory; only glibc can be asked for it.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def packed_ids(ids: np.ndarray) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()


def in_portions(texts: pa.Array, size: int = 2 << 20):
    """Index ranges of an Arrow text column with about ``size`` bytes each."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1
    yield from zip([0, *cuts], [*cuts, len(texts)], strict=True)
