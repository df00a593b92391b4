"""Phrases whose words stand together more often than chance.

A phrase of ``min_count`` occurrences has only words, pairs and triples that occur as
often. So words are counted first, then pairs of frequent words, then triples of frequent
pairs. Stretches where every pair is frequent are searched for phrases: each shard of
them gets an FM-index (see ``word_index``) that lists its phrases with their
counts, as long as their triples are frequent; sums over all shards decide. No shard has
to know what is frequent elsewhere beyond three bitmaps of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.bitmap import Bitmap, bitmap
from tidepool.llm.store import SMALL_BATCHES, settings, stored
from tidepool.llm.word_index import phrases
from tidepool.llm.words import mix

#: Text that one shard indexes; a longer single text is a shard of its own.
SHARD_BYTES = 8 << 20
#: Spark's ``xxhash64`` starts from this seed.
SEED = 42

_GAP, _END = 1, 2
_kind = np.zeros(256, np.uint8)
_kind[list(b" \t")] = _GAP
_kind[list(b".,;:!?\n\x0b\x0c\r")] = _END
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language of ``docs`` (``text``, ``lang``) by score.

    A-Z count as a-z. Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into
    words at spaces and tabs; a phrase is 2 to ``longest`` neighbouring words of one
    piece. With n words in a language, a phrase that occurs a times (``min_count`` at least), cut
    into two parts that occur l and r times, scores ``floor(1000 * a * n / (l * r))``; its
    lowest cut counts, the earliest of equal ones. A phrase is left out if it occurs only
    inside one longer phrase.

    Returns ``lang``, ``rank`` (from 1; ties go to the larger a, then to the phrase that comes first), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``. Null text has no words, a null language is ``und``,
    repeated rows count again, and an empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    with settings(docs.sparkSession, SMALL_BATCHES):
        counted = stored(texts.mapInArrow(lambda batches: _shards(batches, _words), "lang string, word string, n long").groupBy("lang", "word").agg(
            F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= min_count)), "words")
        sizes, frequent = counted.where("word is null").select("lang", "n"), counted.where("word is not null")
        known = bitmap(frequent.select(F.xxhash64("lang", "word")))
        pairs = _frequent_runs(texts, min_count, 2, known)
        triples = _frequent_runs(texts, min_count, 3, known, pairs)
        found = stored(texts.mapInArrow(lambda batches: _shards(batches, _phrases, longest, known, pairs, triples), "lang string, phrase string, a long").groupBy(
            "lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), "phrases")
    scored = stored(_scored(found, frequent, sizes), "scored")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent_runs(texts: DataFrame, min_count: int, size: int, *known: Bitmap) -> Bitmap:
    """The runs of ``size`` words that occur ``min_count`` times, as far as their parts are in ``known``."""
    runs = texts.mapInArrow(lambda batches: _shards(batches, _runs, size, *known), "run long, n long")
    return bitmap(stored(runs.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("run"), "runs"))


def _scored(found: DataFrame, words: DataFrame, sizes: DataFrame) -> DataFrame:
    """Phrases that no longer one stands for, with their lowest cut."""
    parts = F.split("phrase", " ")
    count = F.size(parts)
    inner = found.where(count > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(parts, 1, count - 1), " "), F.array_join(F.slice(parts, 2, count - 1), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = found.join(longer, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), count - 1)).alias("k")).select(
        "*", F.array_join(F.slice(parts, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(parts, F.col("k") + 1, count - F.col("k")), " ").alias("right"))
    known = found.union(words)
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    score = F.expr("(cast(1000 as decimal(4)) * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    return cuts.join(sizes, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _shards(batches: Iterator[pa.RecordBatch], work: Callable, *more) -> Iterator[pa.RecordBatch]:
    """``work`` on shards of bounded size, each with texts of one language."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SHARD_BYTES, "right")))
            shard = batch.slice(first, last - first)
            for lang in pc.unique(shard.column(0)).to_pylist():
                texts = shard.column(1).filter(pc.equal(shard.column(0), lang)).drop_null()
                yield work(lang, *_split(texts.cast(pa.large_string())), *more)
            first = last


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The id of every word, whether the next word is in the same piece, and the distinct words."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _lower[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.empty(0, np.uint8)
    begins = (offsets - offsets[0])[:-1]
    begins = begins[begins < len(data)]
    kind = _kind[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, bool), pa.array([], pa.large_string())
    letters = data[inside]
    at = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == _END), starts) + np.searchsorted(begins, starts, "right")
    return words.indices.to_numpy().astype(np.int64), np.append(piece[1:] == piece[:-1], False), words.dictionary


def _words(lang: str, ids: np.ndarray, joined: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    """Every word with its count, and a null word with the count of all."""
    counts = np.append(np.bincount(ids, minlength=len(words)), len(ids))
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), pa.concat_arrays([words.cast(pa.string()), pa.nulls(1, pa.string())]), pa.array(counts)],
                                      ["lang", "word", "n"])


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """Spark's ``xxhash64(lang, word)``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), SEED)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))


def _joint(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, from those of its words."""
    joint = hashes[0]
    for more in hashes[1:]:
        joint = mix(joint * np.uint64(0x9E3779B97F4A7C15) + more)
    return joint


def _places(hashes: np.ndarray, joined: np.ndarray, size: int, known: Bitmap, *linked: Bitmap) -> np.ndarray:
    """Where runs of ``size`` words start in one piece, all of whose words, and pairs if given, are frequent."""
    frequent = known.may_hold(hashes)
    at = np.flatnonzero(joined[:-1] & frequent[:-1] & frequent[1:])
    for pairs in linked:
        at = at[pairs.may_hold(_joint([hashes[at], hashes[at + 1]]))]
    return at if size == 2 else at[:-1][at[1:] == at[:-1] + 1]


def _runs(lang: str, ids: np.ndarray, joined: np.ndarray, words: pa.Array, size: int, *known: Bitmap) -> pa.RecordBatch:
    hashes = _hashes(lang, words)[ids]
    at = _places(hashes, joined, size, *known)
    runs, counts = np.unique(_joint([hashes[at + k] for k in range(size)]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["run", "n"])


def _phrases(lang: str, ids: np.ndarray, joined: np.ndarray, words: pa.Array, longest: int, known: Bitmap, pairs: Bitmap, triples: Bitmap) -> pa.RecordBatch:
    hashes = _hashes(lang, words)
    goes_on = np.zeros(len(ids) + 1, bool)
    goes_on[_places(hashes[ids], joined, 2, known, pairs)] = True
    used = np.flatnonzero(goes_on[:-1] | np.append(False, goes_on[:-2]))
    text = np.insert(ids[used] + 1, np.flatnonzero(~goes_on[used]) + 1, 0)

    def frequent(found: np.ndarray) -> np.ndarray:
        kept = np.ones(len(found), bool)
        for k in {0, found.shape[1] - 3} if found.shape[1] > 2 else ():
            kept &= triples.may_hold(_joint([hashes[found[:, k + i] - 1] for i in range(3)]))
        return kept

    runs, counts = [pa.array([], pa.string())], [np.empty(0, np.int64)]
    for found, n in phrases(text, longest, frequent):
        runs.append(pc.binary_join_element_wise(*(words.take(pa.array(column - 1)) for column in found.T), pa.scalar(" ", pa.large_string())).cast(pa.string()))
        counts.append(n)
    phrase = pa.concat_arrays(runs)
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, pa.array(np.concatenate(counts))], ["lang", "phrase", "a"])
