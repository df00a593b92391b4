"""Finding benchmark passages in documents by winnowing.

Every window of ``WINDOW`` words is represented by the smallest hash of the
``GRAM``-word runs inside it, its fingerprint. The fingerprint depends on nothing but the
window, so a document and an item that share a window also share its fingerprint, and
neighbouring windows mostly have the same one. Documents send only windows whose
fingerprint some item has; fingerprints are joined, and each hit is extended to the whole
windows around it, which must agree too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.bitmap import Bitmap, bitmap
from tidepool.llm.store import stored
from tidepool.llm.words import Words, hashed_words, ragged

WINDOW, GRAM = 10, 5

#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
_breaks = np.ones(256, bool)
_breaks[128:] = False
_breaks[[c for c in range(128) if chr(c).isalnum()]] = False

_COLUMNS = ["fingerprint", "content", "start", "words"]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each text of ``docs`` (``doc_id``, ``text``) is in ``benchmark`` (``item_id``, ``text``).

    A-Z count as a-z, and punctuation and spaces only separate words. Every run of ten
    words of an item is looked for in all documents; an item of one to nine words is looked
    for as a whole. Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (its
    words inside any such run), ``n_items`` (different items found), ``items_sha256`` (SHA-256 of
    their ids, sorted as text and joined by commas) and ``contaminated``.

    Null and wordless texts are clean, and such items are never found. Repeated rows of ``docs`` are
    judged one by one. Items that share an id count once; text of an item without an
    id counts as hit, but adds no item. Other columns are ignored.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        _item_windows, "item_id string, fingerprint long, content long, words int").distinct(), "item-windows")
    short = sorted(r["words"] for r in items.where(F.col("words") < WINDOW).select("words").distinct().collect())
    known = bitmap(items.select("fingerprint").distinct())
    found = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _document_windows(batches, known, short),
        "doc_id long, n_words long, fingerprint array<long>, content array<long>, start array<int>, words array<int>").withColumn(
        "row", F.monotonically_increasing_id()), "document-windows")

    # Windows with the same items have one holder list, so a passage that many documents
    # and many items share is not multiplied out.
    shared = items.groupBy("fingerprint", "content", "words").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    shared = stored(shared.withColumn("holders", F.md5(F.to_json("items"))), "shared-windows")
    windows = found.where(F.size("start") > 0).select("row", F.explode(F.arrays_zip(*_COLUMNS)).alias("w")).select("row", "w.*")
    hits = windows.join(shared.drop("items"), ["fingerprint", "content", "words"]).groupBy("row").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "words")))).alias("n_hit"),
        F.array_sort(F.collect_set("holders")).alias("holders"))
    hits = stored(hits, "hits")
    lists = shared.select("holders", "items").dropDuplicates(["holders"])
    named = hits.select("holders").distinct().select(F.col("holders").alias("all"), F.explode("holders").alias("holders")).join(
        lists, "holders").select("all", F.explode_outer("items").alias("item")).groupBy("all").agg(F.array_sort(F.collect_set("item")).alias("items"))
    named = named.select(F.col("all").alias("holders"), F.size("items").cast("long").alias("n_items"), _digest(F.col("items")).alias("items_sha256"))
    per_row = hits.join(named, "holders").drop("holders")
    nothing = _digest(F.array().cast("array<string>"))
    return found.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items_sha256", nothing).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def _covered(runs: Column) -> Column:
    """Words in the union of ``runs`` (start, words), which are sorted."""
    def add(seen: Column, run: Column) -> Column:
        end = F.greatest(seen["end"], run["start"] + run["words"])
        return F.struct((seen["n"] + end - F.greatest(seen["end"], run["start"])).alias("n"), end.alias("end"))
    return F.aggregate(runs, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen["n"])


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and fingerprint of all whole windows."""
    start, owner = words.grams(WINDOW)
    if not len(start):
        return start, owner, np.empty(0, np.uint64)
    at = np.arange(len(words.codes) - GRAM + 1)
    grams = words.spans(at, at + GRAM)
    smallest = grams[:len(grams) - WINDOW + GRAM].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(smallest, grams[k:k + len(smallest)], out=smallest)
    return start, owner, smallest[start]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1), lower=True, breaks=_breaks):
            start, owner, fingerprint = _windows(words)
            size = np.diff(words.bounds)
            short = np.flatnonzero((size > 0) & (size < WINDOW))
            whole = words.spans(words.bounds[short], words.bounds[short + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate((owner, short)) + words.first)),
                 pa.array(np.concatenate((fingerprint, whole)).view(np.int64)),
                 pa.array(np.concatenate((words.spans(start, start + WINDOW), whole)).view(np.int64)),
                 pa.array(np.concatenate((np.full(len(start), WINDOW), size[short])).astype(np.int32))],
                ["item_id", "fingerprint", "content", "words"])


def _document_windows(batches: Iterator[pa.RecordBatch], known: Bitmap, short: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1), lower=True, breaks=_breaks):
            start, owner, fingerprint = _windows(words)
            hit = known.may_hold(fingerprint)
            start, owner, fingerprint = start[hit], owner[hit], fingerprint[hit]
            parts = [(start, owner, fingerprint, words.spans(start, start + WINDOW), np.full(len(start), WINDOW))]
            for size in short:
                start, owner = words.grams(size)
                whole = words.spans(start, start + size)
                hit = known.may_hold(whole)
                parts.append((start[hit], owner[hit], whole[hit], whole[hit], np.full(hit.sum(), size)))
            start, owner, fingerprint, content, size = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(owner, kind="stable")
            texts = len(words.bounds) - 1
            bounds = np.searchsorted(owner[order], np.arange(texts + 1))
            part = batch.slice(words.first, texts)
            start = start - words.bounds[owner]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.bounds).astype(np.int64)),
                 ragged(fingerprint[order].view(np.int64), bounds, pa.int64()), ragged(content[order].view(np.int64), bounds, pa.int64()),
                 ragged(start[order].astype(np.int32), bounds, pa.int32()), ragged(size[order].astype(np.int32), bounds, pa.int32())],
                ["doc_id", "n_words", *_COLUMNS])
