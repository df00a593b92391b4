"""Near-duplicate texts by MinHash over word shingles.

One permutation of the shingle hashes is cut into bins whose minima form the
signature; empty bins borrow from full ones by a fixed random order per bin
(optimal densification), so sparse texts stay comparable. Groups of bins make
bucket keys. Texts that meet in a bucket are not paired with each other: each is
joined to one centre, so a bucket of m texts gives m - 1 candidates, and every
candidate is confirmed on the full shingle sets. Links that no centre shows are then
found by what sets texts apart from most others of their family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.store import stored
from tidepool.llm.words import Words, hashed_words, mix, ragged

BANDS, ROWS = 40, 5
#: Buckets up to this size are compared in full; larger ones by centres.
SMALL_BUCKET = 8
#: Longs of the bitmap that tells pairs apart before their sets are compared.
PARITY_LONGS = 16


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) by near-equality.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets A, B of distinct ``shingle``-word sequences, with A-Z lower-cased; a text
    with fewer words is one sequence. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable over
    links) and ``kept`` (whether the row is that document).

    Null, empty and blank texts have no shingles, are linked with nothing and
    kept. Rows without a doc_id join a group but never name it, and are kept
    only if no row of the group has one. Rows that share a doc_id share a
    group when either is linked. Other columns are ignored.

    Signatures find a pair at the threshold with a probability above
    1 - 1e-6. In a bucket of more than ``SMALL_BUCKET`` different texts only the centre is
    compared with all others; an exact search then finds all links that are left there.
    """
    spark = docs.sparkSession
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _signatures(batches, shingle),
        "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "signatures")
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")), "sets")
    entries = sets.select("rep", "n", F.explode("buckets").alias("bucket"))
    # Stored totals let Spark split a bucket's rows between tasks in the join.
    crowded = stored(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "crowded")
    entries = stored(entries.join(crowded, "bucket"), "buckets")
    links = _search(docs, entries, shingle, percent)

    grouped = sets.select("set_a", "set_b", "rep")
    if links is not None:
        grouped = grouped.join(links, grouped["rep"] == links["node"], "left").select(
            "set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    else:
        grouped = grouped.withColumnRenamed("rep", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.drop("buckets").join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def _search(docs: DataFrame, entries: DataFrame, shingle: int, percent: int) -> DataFrame | None:
    """Components over all confirmed links, or None without any candidate."""
    if entries.isEmpty():
        return None
    members = entries.select(F.col("rep").alias("doc_id")).distinct()
    shingles = stored(docs.select("doc_id", "text").join(members, "doc_id", "left_semi").mapInArrow(
        lambda batches: _shingle_sets(batches, shingle), "doc_id long, shingles array<long>"), "shingles")

    found, labels = None, None
    for turn in range(2):
        # The larger set bounds the union from below and the smaller one the
        # intersection from above, so pairs of too different sizes can't link.
        pairs = _candidates(entries, labels, turn).where(
            100 * F.least("n", "m") >= percent * F.greatest("n", "m")).groupBy("a", "b").count()
        if turn == 0:
            # Most texts are settled by the centre that they meet most often.
            best = F.max(F.struct("count", (-F.col("b")).alias("b")))
            pairs = pairs.groupBy("a").agg(best.alias("best")).select("a", (-F.col("best.b")).alias("b"))
        new = stored(_confirmed(stored(pairs.select("a", "b"), "candidates"), shingles, percent), "confirmed")
        if not new.isEmpty():
            found = new if found is None else found.union(new)
            labels = connected_components(found)

    pairs = _hidden(entries, labels, shingles, percent)
    if pairs is not None:
        new = stored(_confirmed(pairs, shingles, percent), "confirmed")
        if not new.isEmpty():
            labels = connected_components(new if found is None else found.union(new))
    return labels


def _hidden(entries: DataFrame, labels: DataFrame | None, shingles: DataFrame, percent: int) -> DataFrame | None:
    """Pairs ``a``, ``b`` that hold every link between components that meet in a
    large bucket, or None if there are no such components.

    Texts that meet in these buckets form families. Let C be the shingles that most
    texts of a family have, and D(x) those that x has and C lacks or the other way
    round. Texts x and y are linked when D(x) and D(y) differ in at most
    (100 - percent) / (100 + percent) * (|x| + |y|) shingles. So either both are that
    close to C, and then to the text closest to it, or D(x) and D(y) overlap; by
    how much at least is known, so the rarest shingles of D are enough to meet. Texts that
    meet are compared by bitmaps first: bits that differ never outnumber shingles that differ.
    """
    entries = _labelled(entries, labels, "rep")
    open_buckets = stored(entries.where(F.col("size") > SMALL_BUCKET).groupBy("bucket").agg(
        F.min("rep").alias("b"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high"), "open-buckets")
    if open_buckets.isEmpty():
        return None
    families = connected_components(entries.join(open_buckets, "bucket").select(F.col("rep").alias("a"), "b"))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    families = families.union(families.select("family", "family")).distinct()
    texts = shingles.join(families, "doc_id").withColumn("key", F.xxhash64("shingles")).dropDuplicates(["doc_id", "key"])
    texts = stored(_labelled(texts, labels, "doc_id").select("family", "doc_id", "key", "component", "shingles"), "families")

    common = texts.select("family", F.explode("shingles").alias("s")).groupBy("family", "s").agg(F.count("*").alias("uses")).join(
        texts.groupBy("family").agg(F.count("*").alias("texts")), "family").where("2 * uses > texts").groupBy("family").agg(
        F.collect_list("s").alias("common"))
    common_or_none = F.coalesce("common", F.array().cast("array<long>"))
    apart = texts.join(common, "family", "left").select(
        "family", "doc_id", "key", "component", F.size("shingles").alias("n"),
        F.concat(F.array_except("shingles", common_or_none), F.array_except(common_or_none, "shingles")).alias("apart"))
    # Two texts whose excesses add up to zero or less are linked for certain.
    apart = apart.withColumn("parity", _parity(F.col("apart")))
    apart = stored(apart.withColumn("excess", (100 + percent) * F.size("apart") - (100 - percent) * F.col("n")), "apart")
    closest = apart.groupBy("family").agg(F.min(F.struct("excess", "doc_id", "component")).alias("c"))
    apart = apart.join(closest, "family")
    near = apart.where("excess + c.excess <= 0 and component <> c.component").select(
        F.col("doc_id").alias("a"), F.col("c.doc_id").alias("b"))

    overlap = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col("c.excess")) / (2 * (100 + percent))))
    marks = apart.select("family", "doc_id", "key", "component", "n", "parity", (F.size("apart") - overlap + 1).alias("enough"),
                         F.explode("apart").alias("s"))
    uses = marks.groupBy("family", "s").agg(F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high"))
    rarest = F.row_number().over(Window.partitionBy("doc_id", "key").orderBy("uses", "s"))
    marks = stored(marks.join(uses, ["family", "s"]).withColumn("rank", rarest).where("rank <= enough and low < high").select(
        "family", "s", "doc_id", "component", "n", "parity"), "marks")
    others = marks.select("family", "s", F.col("doc_id").alias("b"), F.col("component").alias("other"), F.col("n").alias("m"), F.col("parity").alias("parity_b"))
    differing = sum((F.bit_count(F.get("parity", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k)))) for k in range(PARITY_LONGS)), F.lit(0))
    met = marks.join(others, ["family", "s"]).where("doc_id > b and component <> other").where(
        (100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("m"))).select(F.col("doc_id").alias("a"), "b")
    return stored(near.union(met).distinct(), "candidates")


def _parity(hashes: Column) -> Column:
    """A bitmap that says for each bit whether an odd number of ``hashes`` falls on it."""
    def cell(k: int) -> Column:
        own = F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(PARITY_LONGS - 1)) == k)
        bits = F.transform(own, lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda seen, bit: seen.bitwiseXOR(bit))
    return F.array(*[cell(k) for k in range(PARITY_LONGS)])


def _labelled(rows: DataFrame, labels: DataFrame | None, name: str) -> DataFrame:
    """``rows`` with the ``component`` of the text in column ``name``."""
    if labels is None:
        return rows.withColumn("component", F.col(name))
    return rows.join(labels, rows[name] == labels["node"], "left").withColumn("component", F.coalesce("component", name))


def _candidates(entries: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Pairs ``a``, ``b`` (set sizes ``n``, ``m``) of a text and a bucket's centre
    that are not yet in one component.

    The second round also pairs everyone in small buckets.
    """
    entries = _labelled(entries, labels, "rep")
    centre = entries.groupBy("bucket").agg(
        F.min(F.struct("rep", "n", "component")).alias("c"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    centre = stored(centre.select("bucket", F.col("c.rep").alias("b"), F.col("c.n").alias("m"),
                                  F.col("c.component").alias("other")), "centres")
    pairs = entries.join(centre, "bucket").where("component <> other").select(
        F.col("rep").alias("a"), "b", "n", "m")
    if turn == 1:
        small = entries.where(F.col("size").between(3, SMALL_BUCKET))
        mates = small.groupBy("bucket").agg(F.collect_list(F.struct(F.col("rep").alias("b"), F.col("n").alias("m"),
                                                                       F.col("component").alias("other"))).alias("mates"))
        pairs = pairs.union(small.join(mates, "bucket").select("rep", "n", F.explode("mates").alias("mate"))
                            .where("rep > mate.b and component <> mate.other").select("rep", "mate.b", "n", "mate.m"))
    return pairs


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def _distinct_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order per text, and each one's text."""
    start, owner = words.grams(n)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    hashes = np.concatenate((words.spans(start, start + n), words.spans(words.bounds[short], words.bounds[short + 1])))
    owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


def _shingle_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1), lower=True):
            hashes, owner = _distinct_shingles(words, n)
            texts = len(words.bounds) - 1
            bounds = np.searchsorted(owner, np.arange(texts + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, texts), ragged(hashes.view(np.int64), bounds, pa.int64())],
                ["doc_id", "shingles"])


def _borrowing_order(bins: int) -> np.ndarray:
    """Row i: the bins in the order in which empty bin i looks for a value."""
    keys = mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    return np.argsort(keys, axis=1)


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    bins = BANDS * ROWS
    lookup = _borrowing_order(bins)
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(77)) | np.uint64(1)
    band = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(7919))
    for batch in batches:
        for words in hashed_words(batch.column(1), lower=True):
            texts = len(words.bounds) - 1
            hashes, owner = _distinct_shingles(words, n)
            size = np.bincount(owner, minlength=texts)
            sums = [np.zeros(texts, np.uint64) for _ in range(2)]
            for k, total in enumerate(sums):
                np.add.at(total, owner, mix(hashes + np.uint64(k + 1)))
            # Hashes ascend within a text, so a bin's first one is its minimum.
            place = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
            lead = np.ones(len(hashes), bool)
            lead[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
            signature = np.zeros((texts, bins), np.uint64)
            full = np.zeros((texts, bins), bool)
            signature[owner[lead], place[lead]] = hashes[lead]
            full[owner[lead], place[lead]] = True
            row, empty = np.nonzero(~full & (size > 0)[:, None])
            for step in range(bins):
                if not len(row):
                    break
                source = lookup[empty, step]
                ok = full[row, source]
                signature[row[ok], empty[ok]] = signature[row[ok], source[ok]]
                row, empty = row[~ok], empty[~ok]
            keys = mix((signature.reshape(texts, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64) + band)
            keys = keys[size > 0].ravel()
            bounds = np.concatenate(([0], np.cumsum(np.where(size > 0, BANDS, 0))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, texts), pa.array(size.astype(np.int64)),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 ragged(keys.view(np.int64), bounds, pa.int64())],
                ["doc_id", "n_shingles", "set_a", "set_b", "buckets"])
