"""Exact duplicates of whole texts, as a stateful stream.

Documents land with their fingerprints in a folder that a stream reads. Its keyed state
lives on disk (RocksDB), never expires, and keeps for every digest the smallest
doc_id, where that document's text is found, and how many copies have arrived.
More documents can land later and the stream then resumes from its state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.bitmap import bitmap, possible_matches
from tidepool.llm.store import settings, stored
from tidepool.session import work_dir
from tidepool.streaming.io import next_batch_id

#: State on local disk, without reserving room ahead in each of many partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FINGERPRINT = "digest string, doc_id long, locator long"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     root: str | None = None) -> DataFrame:
    """Mark the copies among ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are identical after ``normalised``. Returns one
    row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of the equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Null texts equal empty ones. A row without a doc_id is kept only if all its
    copies lack one. Of rows that repeat both doc_id and text, all carry the
    same result. Other columns are ignored. An empty table gives no rows.

    A digest only proposes copies: the texts behind a digest that has arrived more
    than once are compared in full, and if they differ (a collision), each
    different text forms its own group. ``root`` keeps the landed texts
    and the state; a later call with the same ``root`` compares and counts its documents together
    with the earlier ones, so documents must not be given twice.
    """
    spark = docs.sparkSession
    root = root or work_dir(spark, "exact-dedup")
    text = normalised(F.col("text"))
    named = docs.select(digest(text).alias("digest"), "doc_id", F.xxhash64("doc_id", text).alias("locator"),
                        sha256(text).alias("text_sha256"), text.alias("body"))
    call = next_batch_id(spark, f"{root}/landed", "call=")
    named.write.option("compression", "zstd").parquet(f"{root}/landed/call={call}")
    state = _first_seen(spark, root)

    landed = spark.read.schema(f"{FINGERPRINT}, text_sha256 string, body string, call int").parquet(f"{root}/landed")
    prints = landed.where(F.col("call") == call).drop("body", "call")
    # Only texts that may have a copy are shuffled.
    repeated = stored(state.where("copies > 1").select("digest", F.xxhash64("digest").alias("key")), "repeated")
    texts = landed.select("digest", "doc_id", "locator", "body", F.xxhash64("digest").alias("key"))
    texts = possible_matches(texts, "key", bitmap(repeated.select("key"))).join(repeated, ["digest", "key"], "left_semi")
    # Lowest and highest text of a digest are equal exactly if all its texts are.
    clashes = texts.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high")).where(
        "low <> high").select("digest")
    clashes = stored(clashes, "collisions")
    plain = prints.join(state, "digest").select("digest", "text_sha256", "doc_id", "keep_id", "copies")
    if not clashes.isEmpty():
        plain = plain.join(clashes, "digest", "left_anti").unionByName(_regrouped(texts, prints, clashes))
    return plain.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _first_seen(spark, root: str) -> DataFrame:
    """Run the stream over what has landed and return its state per digest.

    Copies are combined before the shuffle, so a text with very many copies
    costs its partition one row per task.
    """
    with settings(spark, STATE_SETTINGS):
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator"))
        seen = spark.readStream.schema(FINGERPRINT).parquet(f"{root}/landed/*").groupBy("digest").agg(
            first.alias("first"), F.count("*").alias("copies"))
        query = seen.writeStream.outputMode("update").format("noop").trigger(availableNow=True).option(
            "checkpointLocation", f"{root}/state").start()
        query.awaitTermination()
    state = spark.read.format("statestore").load(f"{root}/state")
    return state.select("key.digest", F.col("value.*")).toDF("digest", "first", "copies").select(
        "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.locator").alias("locator"), "copies")


def _regrouped(texts: DataFrame, prints: DataFrame, clashes: DataFrame) -> DataFrame:
    """Groups by the text itself for the digests that stand for several texts."""
    texts = stored(texts.join(clashes, "digest", "left_semi"), "clashing-texts")
    rows = prints.join(texts.select("locator", "body").distinct(), "locator")
    groups = texts.groupBy("body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    return rows.join(groups, "body").select("digest", "text_sha256", "doc_id", "keep_id", "copies")
