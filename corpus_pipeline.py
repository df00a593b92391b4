"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
it kept. ``run`` writes every stage's result as Parquet and reads it again, so a
lost executor costs no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.llm.exact_dedup import exact_duplicates, normalised, sha256
from tidepool.llm.langid import identify, language_samples
from tidepool.llm.mixing import mixed_documents
from tidepool.llm.near_dedup import near_duplicates
from tidepool.llm.packing import pack, token_pieces
from tidepool.llm.store import stored
from tidepool.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the languages of ``docs``.

    Each row is judged by its own text, with or without a doc_id. Null texts and texts without
    letters go; repeated rows stay or go together.
    """
    key = F.xxhash64("doc_id", "text")
    languages = identify(docs.select(key.alias("doc_id"), "text"), language_samples(docs))
    return _kept(docs, key, languages.where("not rejected").select("doc_id"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest doc_id.

    Null texts equal empty ones. Of rows that repeat the doc_id and the text, or that
    repeat a text and all lack a doc_id, one stays.
    """
    key = F.xxhash64("doc_id", sha256(normalised(F.col("text"))))
    found = exact_duplicates(docs).where("kept").groupBy(F.xxhash64("doc_id", "text_sha256").alias("_kept")).agg(F.count("*").alias("_rows"))
    found = stored(found, "distinct-texts")
    repeated = docs.join(found.where("_rows > 1"), key == F.col("_kept")).dropDuplicates(["_kept"])
    return _kept(docs, key, found.where("_rows = 1").select("_kept")).union(repeated.drop("_kept", "_rows"))


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Null and blank texts are in no group and stay. Rows without a doc_id come after all
    others of their group.
    """
    unnamed = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    key = F.coalesce("doc_id", unnamed)
    return _kept(docs, key, near_duplicates(docs.select(key.alias("doc_id"), "text")).where("kept").select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for.

    A null source is a source of its own. Null and blank texts have no words to take and go.
    """
    return mixed_documents(docs, "_shard", "_position").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 4096 tokens.

    A null text is an end token alone; repeated rows are packed as often as they occur.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, end_id=1, capacity=4096), capacity=4096)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("mix", mixed),
    ("pack", packed),
]


def _kept(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the one column of ``chosen``."""
    return docs.join(chosen.toDF("_kept"), key == F.col("_kept"), "left_semi")


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; an empty one gives no sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
