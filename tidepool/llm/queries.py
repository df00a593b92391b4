"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.collocations import collocations
from tidepool.llm.decontamination import contamination
from tidepool.llm.exact_dedup import exact_duplicates
from tidepool.llm.langid import identify, language_samples
from tidepool.llm.mixing import mix_sources
from tidepool.llm.near_dedup import near_duplicates
from tidepool.llm.packing import pack, token_pieces
from tidepool.llm.passage_dedup import without_repeats
from tidepool.llm.scoring import score_texts
from tidepool.llm.suffix_dedup import repeated_passages, repeated_stretches
from tidepool.llm.token_files import read_token_files, write_token_files
from tidepool.llm.topk import integer_vectors, top_k
from tidepool.sources.tables import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, by four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of the sources takes from it."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer, end_id=1, capacity=4096)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language_samples(docs.where(~held_out))
    return identify(docs, samples).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from token files: its place, length and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, end_id=0)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and checksum without 50-word passages of earlier ones."""
    return without_repeats(read_table(spark, tables_dir, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of 50 words or more that a document shares with others, in each of its holders."""
    return repeated_stretches(repeated_passages(read_table(spark, tables_dir, "documents"), window=50))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scores = score_texts(docs, ~held_out, tokenizer, end_id=1)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares ten-word runs with."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language among phrases that occur 100 times or more."""
    return collocations(read_table(spark, tables_dir, "documents"), longest=5, min_count=100, top=2000)
