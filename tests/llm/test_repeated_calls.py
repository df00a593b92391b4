"""Exact copies across calls that share a working folder. Texts are made up."""

from pyspark.sql import functions as F

from tidepool.llm.exact_dedup import exact_duplicates

DOCS = "doc_id long, text string"


def found(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())


def test_later_documents_are_compared_with_earlier_texts(spark, tmp_path):
    first = spark.createDataFrame([(5, "one text"), (6, "another")], DOCS)
    later = spark.createDataFrame([(2, "one\ttext"), (7, "a third"), (8, "another"), (9, "another")], DOCS)
    for k, digest in enumerate([lambda text: F.sha2(text, 256), lambda text: F.lit("same for all")]):
        root = str(tmp_path / f"job{k}")
        assert found(exact_duplicates(first, digest, root)) == [(5, 5, 1, True), (6, 6, 1, True)]
        assert found(exact_duplicates(later, digest, root)) == [(2, 2, 2, True), (7, 7, 1, True), (8, 6, 3, False), (9, 6, 3, False)]
