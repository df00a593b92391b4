"""What counts as a letter when languages are told apart."""

from tidepool.llm import langid


def test_only_letters_and_their_marks_count(spark):
    assert langid._letters("हिन्दी, ÉTÉ 12½").strip() == "हिन्दी été"
    texts = ["½ ② ³", "́ ́", "12 % _", "हि", None, "", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in langid.identify(docs, {"hi": "हिन्दी में".encode()}).collect()}
    assert [found[k] for k in range(7)] == ["und", "und", "und", "hi", "und", "und", "hi"]
