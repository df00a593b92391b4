"""Pipeline stages on odd rows: repeated ones, ones without an id, clashing columns, none. Texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, position string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    return [" ".join("".join(r.choices(["ta", "ki", "mo", "ra", "no"], k=3)) for _ in range(90)) for _ in range(40)]


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "aa", "s", 1, "here", f"{i}") for i, text in rows], SCHEMA)


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())


def test_one_row_stays_of_each_text(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0].replace(" ", "\n")), (2, texts[0]), (None, texts[0]), (2, texts[1]),
            (None, texts[2]), (None, texts[2]), (None, texts[3]), (7, None), (8, ""), (9, texts[4])]
    left = STAGES["exact copies"](spark, frame(spark, rows), "")
    assert ids(left) == [(False, 1), (False, 2), (False, 7), (False, 9), (True, 0), (True, 0)]
    assert len({r.text for r in left.collect()}) == 6


def test_near_copies_without_an_id_go(spark, texts):
    near = texts[0] + " end"
    rows = [(5, near), (None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2] + " end"), (6, None)]
    left = STAGES["near copies"](spark, frame(spark, rows), "").collect()
    found = [r.text for r in left]
    assert len(left) == 4 and near in found and texts[0] not in found and texts[1] in found and None in found


def test_languages_are_judged_row_by_row(spark, texts):
    rows = [(None, t) for t in texts] + [(None, "%%"), (None, None), (3, texts[0]), (3, "12")]
    left = STAGES["language"](spark, frame(spark, rows), "").collect()
    assert sorted(r.text for r in left) == sorted([*texts, texts[0]])


def test_mix_keeps_columns_with_its_own_names(spark, texts):
    left = STAGES["mix"](spark, frame(spark, list(enumerate(texts))), "").collect()
    assert left and all(r.shard == "here" and r.position == str(r.doc_id) for r in left)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name
