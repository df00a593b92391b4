"""Stretches of shared words against a brute-force search, on texts made up here."""

import random
import re

import pytest

from tidepool.llm import suffix_dedup
from tidepool.llm.suffix_dedup import repeated_passages, repeated_stretches


def stretches(texts, window=50):
    """(document, first word, words) of every run of words inside windows that another text also holds."""
    holders = {}
    for i, text in texts:
        for s in range(len(text) - window + 1):
            holders.setdefault(tuple(text[s:s + window]), set()).add(i)
    found = set()
    for i, text in texts:
        shared = {k for s in range(len(text) - window + 1) if len(holders[tuple(text[s:s + window])]) > 1 for k in range(s, s + window)}
        for start in (k for k in shared if k - 1 not in shared):
            end = start
            while end in shared:
                end += 1
            found.add((i, start, end - start))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_holder_is_named_with_the_whole_passage(spark, seed):
    r = random.Random(seed)
    text = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
    texts = []
    for holders, words in ((2, 50), (4, 200), (7, 333), (30, 90), (3, 2000)):
        passage = text(words)
        for _ in range(holders):
            # Some hold only a part of the passage.
            low, high = r.choice([(0, words), (0, words), (0, words * 2 // 3), (words // 3, words)])
            texts.append(text(r.randrange(80)) + passage[low:high] + text(r.randrange(80)))
    texts += [text(200), [], text(49)]
    r.shuffle(texts)
    texts = list(enumerate(texts))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts] + [(None, " ".join(texts[0][1])), (999, None)], "doc_id long, text string")
    got = repeated_stretches(repeated_passages(docs)).collect()
    assert {(m.doc_id, m.start, m.words) for m in got} == stretches(texts)
    assert len(got) == len(stretches(texts))
    assert all(m.other_id != m.doc_id for m in got)


def test_a_passage_spread_over_many_ranges_is_found_in_every_holder(spark):
    """More holders of one passage than a range takes, some with a part of it only."""
    r = random.Random(7)
    text = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
    passage = text(120)
    texts = [(i, text(r.randrange(30)) + passage[r.choice([0, 0, 30]):r.choice([120, 120, 90])] + text(r.randrange(30))) for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    got = repeated_stretches(repeated_passages(docs)).collect()
    assert sorted((m.doc_id, m.start, m.words) for m in got) == sorted(stretches(texts))


def test_ranges_are_chosen_by_narrow_keys(spark):
    """The driver holds keys of all ranges at once; the words around a suffix take hundreds of bytes."""
    rows = [(i, 0, bytes([i % 3]) * 200, bytes(136)) for i in range(300)]
    ordered = suffix_dedup._in_order(spark.createDataFrame(rows, "doc long, place int, after binary, before binary"))
    limits = re.search(r"rangepartitioning\((.*?)\)", ordered._jdf.queryExecution().executedPlan().toString())[1]
    assert "after" not in limits and "before" not in limits
    assert sorted(tuple(x) for x in ordered.collect()) == rows


def test_no_documents_give_no_stretches(spark):
    assert repeated_stretches(repeated_passages(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
