"""Benchmark passages found in documents, against a search of every window in every text."""

import hashlib
import random
import re

from tidepool.llm.decontamination import contamination

DOCS = "doc_id long, text string, item_id string, words string, row string"
ITEMS = "item_id long, text string, fingerprint string"


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def searched(docs, items):
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            whole = words(item)
            size = min(10, len(whole))
            windows = {tuple(whole[i:i + size]) for i in range(len(whole) - size + 1)} if whole else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item_id)
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        rows.append((doc_id, len(own), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(rows)


def test_every_shared_window_is_found(spark):
    """Random words made up here, from so few that short items occur by chance."""
    r = random.Random(5)
    text = lambda n: "".join(r.choice(["a", "B2", "b", "the", "cat", "é", "Zoo", "of", "日本"]) + r.choice([" ", ". ", "-", "\n", "_"]) for _ in range(n))
    items = [(i, text(r.choice([0, 2, 3, 9, 10, 11, 25]))) for i in range(30)]
    items += [(7, text(12)), (None, text(14)), (40, None), (41, "one-word "), (42, items[5][1])]
    docs = [(i, text(r.randint(0, 40)) + (r.choice(items)[1] or "")[:r.randint(0, 80)] + text(5)) for i in range(150)]
    docs += [(500, None), (501, ""), (502, " _ "), (503, docs[3][1]), (503, docs[3][1]), (504, "ONE. word"), (505, text(20_000))]
    found = contamination(spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS),
                          spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    expected = searched(docs, items)
    assert sorted(map(tuple, found.collect())) == expected
    assert 20 < sum(row[-1] for row in expected) < len(expected)


def test_passage_in_many_documents_and_items(spark):
    passage = " ".join(f"word{i}" for i in range(15))
    docs = [(i, f"start{i} {passage} end{i}") for i in range(300)] + [(900, "nothing here")]
    items = [(i, f"question{i} {passage}") for i in range(40)]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == searched(docs, items)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where("contaminated or n_hit <> 0").count() == 0
    assert contamination(docs, items).where("contaminated").select("doc_id").collect() == [(1,)]
