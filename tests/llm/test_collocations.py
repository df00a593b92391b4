"""Collocations against counting every phrase of small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import collocations as module
from tidepool.llm.bitmap import Bitmap, bitmap
from tidepool.llm.collocations import collocations
from tidepool.llm.word_index import phrases


def counted(rows, longest, min_count, top):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(own)
            for i in range(len(own)):
                for n in range(1, min(longest, len(own) - i) + 1):
                    counts[lang or "und"][tuple(own[i:i + n])] += 1
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        rows = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up(n):
    r = random.Random(3)
    vocabulary = ["a", "B", "b", "the", "cat", "é", "Zoo", "x\x00y", "of", "日本"]
    text = lambda: "".join(r.choice(vocabulary) + r.choice([" "] * 6 + ["\t", "  ", ". ", ",", "\n", "!", " \x0b"]) for _ in range(r.randint(0, 80)))
    return [(text(), r.choice(["en", "de", None])) for _ in range(n)] + [(None, "en"), ("", "de"), (" . ", None), ("cat " * 500, "en"), ("once upon a time " * 9, "und")]


def test_same_phrases_as_counting_all(spark):
    rows = made_up(300)
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, n long").repartition(5)
    assert sorted(map(tuple, collocations(df, min_count=7, top=100).collect())) == counted(rows, 5, 7, 100)
    assert sorted(map(tuple, collocations(df, longest=3, min_count=4, top=5).collect())) == counted(rows, 3, 4, 5)
    assert collocations(df.limit(0)).count() == 0


def test_shards_add_up(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_BYTES", 200)
    rows = made_up(40)
    assert sorted(map(tuple, collocations(spark.createDataFrame(rows, "text string, lang string"), min_count=3).collect())) == counted(rows, 5, 3, 2000)


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_000_000
    found = spark.createDataFrame([("en", "a b", big)], "lang string, phrase string, a long")
    words = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big + 5)], "lang string, word string, n long")
    sizes = spark.createDataFrame([("en", 4 * big)], "lang string, n long")
    assert module._scored(found, words, sizes).first()["score"] == 1000 * big * 4 * big // ((big + 1) * (big + 5))


def test_index_lists_every_run():
    r = np.random.default_rng(1)
    for _ in range(100):
        text = r.integers(0, r.integers(2, 6), r.integers(0, 60))
        runs = Counter(tuple(text[i:i + n].tolist()) for n in range(2, 6) for i in range(len(text) - n + 1) if text[i:i + n].all())
        assert {tuple(w): n for words, counts in phrases(text, 5) for w, n in zip(words.tolist(), counts.tolist())} == runs


def test_bitmap_misses_no_key(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    held = bitmap(keys)
    assert held.may_hold(keys.toArrow()["key"].to_numpy()).all()
    others = spark.range(5000, 10_000).select(F.xxhash64("id").alias("key")).toArrow()["key"].to_numpy()
    assert held.may_hold(others).mean() < 0.05
    assert not Bitmap(np.zeros(1024, np.uint64)).may_hold(others).any()


def test_hashes_are_those_of_spark(spark):
    import pyarrow as pa
    hashes = module._hashes("en", pa.array(["cat", "日本", ""]))
    rows = spark.createDataFrame([("cat",), ("日本",), ("",)], "w string").select(F.xxhash64(F.lit("en"), "w")).collect()
    assert hashes.view(np.int64).tolist() == [row[0] for row in rows]
