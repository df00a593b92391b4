"""Corpus operators against brute-force versions on small rows made up here."""

import io
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import attention, scoring
from tidepool.llm.components import connected_components
from tidepool.llm.exact_dedup import exact_duplicates
from tidepool.llm.langid import UNKNOWN, identify, language_samples
from tidepool.llm.mixing import mix_sources, mixed_documents, source_targets
from tidepool.llm.near_dedup import near_duplicates
from tidepool.llm.packing import pack, packing_plan, token_pieces
from tidepool.llm.passage_dedup import without_repeats
from tidepool.llm.scoring import score_texts
from tidepool.llm.suffix_dedup import repeated_passages
from tidepool.llm.token_files import TokenFile, read_token_files, write_documents, write_token_files
from tidepool.llm.tokens import Encoder
from tidepool.llm.topk import integer_vectors, top_k

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, key string"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPACE = " \t\n\x0b\x0c\r"


def words(text, lower=False):
    text = text or ""
    if lower:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return [w for w in "".join(" " if c in SPACE else c for c in text).split(" ") if w]


def made_up_rows():
    """Invented texts: copies, near copies, shared passages, blanks, a long text, repeated rows."""
    r = random.Random(7)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(2, 7))) for _ in range(900)]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    passage, base = text(70), text(120).split()
    rows = [(i, text(r.randint(1, 160))) for i in range(40)]
    rows += [(100 + i, text(i) + " " + passage + "\n" + text(5)) for i in range(12)]
    for i in range(25):
        near = list(base)
        near[r.randrange(len(near))] = "changed"
        rows.append((200 + i, " ".join(near)))
    rows += [(300, text(9)), (301, rows[0][1].replace(" ", "\t \n")), (302, rows[0][1]), (299, rows[3][1].upper())]
    rows += [(400, None), (401, ""), (402, " \n "), (403, "12 %% 7"), (404, text(30_000)), (405, "don't stop.## it's  here "),
             (406, "nb\xa0 sp <|endoftext|>"), (None, rows[5][1]), (None, None), (300, text(80)), rows[7], rows[7]]
    langs, sources = ["aa", "bb", None], ["s1", "s2", "s3", "é", None]
    return [(i, t, langs[k % 3], sources[min(k % 9, 4)], None, "x", "y", "z") for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def least(values):
    return min((v for v in values if v is not None), default=None)


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_duplicates(docs, rows, digits):
    """With a one-digit digest almost every text collides, and the result is the same."""
    got = exact_duplicates(docs, digest=lambda t: F.substring(F.sha2(t, 256), 1, digits)).collect()
    groups = {}
    for row in rows:
        groups.setdefault(squeezed(row[1]), []).append(row[0])
    want = Counter((row[0], least(groups[squeezed(row[1])]), len(groups[squeezed(row[1])])) for row in rows)
    assert Counter((g.doc_id, g.keep_id, g.group_size) for g in got) == want
    assert all(g.kept == (g.doc_id == g.keep_id) for g in got)


def squeezed(text):
    out = []
    for c in text or "":
        if c not in SPACE:
            out.append(c)
        elif not out or out[-1] != " ":
            out.append(" ")
    return "".join(out)


def test_near_duplicates(docs, rows):
    def shingles(text):
        w = words(text, lower=True)
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            same_id = rows[i][0] is not None and rows[i][0] == rows[j][0] and a and b
            if same_id or (a and b and 100 * len(a & b) >= 80 * len(a | b)):
                group[top(i)] = top(j)
    names = {}
    for i, row in enumerate(rows):
        names.setdefault(top(i), []).append(row[0])
    want = Counter((r[0], len(s), least(names[top(i)]) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))
    got = near_duplicates(docs, shingle=4).collect()
    assert Counter((g.doc_id, g.n_shingles, g.component_id) for g in got) == want
    assert all(g.kept == (g.doc_id == g.component_id) for g in got)


def test_near_duplicates_hidden_in_a_large_family(spark):
    """Texts made up to be just too different from each other, but for some pairs."""
    r = random.Random(11)
    sets = []
    for i in range(700):
        text = {k: f"w{k}" for k in range(250)}
        own = r.sample(range(250), 18)
        text |= {k: f"own{i}x{k}" for k in own}
        sets.append(set(text.values()))
        if i % 7 == 0:
            twin = {k: f"w{k}" for k in range(250)} | {k: text[k] for k in own[:10]}
            twin |= {k: f"twin{i}x{k}" for k in r.sample([k for k in range(250) if k not in own], 8)}
            sets.append(set(twin.values()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                group = [group[j] if g == group[i] else g for g in group]
    assert 50 < sum(g != i for i, g in enumerate(group)) < 400
    docs = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in enumerate(sets)], "doc_id long, text string")
    got = {g.doc_id: g.component_id for g in near_duplicates(docs, shingle=1).collect()}
    lowest = {}
    for i, g in enumerate(group):
        lowest.setdefault(g, i)
    assert got == {i: lowest[g] for i, g in enumerate(group)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1040)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 1000 for i in range(1001, 1040)}


def test_passages_of_earlier_documents_go(docs, rows):
    first = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for s in range(len(w) - 49 if doc_id is not None else 0):
            gram = tuple(w[s:s + 50])
            first[gram] = min(first.get(gram, doc_id), doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        w = words(text)
        drop = {k for s in range(len(w) - 49) if doc_id is not None and first[tuple(w[s:s + 50])] < doc_id for k in range(s, s + 50)}
        want[doc_id, len(w), len(drop), " ".join(x for k, x in enumerate(w) if k not in drop)] += 1
    assert sum(n for (_, _, gone, _), n in want.items() if gone) > 10
    assert Counter(map(tuple, without_repeats(docs).collect())) == want


def test_shared_passages_are_true_and_complete(docs, rows):
    texts, holders = {}, {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append(words(text))
        for s in range(len(texts[doc_id][-1]) - 49):
            holders.setdefault(tuple(texts[doc_id][-1][s:s + 50]), set()).add(doc_id)
    got = repeated_passages(docs).collect()
    for m in got:
        assert m.words >= 50 and m.other_id < m.doc_id
        assert any(a[m.start:m.start + m.words] == b[m.other_start:m.other_start + m.words]
                   for a in texts[m.doc_id] for b in texts[m.other_id])
    want = set().union(*(h - {None} for h in holders.values() if len(h - {None}) > 1))
    assert {i for m in got for i in (m.doc_id, m.other_id)} == want


def test_shared_passages_among_texts_that_share_their_end(spark):
    r = random.Random(9)
    text = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
    rows = []
    for _ in range(60):
        passage = text(55)
        rows += [text(20) + passage + text(60) for _ in range(2)] + [text(30) + passage[-48:] + text(60) for _ in range(8)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    got = {tuple(m) for m in repeated_passages(docs).collect()}
    assert got == {(i + 1, 20, 55, i, 20) for i in range(0, len(rows), 10)}


def test_top_k(spark):
    r = random.Random(3)
    rows = [(i, [r.uniform(-1, 1) for _ in range(8)]) for i in range(60)] + [(70 + i, [0.5] * 8) for i in range(15)]
    rows += [(100, None), (101, [1.0, None]), (102, [float("nan")] * 8), (103, [float("inf")]), (104, []), (105, [0.5]), (None, [1.0])]
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and i not in range(100, 104)}
    got = top_k(integer_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v"), F.col("vec_id") % 10 == 0, k=5)
    want = set()
    for q in ints:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(ints[q], ints[c], strict=False)), c) for c in ints if c != q)
            want |= {(q, k + 1, c, -s) for k, (s, c) in enumerate(scores[:5])}
    assert {tuple(g) for g in got.collect()} == want


def test_source_mix(docs, rows, spark):
    got = mix_sources(docs, shards=5).collect()
    assert sorted((g.doc_id or -1, g.size) for g in got) == sorted((r[0] or -1, len(words(r[1]))) for r in rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), shards=5).collect()))
    taken, target, longest = Counter(), {}, Counter()
    for g in got:
        assert len(g.shards) <= 2
        taken[g.source] += g.size * len(g.shards)
        target[g.source] = g.target
        longest[g.source] = max(longest[g.source], g.size)
    for source, n in taken.items():  # only a source that consists of one huge text may miss its target
        assert abs(n - target[source]) <= (0.02 * target[source] if longest[source] < 1000 else longest[source] / 2)
    mixed = mixed_documents(docs, shards=5)
    assert mixed.columns == [*docs.columns, "shard", "position"]
    assert mixed.count() == sum(len(g.shards) for g in got)


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20, "b": 280 * 2 / 3, None: 280 / 3})


def test_packing_plan_fills_sequences():
    r = random.Random(1)
    for capacity in (5, 64, 4096):
        counts = {r.randint(1, capacity): r.randint(1, 30) for _ in range(40)}
        steps, used = packing_plan(counts, capacity), {}
        for k, s in enumerate(steps):
            following = steps[k + 1] if k + 1 < len(steps) else None
            last = following["first"] if following is not None and following["length"] == s["length"] else counts[s["length"]]
            for n in range(last - s["first"]):
                used.setdefault(s["sequence"] + n // s["each"], []).append((s["offset"] + n % s["each"] * s["length"], s["length"]))
        for pieces in used.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert sum(map(len, used.values())) == sum(counts.values())


def encode(path, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packed_documents_hold_their_tokens(docs, rows):
    got = pack(token_pieces(docs, WORDS, end_id=1, capacity=256), capacity=256).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = encode(WORDS, text, 1)
        for k, start in enumerate(range(0, len(ids), 256)):
            want[doc_id, k, start, np.array(ids[start:start + 256], "<u4").tobytes()] += 1
    assert Counter((g.doc_id, g.piece, g.start, bytes(g.ids)) for g in got) == want
    ends = {}
    for g in sorted(got, key=lambda g: (g.sequence_id, g.offset)):
        assert g.offset == ends.get(g.sequence_id, 0)
        ends[g.sequence_id] = g.offset + g.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.02 * sum(ends.values()) / 256 + 1


def test_encoder_knows_words_in_any_company():
    encoder = Encoder(BYTES, memory=3)
    for texts in (["a  b \n c ", None, "  ", "\n\n x\t\ty  "], [" a\xa0 b", " a    b", "it's 'S x.##y"], ["a\x1c b", "é—- é.", ""]):
        ids, bounds = encoder.encode(texts)
        assert [[*ids[a:b], 0] for a, b in zip(bounds, bounds[1:], strict=False)] == [encode(BYTES, t, 0) for t in texts]


def test_token_files_return_every_document(docs, rows):
    got = sorted(read_token_files(write_token_files(docs, BYTES, end_id=0, files=4)).collect(), key=lambda g: g.start)
    assert Counter((g.doc_id, bytes(g.ids)) for g in got) == Counter(
        (r[0], np.array(encode(BYTES, r[1], 0), "<u4").tobytes()) for r in rows)
    assert [g.start for g in got] == [0, *np.cumsum([len(g.ids) // 4 for g in got])[:-1]]
    assert [g.doc_id is not None for g in got] == sorted(g.doc_id is not None for g in got)
    named = [g.doc_id for g in got if g.doc_id is not None]
    assert named == sorted(named)


def test_token_file_reads_one_document_and_sees_damage():
    out = io.BytesIO()
    write_documents(out, [(4, b"abcd" * 50), (None, b""), (9, b"wxyz" * 3)])
    file = TokenFile(out)
    assert file.read(2) == b"wxyz" * 3 and file.read(1) == b""
    data = bytearray(out.getvalue())
    file.entries = file.entries.copy()
    file.entries["checksum"][0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        file.read(0)
    with pytest.raises(ValueError, match="seek table"):
        TokenFile(io.BytesIO(bytes(data[:-1])))


def test_languages_of_held_out_texts(spark):
    r = random.Random(5)
    sounds = {"aa": "ta ki mo ra shi no ku".split(), "bb": "sch ung lich ein ver ge".split()}  # two invented languages
    text = lambda lang, n: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, r.randint(20, 300)), lang) for i in range(200) for lang in ("aa", "bb")]
    df = spark.createDataFrame([(2 * i + (lang == "bb"), t, lang) for i, t, lang in rows], "doc_id long, text string, lang string")
    samples = language_samples(df.where("doc_id % 3 <> 0"), per_language=20_000)
    got = identify(df.where("doc_id % 3 = 0").drop("lang"), samples).collect()
    assert all(g.lang_pred == ("bb" if g.doc_id % 2 else "aa") and not g.rejected and 0 <= g.score <= 1 for g in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (None, text("aa", 50))], "doc_id long, text string")
    assert [(g.lang_pred, g.rejected) for g in identify(odd.coalesce(1), samples).collect()] == [(UNKNOWN, True)] * 3 + [("aa", False)]


def test_languages_with_long_texts_are_learned(spark):
    r = random.Random(6)
    text = lambda sounds, n: " ".join("".join(r.choices(sounds.split(), k=3)) for _ in range(n))  # invented languages
    rows = [("aa", text("ta ki mo ra shi no ku", 3000)) for _ in range(8)] + [("bb", text("sch ung lich ein ver ge", 100_000))]
    rows += [("bb", text("sch ung lich ein ver ge", 60)) for _ in range(60)]
    samples = language_samples(spark.createDataFrame(rows, "lang string, text string"), per_language=20_000)
    assert set(samples) == {"aa", "bb"} and min(map(len, samples.values())) > 10_000


def test_text_scores(docs, rows):
    learn = F.col("doc_id") % 5 != 1
    got = score_texts(docs, learn, WORDS, end_id=1, steps=60).collect()
    tokens = [[*words(r[1], lower=True), None] for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens, strict=True) if r[0] is not None and r[0] % 5 != 1 for w in t)
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = sorted((r[0] or -1, len(t), sum(w in counts for w in t), total,
                   round(sum(math.log10(counts[w] + 0.5) - norm for w in t), 3)) for r, t in zip(rows, tokens, strict=True))
    assert sorted((g.doc_id or -1, g.n_tokens, g.n_known, g.train_tokens, round(g.base_score, 3)) for g in got) == want
    assert all(g.score < 0 for g in got)


def test_id_counts_cover_every_pair(spark):
    """Over a million different pairs of a class and the id after it."""
    r = np.random.default_rng(4)
    ids = np.stack((r.integers(0, 200, (20, 100_000)), r.integers(200, 49_000, (20, 100_000))), axis=2).reshape(20, -1)
    texts = spark.createDataFrame([(k, True, i.astype("<u4").tobytes(), i.size) for k, i in enumerate(ids)],
                                  "key long, learn boolean, ids binary, n_tokens long")
    shares, _ = scoring._fit(texts, sample_words=1000, total_words=ids.size, steps=1)
    assert shares.sums.sum() == ids.size
    assert np.count_nonzero(shares.counts) > 1 << 20


def test_attention_learns_and_its_gradients_are_right():
    r = np.random.default_rng(0)
    classes = np.tile(np.arange(20), 200)  # the next class follows from the last one
    bounds = np.array([0, 1500, 1500, 4000])
    inputs, places, owner = attention.windows(classes, bounds)
    assert sorted(places[places >= 0]) == list(range(4000)) and set(owner) == {0, 2}
    fresh, fitted = attention.new_model(), attention.train(classes, bounds, steps=150, batch=32)
    logs = [attention.log_likelihood(m, inputs, classes[places])[places >= 0].mean() for m in (fresh, fitted)]
    assert logs[1] > -0.3 > logs[0]
    model = {k: v.astype(np.float64) for k, v in fresh.items()}
    some, scored = inputs[:4], places[:4] >= 0
    gradient = attention._gradients(model, some, classes[places[:4]], scored)
    loss = lambda: -attention.log_likelihood(model, some, classes[places[:4]])[scored].mean()
    for name, values in model.items():
        at = tuple(r.integers(0, n) for n in values.shape) if name != "embed" else (some[0, -1], 3)
        values[at] += 1e-4
        high = loss()
        values[at] -= 2e-4
        assert gradient[name][at] == pytest.approx((high - loss()) / 2e-4, rel=1e-2, abs=1e-5), name
        values[at] += 1e-4


def test_empty_tables(empty):
    learn = F.col("doc_id") > 0
    for frame in (exact_duplicates(empty), near_duplicates(empty), without_repeats(empty), repeated_passages(empty),
                  mix_sources(empty), mixed_documents(empty), identify(empty, language_samples(empty)),
                  pack(token_pieces(empty, WORDS, 1, 64), 64), read_token_files(write_token_files(empty, BYTES, 0)),
                  score_texts(empty, learn, WORDS, 1, steps=2),
                  top_k(empty.selectExpr("doc_id vec_id", "array(1L) terms"), F.lit(True))):
        assert frame.count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, tables):
    r = random.Random(2)
    text = lambda: " ".join("".join(r.choices(["ta", "ki", "mo", "ra", "no"], k=3)) for _ in range(90))
    clean = [(i, text(), "aa", f"s{i % 3}", 1) for i in range(60)]
    copies = [(100 + i, clean[i][1], "aa", "s0", 1) for i in range(10)] + [(200, None, None, None, None), (201, "%%", "aa", "s1", 2)]
    folder = tables(documents=(clean + copies, "doc_id long, text string, lang string, source string, n_chars long"))
    seen = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        seen = stage(spark, seen, folder)
        assert seen.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted(x.doc_id for x in seen.collect()) == list(range(60))
    packed = corpus_pipeline.run(spark, folder)
    assert {x.doc_id for x in packed.collect()} <= set(range(60)) and packed.count() >= 60
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).columns == docs.columns
