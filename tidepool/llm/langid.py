"""Language identification by compression.

Text compresses best with a dictionary of its own language. For every language a
raw zstandard dictionary is filled with labelled texts, and each new text is
encoded with all of them: the smallest result names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.tokens import in_portions

UNKNOWN = "und"
#: Longest stretch that is encoded at once, so that a long text can't learn from
#: itself; and the compression level.
STRETCH, LEVEL = 1024, 6
#: Marks belong to the letters before them, as vowel signs do; alone they are no letters.
_LETTER, _NOT_LETTERS = regex.compile(r"\p{L}"), regex.compile(r"[^\p{L}\p{M}]+")


def language_samples(labelled: DataFrame, per_language: int = 300_000, max_text: int = 5_000,
                     languages: int = 500) -> dict[str, bytes]:
    """Fit: a dictionary of at most ``per_language`` bytes for each ``lang``.

    Distinct texts are taken in the order of a hash of the text, so equal input gives
    equal dictionaries. Of a text longer than ``max_text`` characters a stretch of
    that length is taken, from a place that the hash chooses.
    At most ``languages`` languages, the most frequent, are learned. That bounds
    what reaches the driver to their product. Rows with a null or blank text or
    a null language teach nothing.
    """
    size = F.least(F.length("text"), F.lit(max_text))
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    distinct = rows.groupBy("lang", F.xxhash64("text").alias("key")).agg(F.count("*").alias("rows"), F.max(size).alias("size"))
    common = distinct.groupBy("lang").agg(F.sum("rows").alias("rows"), F.sum("size").alias("size")).orderBy(
        F.desc("rows"), "lang").limit(languages).collect()
    total = {r["lang"]: r["size"] for r in common}
    share = F.lit(1.0)
    for lang in total:  # a thin slice of each language, chosen by hash before anything is sorted
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, 4.0 * per_language / max(total[lang], 1)))).otherwise(share)
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    few = rows.where(F.col("lang").isin(list(total))).where(luck < share).dropDuplicates(["lang", "text"])
    place = F.pmod(F.xxhash64("text"), F.length("text") - size + 1).cast("int") + 1
    few = few.select("lang", F.substring("text", place, F.lit(max_text)).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    few = few.withColumn("sum", F.sum(size).over(order)).where(F.col("sum") <= per_language)
    texts: dict[str, list[str]] = {lang: [] for lang in total}
    for row in few.orderBy("lang", "sum").collect():
        texts[row["lang"]].append(_letters(row["text"]))
    return {lang: " ".join(parts).encode() for lang, parts in texts.items() if any(p.strip() for p in parts)}


def _letters(text: str) -> str:
    """Lower-cased letters, with anything between them as one space."""
    return _NOT_LETTERS.sub(" ", text).lower()


def identify(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.005) -> DataFrame:
    """Name the language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``rejected``. The score is 0 when
    the best two languages encode the text equally well and nears 1 as the best
    one saves everything; a text whose score is below ``margin`` is rejected. Null
    texts and texts without a letter are ``und`` with score 0 and rejected, as is
    everything when nothing was learned. Ties go to the first language of
    ``samples``, the most frequent one. With one language every text gets it, with
    score 1.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(samples)
        for batch in batches:
            for first, last in in_portions(batch.column(1)):
                found = [_language(text, coders) for text in batch.column(1)[first:last].to_pylist()]
                if found:
                    lang, score = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:last], pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                        ["doc_id", "lang_pred", "score"])

    found = docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < margin))


def _coders(samples: dict[str, bytes]) -> dict:
    import zstandard

    coders = {}
    for lang, sample in samples.items():
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        coders[lang] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False,
                                                write_checksum=False).compress
    return coders


def _language(text: str | None, coders: dict) -> tuple[str, float]:
    letters = _letters(text or "").strip()
    if not _LETTER.search(letters) or not coders:
        return UNKNOWN, 0.0
    data = f" {letters} ".encode()
    parts = [data[i:i + STRETCH] for i in range(0, len(data), STRETCH)]
    sizes = [(sum(len(encode(part)) for part in parts), k, lang) for k, (lang, encode) in enumerate(coders.items())]
    sizes.sort()
    if len(sizes) == 1:
        return sizes[0][2], 1.0
    return sizes[0][2], 1 - sizes[0][0] / sizes[1][0]
