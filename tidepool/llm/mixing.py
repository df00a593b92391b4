"""Mixing document sources to target weights.

Each source's documents are dealt into blocks, and its target says how many of them
the mix takes and how often. A splitting tree then deals these block quotas to the
output shards: at every node the blocks of the left half are a draw without
replacement from those of the node (multivariate hypergeometric), so each
shard gets its exact share of blocks with the natural spread between sources.
Only numbers per source travel down the tree; afterwards every shard draws its
disjoint range of each source's permuted blocks and is shuffled on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.llm.store import stored

#: Documents per block at least, and blocks over all sources at most (besides
#: one per source): larger corpora get larger blocks.
BLOCK, MOST_BLOCKS = 64, 50_000
#: Documents that are tried one by one where a block must be split.
FINE = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Target words per source from its ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` of all words by them. No target exceeds ``repeats`` times its source;
    what is above goes to the others by weight. Adds ``place`` (from 0),
    ``weight`` and ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(repeats)
    rows = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("_full", most / weight)
    # Sources are filled up in the order in which a rising level reaches them.
    filled = Window.orderBy("_full", "place")
    everyone = Window.partitionBy()
    before = F.sum(most).over(filled) - most
    waiting = F.sum("weight").over(everyone) - F.sum("weight").over(filled) + F.col("weight")
    level = (F.sum("source_size").over(everyone) * min(share, float(repeats)) - before) / waiting
    rows = rows.withColumn("_level", F.when(level <= F.col("_full"), level))
    rows = rows.withColumn("_level", F.max("_level").over(everyone))
    target = F.least(most, F.coalesce(F.col("_level") * F.col("weight"), most))
    return rows.withColumn("target", target).drop("_full", "_level")


def mix_sources(docs: DataFrame, shards: int = 32, seed: int = 0, weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Decide how often, and into which shards, the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source`` of ``docs`` and returns one row per input
    row: ``doc_id``, ``source``, ``key`` (hash of id and text), ``size`` (words),
    ``source_size``, ``target``, and ``shards``: one shard number for each time the
    document is taken, so an empty array for one that is left out. Targets are
    those of ``source_targets``; what is taken differs from the target by less than the
    smallest documents of one split block, unless a source is mostly one document:
    documents are taken whole.

    Null texts have no words; null sources form one source. Rows equal in doc_id
    and text are taken together. Equal input and ``seed`` give an equal mix.
    """
    rows = stored(docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"),
                              word_count(F.col("text")).alias("size")), "sizes")
    total = max(1, rows.count())
    block = max(BLOCK, -(-total // MOST_BLOCKS))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = stored(source_targets(sources, weights, share, repeats).withColumn(
        "blocks", F.ceil(F.col("docs") / block)), "sources")
    luck = F.xxhash64("key", F.lit(seed))
    rows = rows.join(sources.select("source", "source_size", "target", "place", "blocks"),
                     rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    rows = rows.withColumn("block", F.pmod(luck, "blocks")).withColumn(
        "fine", F.pmod(F.xxhash64(luck), F.lit(max(1, block // FINE))))

    blocks = stored(rows.groupBy("place", "block").agg(F.sum("size").alias("words")), "blocks")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = sources.select("place", whole.alias("whole"),
                          (F.col("target") - whole * F.col("source_size")).alias("rest"))
    blocks, edge = _cut(blocks.join(plan, "place"), ["place"], "block", seed)
    fines = rows.join(edge, ["place", "block"]).groupBy("place", "block", "fine", "rest").agg(F.sum("size").alias("words"))
    fines, fine_edge = _cut(fines, ["place", "block"], "fine", seed)
    singles = _fill(rows.join(fine_edge, ["place", "block", "fine"]))

    draws = blocks.select("place", "block", (F.col("whole") + F.col("extra") + F.col("split")).cast("int").alias("draws"))
    dealt = _deal(draws, shards, seed).join(blocks.select("place", "block", (F.col("whole") + F.col("extra")).alias("sure"), "split"),
                                            ["place", "block"], "right")
    chosen = rows.join(dealt, ["place", "block"], "left").join(
        fines.where("extra = 1").select("place", "block", "fine", F.lit(True).alias("_by_fine")), ["place", "block", "fine"], "left").join(
        singles.withColumn("_alone", F.lit(True)), ["place", "key"], "left")
    extra = F.when((F.col("split") == 1) & (F.col("_by_fine").isNotNull() | F.col("_alone").isNotNull()), 1).otherwise(0)
    none = F.array().cast("array<int>")
    taken = F.when(F.col("size") > 0, F.slice(F.coalesce("homes", none), F.lit(1), (F.col("sure") + extra).cast("int"))).otherwise(none)
    return chosen.select("doc_id", "source", "key", "size", "source_size", "target", taken.alias("shards"))


def mixed_documents(docs: DataFrame, shard: str = "shard", position: str = "position", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as
    ``mix_sources`` takes it, plus its ``shard`` and its ``position`` there.

    Columns of ``docs`` that have these two names are replaced; give others to keep them.
    """
    picks = mix_sources(docs, **options).where(F.size("shards") > 0).groupBy("key").agg(F.first("shards").alias("_shards"))
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    rows = rows.join(picks.withColumnRenamed("key", "_key"), "_key")
    kept = [rows[c] for c in docs.columns if c not in (shard, position)]
    rows = rows.select(*kept, "_key", F.posexplode("_shards").alias("_copy", shard))
    return rows.withColumn(position, F.xxhash64("_key", "_copy", shard)).drop("_key", "_copy")


def _cut(parts: DataFrame, within: list[str], part: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Take permuted parts while their words fit into ``rest``.

    Adds ``extra`` (1: taken) and ``split`` (1: the first one that doesn't fit), and
    returns these rows and the split parts with what is left of ``rest``.
    """
    order = Window.partitionBy(*within).orderBy(F.xxhash64(part, F.lit(seed), F.lit("cut")), part)
    parts = parts.withColumn("_sum", F.sum("words").over(order))
    extra = (F.col("_sum") <= F.col("rest")).cast("int")
    split = ((F.col("_sum") > F.col("rest")) & (F.col("_sum") - F.col("words") < F.col("rest"))).cast("int")
    parts = stored(parts.withColumn("extra", extra).withColumn("split", split), f"{part}s-cut")
    edge = parts.where("split = 1").select(*within, part, (F.col("rest") - F.col("_sum") + F.col("words")).alias("rest"))
    return parts, edge


def _fill(rows: DataFrame) -> DataFrame:
    """Choose single documents, the largest that still fit first."""
    groups = rows.groupBy("place", "key", "rest").agg(F.sum("size").alias("size")).where("size > 0").groupBy("place").agg(
        F.first("rest").alias("rest"), F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("docs"))
    start = F.struct(F.col("rest").alias("left"), F.array().cast("array<bigint>").alias("keys"))

    def take(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["left"]
        return F.struct(F.when(fits, state["left"] - doc["size"]).otherwise(state["left"]).alias("left"),
                        F.when(fits, F.concat(state["keys"], F.array(doc["key"]))).otherwise(state["keys"]).alias("keys"))

    return groups.select("place", F.explode(F.aggregate("docs", start, take)["keys"]).alias("key"))


def _deal(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``homes``: for every block, the shards of its draws.

    ``draws`` says how often each block is drawn; a source's quota is their sum.
    """
    units = draws.where("draws > 0").select("place", "block", F.explode(F.sequence(F.lit(1), "draws")).alias("turn"))
    quotas = units.groupBy("place").agg(F.count("*").alias("quota"))
    node = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("place", "quota"))).alias("quotas")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas")
    for _ in range((shards - 1).bit_length()):
        node = _split(node, seed)
    # Where each source's range of permuted draws ends in every shard.
    ends = node.select(F.col("first").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    upto = Window.partitionBy("place").orderBy("shard")
    ends = ends.withColumn("end", F.sum("quota").over(upto)).groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("shard", "end"))).alias("ends"))
    order = Window.partitionBy("place").orderBy(F.xxhash64("block", "turn", F.lit(seed), F.lit("deal")), "block", "turn")
    ranked = units.withColumn("rank", F.row_number().over(order)).join(ends, "place")
    home = F.filter("ends", lambda e: e["end"] >= F.col("rank"))[0]["shard"]
    return ranked.withColumn("home", home).groupBy("place", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("turn", "home"))), lambda x: x["home"]).alias("homes"))


def _split(node: DataFrame, seed: int) -> DataFrame:
    """Divide each tree node's quotas between its left and right shards.

    Blocks are drawn one by one without replacement: the next one goes left with
    the chance (places left there) / (blocks left).
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["quota"])
    width = F.floor(F.col("width") / 2).cast("int")
    start = F.struct(total.alias("n"), F.floor(total * width / F.col("width")).alias("k"),
                     F.array().cast("array<bigint>").alias("left"))

    def source(state: Column, q: Column) -> Column:
        def draw(s: Column, unit: Column) -> Column:
            left = F.pmod(F.xxhash64(F.lit(seed), F.col("first"), F.col("width"), q["place"], unit), s["n"]) < s["k"]
            return F.struct((s["n"] - 1).alias("n"), (s["k"] - left.cast("long")).alias("k"))

        after = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(q["quota"], F.lit(1))),
                            F.struct(state["n"].alias("n"), state["k"].alias("k")), draw)
        after = F.when(q["quota"] > 0, after).otherwise(F.struct(state["n"].alias("n"), state["k"].alias("k")))
        return F.struct(after["n"].alias("n"), after["k"].alias("k"),
                        F.concat(state["left"], F.array(state["k"] - after["k"])).alias("left"))

    node = node.withColumn("_left", F.when(F.col("width") > 1, F.aggregate("quotas", start, source)["left"]))
    left = F.struct("first", width.alias("width"), F.zip_with(
        "quotas", "_left", lambda q, n: F.struct(q["place"].alias("place"), n.alias("quota"))).alias("quotas"))
    right = F.struct((F.col("first") + width).alias("first"), (F.col("width") - width).alias("width"), F.zip_with(
        "quotas", "_left", lambda q, n: F.struct(q["place"].alias("place"), (q["quota"] - n).alias("quota"))).alias("quotas"))
    same = F.struct("first", "width", F.transform("quotas", lambda q: F.struct(
        q["place"].alias("place"), q["quota"].alias("quota"))).alias("quotas"))
    return node.select(F.explode(F.when(F.col("width") > 1, F.array(left, right)).otherwise(F.array(same))).alias("n")).select("n.*")
