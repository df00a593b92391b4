"""The tree of conversation beginnings that are shared.

A conversation is a path of turns, and paths are sorted over range partitions. A node of the
tree whose members lie between two splitters is finished by the task that holds them. Only
beginnings of the splitter paths themselves, the skeleton, can have members in several
partitions: every task adds its part to them, and the parts are summed up. The
skeleton is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.store import stored

#: Bytes of a turn in a path: an MD5 digest.
TURN = 16
#: Turns of a splitter. Longer ones would cut no finer, as conversation ids are compared after them.
SPLITTER_TURNS = 64
SAMPLED_PER_PART = 50
#: Bytes of joined ids that leave a task as one row.
CHUNK = 1 << 20

#: Finished nodes have ``ends_sha256``, and ``skeleton`` if their parent is in the skeleton. Of a
#: skeleton node there are its share of one range, and rows of joined ids in ``ends``.
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, skeleton int, words long, ends binary")
_NAMES = [x.split()[0] for x in NODE.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[x.split()[1]] for x in NODE.split(", ")]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its turns in order.

    ``path`` joins a 16-byte digest of role and text per turn, ``words`` holds the word
    count of each text. Null roles and texts are empty, null turn numbers come first; equal
    turn numbers are ordered by role and text. Other columns are ignored. All turns of one
    conversation have to fit into a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    # array_sort puts null fields of structs first, as the order of turns asks for.
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]))), "")).alias("path"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")).alias("words"))


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The tree over ``paths`` (see :func:`conversation_paths`), one row per distinct beginning.

    The members of a node are the conversations that start with it; the root has depth 0 and
    all of them, those without turns included. Returns ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``; null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree, itself included), ``saved_tokens`` (words that needn't be
    processed again when each node of the subtree is processed once for all its members) and
    ``ends_sha256``: SHA-256 of the ids, ascending and joined by commas, of the members that end here.

    ``conv_id`` must be unique and not null. An empty table has no nodes, not even a root.
    """
    spark = paths.sparkSession
    paths = stored(paths.where("conv_id is not null").select("conv_id", "path", "words"), "paths")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(paths, parts)
    skeleton = Skeleton(splitters)

    dealt = paths.mapInArrow(lambda batches: _dealt(batches, splitters), "part int, conv_id long, path binary, words array<long>")
    nodes = stored(dealt.repartition(parts, "part").sortWithinPartitions("part", "path", "conv_id").mapInArrow(
        lambda batches: _nodes(batches, skeleton), NODE), "nodes")

    shares = nodes.where("ends_sha256 is null and ends is null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.max("words").alias("words"))
    top = spark.createDataFrame(skeleton.summed({r["skeleton"]: r.asDict() for r in shares.collect()}),
                                "id int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    ends = nodes.where("ends is not null").select(F.col("skeleton").alias("id"), F.col("conv_id").alias("first"), "ends").repartition(
        parts, "id").sortWithinPartitions("id", "first").mapInArrow(_digests, "id int, ends_sha256 string")
    columns = _NAMES[:8]
    top_rows = top.join(ends, "id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    parents = top.select(F.col("id").alias("skeleton"), F.col("conv_id").alias("above"))
    rest = nodes.where("ends_sha256 is not null").join(parents, "skeleton", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return rest.select(*columns).union(top_rows.select(*columns))


def _splitters(paths: DataFrame, parts: int) -> list[tuple[bytes, int]]:
    """At most ``parts - 1`` sorted keys that cut the paths into ranges of similar size."""
    total = paths.count()
    share = min(1.0, SAMPLED_PER_PART * parts / max(1, total))
    sample = paths.select(F.substring("path", 1, TURN * SPLITTER_TURNS).alias("path"), "conv_id").sample(share, seed=7)
    keys = sorted((bytes(r["path"]), r["conv_id"]) for r in sample.collect())
    return sorted({keys[k * len(keys) // parts] for k in range(1, parts)}) if keys else []


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start."""
    n = min(len(a), len(b)) // TURN
    if a[:n * TURN] == b[:n * TURN]:
        return n
    low, high = 0, n
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if a[:mid * TURN] == b[:mid * TURN] else (low, mid)
    return low


class Skeleton:
    """All beginnings of the splitter paths, numbered from the root (0)."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.paths = [path for path, _ in splitters]
        self.parent: list[int | None] = [None]
        self.depth = [0]
        self.nodes: list[list[int]] = []
        before, above = b"", [0]
        for path in self.paths:
            line = above[:_shared(before, path) + 1]
            while len(line) <= len(path) // TURN:
                self.parent.append(line[-1])
                self.depth.append(len(line))
                line.append(len(self.parent) - 1)
            self.nodes.append(line)
            before, above = path, line

    def on(self, path: bytes, part: int) -> list[int]:
        """The skeleton nodes, from the root on, that ``path`` of range ``part`` runs through."""
        line = [0]
        for k in (part - 1, part):
            if 0 <= k < len(self.paths) and (n := _shared(self.paths[k], path) + 1) > len(line):
                line = self.nodes[k][:n]
        return line

    def summed(self, shares: dict[int, dict]) -> list[tuple]:
        """The finished skeleton nodes from what the ranges add to each."""
        rows = {k: dict(shares[k]) for k in shares}
        for k in sorted(rows, reverse=True):  # children have larger numbers than their parent
            own = rows[k]
            own["n_leaves"] = own["n_leaves"] or 1
            own["saved_tokens"] += (own["n_convs"] - 1) * own["words"]
            if k:
                above = rows[self.parent[k]]
                above["conv_id"] = min(c for c in (above["conv_id"], own["conv_id"]) if c is not None)
                above["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    above[name] += own[name]
        return [(k, r["conv_id"], self.depth[k], rows[self.parent[k]]["conv_id"] if k else None, r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
                for k, r in rows.items()]


def _dealt(batches: Iterator[pa.RecordBatch], splitters: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = [bisect_right(splitters, key) for key in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *batch.columns], ["part", *batch.schema.names])


@dataclass
class _Node:
    depth: int
    words: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    below: list[list] = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _nodes(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """The nodes of each range of sorted paths, and its share of the skeleton's."""
    rows: list[list] = []
    line: list[_Node] = []
    last_part, last_path = None, b""

    def end_chunk(node: _Node) -> None:
        rows.append([node.ends[0], *[None] * 7, node.skeleton, None, ",".join(map(str, node.ends)).encode()])
        node.ends = []

    def close() -> None:
        node = line.pop()
        for row in node.below:
            row[2] = None if node.skeleton is not None else node.conv_id
            row[8] = node.skeleton
        rows.extend(node.below)
        if node.skeleton is not None:
            if node.ends:
                end_chunk(node)
            rows.append([node.conv_id, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None, node.skeleton, node.words, None])
            return
        leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.words
        ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        above = line[-1]
        above.add(node.conv_id, node.n_convs)
        above.n_children += 1
        above.n_leaves += leaves
        above.saved += saved
        above.below.append([node.conv_id, node.depth, None, node.n_convs, node.n_children, leaves, saved, ends, None, None, None])

    for batch in batches:
        for part, conv_id, path, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            common = _shared(last_path, path) + 1 if part == last_part else 0
            while len(line) > common:
                close()
            if len(line) <= len(path) // TURN:
                above = skeleton.on(path, part)
                for depth in range(len(line), len(path) // TURN + 1):
                    line.append(_Node(depth, words[depth - 1] if depth else 0, above[depth] if depth < len(above) else None))
            line[-1].add(conv_id, 1)
            line[-1].ends.append(conv_id)
            if line[-1].skeleton is not None and len(line[-1].ends) * 8 >= CHUNK:
                end_chunk(line[-1])
            last_part, last_path = part, path
        if len(rows) >= 10_000:
            yield _batch(rows)
            rows.clear()
    while line:
        close()
    yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per id over its chunks, joined by commas, with one chunk in memory at a time."""
    now, digest, done = None, hashlib.sha256(), []
    for batch in batches:
        for k, chunk in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            if k != now:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = k, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(chunk.as_py())
    if now is not None:
        done.append((now, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int32()), pa.array([x[1] for x in done], pa.string())], ["id", "ends_sha256"])
