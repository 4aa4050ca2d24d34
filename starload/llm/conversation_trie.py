"""The trie of all conversations: every distinct beginning is a node with counts over the conversations below it.

Conversations are dealt to shards by ranges of their paths, where a path is the sequence of their turns' digests.
The paths at which the ranges are cut are the splitters, and their trie is the skeleton. A node outside the skeleton
has all its conversations in one shard, so each shard finishes such nodes alone, in one pass over its sorted
rows. Only skeleton nodes reach over several shards: each shard passes on what it has of them, and a second pass of
the same kind adds up these few rows.

Equal conversations are told apart by their ids, so the ranges also split a large group of copies.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import small_batches
from starload.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# Characters of a turn's digest; a path is the digests of its turns one after the other.
DIGEST = 32
# Rows looked at for each shard to choose the splitters. They only decide how evenly the work is dealt.
SAMPLED = 20
# Ids of one node's conversations that are passed on in one row.
IDS_PER_ROW = 4096

RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_COUNTS = ["first", "n_convs", "n_children", "n_leaves", "saved_tokens"]
ITEMS = ("finished boolean, path string, words array<int>, from_id long, ids string, first long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, depth long, parent_conv_id long, ends_sha256 string")


def rebuilt_paths(conversations: DataFrame, group: int, shared_turns: int) -> DataFrame:
    """``(conv_id, path, words)`` of each conversation, with its first turns taken from its group's first one.

    Conversation c takes h = crc32(c) % ``shared_turns`` turns of conversation c - c % ``group`` (fewer if it has fewer)
    and goes on with its own turns after the first h. ``words`` has the number of words of each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    own = stored(conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")), "conversations")
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(shared_turns)).cast("int")
    firsts = own.where(F.pmod("conv_id", F.lit(group)) == 0).select(
        F.col("conv_id").alias("base"), F.slice("turns", 1, shared_turns - 1).alias("start"))
    both = own.withColumns({"base": F.col("conv_id") - F.pmod("conv_id", F.lit(group)), "h": shared}).join(firsts, "base", "left")
    start = F.coalesce(F.slice("start", F.lit(1), F.col("h")), F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return both.select("conv_id", F.concat(start, rest).alias("turns")).select(
        "conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"))


def _common(a: str, b: str) -> int:
    """The number of turns that two paths begin with in common."""
    limit = min(len(a), len(b)) // DIGEST
    if a[: limit * DIGEST] == b[: limit * DIGEST]:
        return limit
    return next(d for d in range(limit) if a[d * DIGEST : (d + 1) * DIGEST] != b[d * DIGEST : (d + 1) * DIGEST])


class _Node:
    """An open node: what the rows so far add to it, and its finished children that still need its id."""

    __slots__ = ("path", "words", "open", "first", "n_convs", "n_children", "n_leaves", "saved_tokens", "digest",
                 "ids", "from_id", "waiting")

    def __init__(self, path: str, words: int, is_open: bool):
        self.path, self.words, self.open = path, words, is_open
        self.first, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens = None, 0, 0, 0, 0
        self.digest, self.ids, self.from_id, self.waiting = hashlib.sha256(), [], None, []

    def add(self, first: int | None, *counts: int) -> None:
        if first is not None:
            self.first = first if self.first is None else min(self.first, first)
        for name, n in zip(_COUNTS[1:], counts):
            setattr(self, name, getattr(self, name) + n)

    def passed_on(self) -> dict:
        """What one shard has of a skeleton node since the last call."""
        row = {"finished": False, "path": self.path, "words": [self.words], "from_id": self.from_id,
               "ids": ",".join(self.ids) if self.ids else None, **{c: getattr(self, c) for c in _COUNTS}}
        self.first, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens = None, 0, 0, 0, 0
        self.ids, self.from_id = [], None
        return row


def grow(rows: Iterator[dict], open_depth: Callable[[str], int] | None = None) -> Iterator[dict]:
    """Nodes from rows in the order of their paths: finished ones, and those that other shards have a part in.

    A row adds its counts and ``ids`` to the node at the end of its path; ``words`` belong to the last turns of the
    path. Nodes up to ``open_depth(path)`` belong to the skeleton, and their finished children get the parent's path
    in place of its id. Without ``open_depth`` all nodes are finished and get their own path.
    """
    stack: list[_Node] = []

    def close() -> Iterator[dict]:
        node = stack.pop()
        if node.open:
            yield node.passed_on()
            return
        node.n_leaves = node.n_leaves if node.n_children else 1
        node.saved_tokens += (node.n_convs - 1) * node.words
        for child in node.waiting:
            yield child | {"parent_conv_id": node.first}
        done = {"finished": True, "depth": len(node.path) // DIGEST, "ends_sha256": node.digest.hexdigest(),
                **{c: getattr(node, c) for c in _COUNTS}} | ({} if open_depth else {"path": node.path})
        if not stack:
            yield done
            return
        parent = stack[-1]
        parent.add(node.first, node.n_convs, 1, node.n_leaves, node.saved_tokens)
        if parent.open:
            yield done | {"path": parent.path}
        else:
            parent.waiting.append(done)

    path = None
    for row in rows:
        if row["path"] != path:
            last, path = path, row["path"]
            keep = 0 if last is None else _common(last, path) + 1
            while len(stack) > keep:
                yield from close()
            depth, skeleton = len(path) // DIGEST, open_depth(path) if open_depth else -1
            for d in range(len(stack), depth + 1):
                words = row["words"][d - depth - 1] if d else 0
                stack.append(_Node(path[: d * DIGEST], words, d <= skeleton))
        node = stack[-1]
        node.add(*(row[c] for c in _COUNTS))
        if row["ids"] is None:
            continue
        if node.open:
            node.from_id = row["from_id"] if node.from_id is None else node.from_id
            node.ids.append(row["ids"])
            if len(node.ids) == IDS_PER_ROW:
                yield node.passed_on()
        else:
            # Ids come in ascending order, so their digest needs no list of them.
            node.digest.update((b"," if node.from_id is not None else b"") + row["ids"].encode())
            node.from_id = row["from_id"]
    while stack:
        yield from close()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == 2000:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    yield pa.RecordBatch.from_pylist(some, schema)


def _items_schema() -> pa.Schema:
    kinds = {"boolean": pa.bool_(), "string": pa.string(), "long": pa.int64(), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ITEMS.split(", "))])


def prefix_trie(conversations: DataFrame, group: int = 20, shared_turns: int = 4) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations, from the empty one at depth 0.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, NULL first, ties by
    role and text; NULL roles and texts count as empty, rows without a ``conv_id`` are ignored. See ``rebuilt_paths`` for
    ``group`` and ``shared_turns``. A node is named by its smallest member: ``conv_id`` and ``depth`` identify it.
    ``saved_tokens`` is what sharing the node's subtree saves in words, ``ends_sha256`` a digest of the members that end
    at the node. Without conversations there are no nodes. A conversation's digests must fit in one row.
    """
    spark = conversations.sparkSession
    small_batches(spark)
    paths = stored(rebuilt_paths(conversations, group, shared_turns), "paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(tuple(r) for r in paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLED * shards).collect())
    splitters = sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []
    schema = _items_schema()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(splitters, key) for key in keys], pa.int32()))

    def finish_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = _rows(batches)
        row = next(ahead, None)

        def one_shard() -> Iterator[dict]:
            nonlocal row
            shard = row["shard"]
            while row is not None and row["shard"] == shard:
                c = row["conv_id"]
                yield {"path": row["path"], "words": row["words"], "first": c, "from_id": c, "ids": str(c),
                       "n_convs": 1, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
                row = next(ahead, None)

        while row is not None:
            edges = [path for path, _ in splitters[max(row["shard"] - 1, 0) : row["shard"] + 1]]
            yield from _batches(grow(one_shard(), lambda path: max([0, *(_common(path, edge) for edge in edges)])), schema)

    def finish_skeleton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(grow(_rows(batches)), schema)

    dealt = paths.mapInArrow(deal, "conv_id long, path string, words array<int>, shard int")
    in_order = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    found = stored(in_order.mapInArrow(finish_shards, ITEMS), "trie-nodes")
    # A shard passes on one row for each turn of the two splitters beside it, and the ids of copies that were split.
    parts = found.where("not finished").repartition(1).sortWithinPartitions("path", F.col("from_id").asc_nulls_last())
    skeleton = stored(parts.mapInArrow(finish_skeleton, ITEMS), "trie-skeleton")
    finished = found.where("finished").withColumnRenamed("first", "conv_id")
    parents = skeleton.select("path", F.col("first").alias("parent"))
    below = finished.where("parent_conv_id is null").join(parents, "path").withColumn("parent_conv_id", F.col("parent"))
    inside = finished.where("parent_conv_id is not null")
    return skeleton.withColumnRenamed("first", "conv_id").select(RESULT).union(below.select(RESULT)).union(inside.select(RESULT))
