"""Prefix trie of conversations: which beginnings they share, and how much text that would save.

A node stands for one distinct sequence of first turns. Turns are known by a 128-bit fingerprint of
role and text, so no text is sorted or moved. Distinct sequences are sorted over range shards. Each
shard numbers its turns and grows a ternary search tree: the next turns of a node form a binary
search tree of their numbers, which stays balanced because the middle sequence of every range is
inserted first. One pass from the last node to the first then adds up members, leaves and savings.

A node whose sequences lie in several shards has a part in each. Every shard knows how many first
turns it shares with its neighbours, so each turn, leaf and child counts in exactly one part, and the
parts just add up. There are at most two such paths per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.packed import bucket_count
from fundcast.operators.panel import broadcast_if_small

#: Shared nodes that may be broadcast: two paths per shard.
MAX_SHARED = 1_000_000
#: Turns of one shard, about 300 bytes each while its tree stands.
SHARD_TURNS = 300_000

_NO_MEMBERS = hashlib.sha256(b"").hexdigest()
_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, shard int, parent_shard int"


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie over ``turns`` (conv_id, turn, role, text), the empty root included.

    Per node: ``conv_id``, its smallest member; ``depth``, its number of turns; ``parent_conv_id``;
    ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, the characters that its subtree would save if each node were kept once; and
    ``ends_sha256``, a digest of the ids of the members that end here.

    Turns go by ``turn``, NULL first, then by role and fingerprint; NULL role or text counts as
    empty, and repeated rows count as turns of their own. ``conversations`` may name further
    conv_ids: those without turns are members of the root alone. Rows without conv_id are left out;
    without any conversation there are no nodes. Other columns are ignored.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).alias("n"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("t"))  # leaves out the NULL of a conversation without turns
    paths = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(said.alias("t")).select(
        "conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("path"), F.col("t.n").alias("sizes")
    ).withColumns({"k": F.xxhash64("path"), "l": F.xxhash64(F.lit(1), "path")}).checkpoint(eager=True)
    same = ["k", "l"]
    ends = paths.select(*same, "conv_id").repartition(*same).sortWithinPartitions(*same, "conv_id").mapInArrow(_digests, "k long, l long, ends string")
    distinct = paths.groupBy(*same).agg(
        F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")
    ).join(ends, same)
    n_turns = paths.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()[0]
    shards = bucket_count(n_turns, paths, SHARD_TURNS)
    sorted_paths = distinct.repartitionByRange(shards, "path").sortWithinPartitions("path").select("path", "sizes", "n", "first", "ends").checkpoint(eager=True)
    nodes = sorted_paths.mapInArrow(_grow(_shared_turns(sorted_paths)), _NODES).checkpoint(eager=True)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where(F.col("shard").isNotNull()).groupBy("shard", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_shard").alias("parent_shard"),
        F.lit(None).cast("long").alias("parent_conv_id"),
    )
    parents = broadcast_if_small(merged.select(F.col("shard").alias("parent_shard"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent")), MAX_SHARED)
    return nodes.where(F.col("shard").isNull()).unionByName(merged).join(parents, ["parent_shard", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)).alias("ends_sha256"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each group of sorted rows, read as a stream: a group of any size needs no memory."""
    group, digest = None, None
    for batch in batches:
        done = []
        for k, l, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (k, l) == group:
                digest.update(b",%d" % conv)
                continue
            if group is not None:
                done.append((*group, digest.hexdigest()))
            group, digest = (k, l), hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["k", "l", "ends"])
    if group is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*group, digest.hexdigest())], ["k", "l", "ends"])


def _shared_turns(sorted_paths: DataFrame) -> list[tuple[int, int, int]]:
    """For each shard with rows, in order: its number, how many first turns its first sequence shares
    with the last one of the shard before it (-1 for the first shard), and with its own last one."""

    def common(a: Column, b: Column) -> Column:
        shorter = F.least(F.size(a), F.size(b))
        differs = F.array_position(F.zip_with(F.slice(a, 1, shorter), F.slice(b, 1, shorter), lambda x, y: x != y), True)
        return F.floor(F.when(differs > 0, differs - 1).otherwise(shorter) / 2)

    edges = sorted_paths.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    before = edges.withColumn("before", F.lag("high").over(Window.orderBy("shard")))
    with_last = F.when(F.col("before").isNull(), -1).otherwise(common(F.col("low"), F.col("before")))
    return [tuple(r) for r in before.select("shard", with_last, common(F.col("low"), F.col("high"))).orderBy("shard").collect()]


def _middle_first(n: int) -> Iterator[int]:
    """0 to n-1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            yield (middle := (low + high) // 2)
            ranges += [(middle + 1, high), (low, middle)]


def _search_tree(codes: list[int], starts: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Parent of every node, place of the turn that made it, and the node where each sequence ends."""
    code, lower, higher, down, parent, made_at = [-1], [0], [0], [0], [0], [0]  # node 0 is the root, and no one's child
    ends = [0] * (len(starts) - 1)
    for row in _middle_first(len(ends)):
        at = 0
        for place in range(starts[row], starts[row + 1]):
            sought, side, node = codes[place], down, at
            while (found := side[node]) and code[found] != sought:
                node, side = found, lower if sought < code[found] else higher
            if not found:
                found = side[node] = len(code)
                for column, value in ((code, sought), (lower, 0), (higher, 0), (down, 0), (parent, at), (made_at, place)):
                    column.append(value)
            at = found
        ends[row] = at
    return parent, made_at, ends


def _grow(shared: list[tuple[int, int, int]]):
    """The function that turns a shard's sorted sequences into nodes and parts of shared nodes."""
    order, turns, within = np.array(shared, dtype=int).reshape(-1, 3).T

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        rank = int(np.searchsorted(order, TaskContext.get().partitionId()))
        # Turns shared with the shards before this one, the nearest first, and with the next shard.
        # A node reaches beyond a shard only if all sequences of that shard begin with it.
        back = np.minimum.accumulate(np.concatenate([turns[rank : rank + 1], np.minimum(turns, within)[:rank][::-1]]))
        ahead = turns[rank + 1] if rank + 1 < len(turns) else -1
        paths, sizes = table["path"].combine_chunks(), table["sizes"].combine_chunks().flatten().to_numpy()
        pairs = np.ascontiguousarray(paths.flatten().to_numpy()).view([("a", "i8"), ("b", "i8")])
        codes = np.unique(pairs, return_inverse=True)[1].ravel().tolist()
        starts = np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy() // 2)]).tolist()
        parent, made_at, ends = _search_tree(codes, starts)

        n = len(parent)
        size = [0, *sizes[made_at[1:]].tolist()]
        depth, children, leaves, saved = [0] * n, [0] * n, [0] * n, [0] * n
        members, first, digest = [0] * n, [np.iinfo(np.int64).max] * n, [None] * n
        for node, count, conv, ended in zip(ends, table["n"].to_pylist(), table["first"].to_pylist(), table["ends"].to_pylist()):
            members[node], first[node], digest[node] = count, conv, ended
        for node in range(1, n):  # parents come before their children
            depth[node] = depth[parent[node]] + 1

        def on_path(node: int, most: int) -> set[int]:
            """The nodes down to ``node`` with at most so many turns."""
            found = set()
            while node:
                found.add(node)
                node = parent[node]
            return {x for x in found | {0} if depth[x] <= most}

        begun, goes_on, inner = on_path(ends[0], back[0]), on_path(ends[-1], ahead), set(parent[1:])
        for node in range(n - 1, -1, -1):
            new = node not in begun
            leaves[node] += node not in inner and node not in goes_on
            saved[node] += (members[node] - new) * size[node]
            if node:
                up = parent[node]
                members[up] += members[node]
                first[up] = min(first[up], first[node])
                children[up] += new
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        # A shared node is named by the shard where it begins: there it can only lie on the last path.
        begins = {node: int(order[rank - np.count_nonzero(back >= depth[node]) * (node in begun)]) for node in begun | goes_on}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(first, pa.int64()), pa.array(depth, pa.int64()), pa.array([None, *(first[p] for p in parent[1:])], pa.int64()),
                *(pa.array(column, pa.int64()) for column in (members, children, leaves, saved)), pa.array(digest, pa.string()),
                pa.array([begins.get(node) for node in range(n)], pa.int32()), pa.array([None, *(begins.get(p) for p in parent[1:])], pa.int32()),
            ],
            [field.split()[0] for field in _NODES.split(", ")],
        )

    return grow
