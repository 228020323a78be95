"""Growing all trees of a regression forest level by level, with one pass over the rows per level.

A pass sums the labels of every tree's sample by node, feature and value range in each partition.
Spark adds up these sums tree by tree, and the best split of every node comes back. So rows stay
where they are, and only sums as large as the forest move, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Value ranges of a feature that splits are chosen from.
RANGES = 32
#: How often a row is in a tree's sample, by a random number of 16 bits: Poisson with mean 1.
_TIMES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])) * 2**16, np.arange(2**16), side="right").astype("uint8")


@dataclass(frozen=True)
class Growth:
    """What the trees are grown with."""

    trees: int
    depth: int
    min_leaf: int
    features_per_split: int
    seed: int


class Nodes:
    """The trees as arrays ``[tree, node]``; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Rows whose ``feature`` lies in a range up to ``cut`` go left. At a node without a split all do.
    """

    def __init__(self, growth: Growth):
        shape = (growth.trees, 2 ** (growth.depth + 1) - 1)
        self.feature, self.cut = np.zeros(shape, "int64"), np.full(shape, RANGES)
        self.rows, self.total, self.gain = np.zeros(shape), np.zeros(shape), np.full(shape, -1.0)

    def add(self, found: pa.Table) -> int:
        """Take in the nodes of one level; the number of those that are split."""
        tree, node, feature, cut, gain, rows, total, left_rows, left_total = (c.to_numpy() for c in found.columns)
        self.rows[tree, node], self.total[tree, node] = rows, total
        split = gain > 0
        tree, node = tree[split], node[split]
        self.feature[tree, node], self.cut[tree, node], self.gain[tree, node] = feature[split], cut[split], gain[split]
        self.rows[tree, 2 * node + 1], self.total[tree, 2 * node + 1] = left_rows[split], left_total[split]
        self.rows[tree, 2 * node + 2], self.total[tree, 2 * node + 2] = (rows - left_rows)[split], (total - left_total)[split]
        return len(tree)


def value_ranges(rows: DataFrame, n_features: int) -> list[np.ndarray]:
    """Upper bounds of each feature's ranges: its smallest value and its quantiles."""
    shares = [i / (RANGES - 1) for i in range(RANGES - 1)]
    bounds = rows.agg(*[F.percentile_approx(F.get("features", F.lit(i)), shares, 1000).alias(f"_{i}") for i in range(n_features)], *[F.max(F.get("features", F.lit(i))) for i in range(n_features)]).first()
    return [np.array([b for b in sorted(set(bounds[i])) if b < bounds[n_features + i]]) for i in range(n_features)]


def _sums(nodes: Nodes, level: int, bounds: list[np.ndarray], growth: Growth):
    """Sampled rows and their labels by tree, node of this level, feature and range, for one partition."""
    used = [f for f, b in enumerate(bounds) if len(b)]
    place = np.zeros(len(bounds), "int64")
    place[used] = np.arange(len(used))
    first, width = 2**level - 1, len(used) * RANGES

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((growth.trees, 2, (first + 1) * width))
        for number, batch in enumerate(batches):
            n = batch.num_rows
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            if not (np.isfinite(values).all() and np.isfinite(label).all()):
                raise ValueError("features and labels must be finite")
            ranges = np.stack([np.searchsorted(bounds[f], values[:, f]) for f in used])
            keys = ranges + RANGES * np.arange(len(used))[:, None]
            # Every pass draws the same samples again instead of keeping them.
            random = np.random.default_rng([growth.seed, TaskContext.get().partitionId(), number])
            for tree in range(growth.trees):
                times = _TIMES[random.integers(0, 2**16, n, "uint16")]
                row = np.flatnonzero(times)
                node = np.zeros(len(row), "int64")
                for _ in range(level):
                    node = 2 * node + 1 + (ranges[place[nodes.feature[tree]][node], row] > nodes.cut[tree][node])
                key = (keys[:, row] + (node - first) * width).ravel()
                weight = times[row].astype("float64")
                for i, summed in enumerate((weight, weight * label[row])):
                    found[tree, i] += np.bincount(key, np.tile(summed, len(used)), found.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(range(growth.trees), pa.int32()), pa.array([t.tobytes() for t in found])], ["tree", "sums"])

    return sums


def _best_splits(level: int, bounds: list[np.ndarray], growth: Growth):
    """Of every node, the split that lowers the squared error most, among features drawn for the node."""
    used = [f for f, b in enumerate(bounds) if len(b)]
    names = ["tree", "node", "feature", "cut", "gain", "rows", "total", "left_rows", "left_total"]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added: dict[int, np.ndarray] = {}
        for batch in batches:
            for tree, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(sums.as_buffer())
                added[tree] = added[tree] + part if tree in added else part
        for tree, sums in added.items():
            left_rows, left_total = sums.reshape(2, 2**level, len(used), RANGES).cumsum(axis=3)
            rows, total = left_rows[:, :1, -1:], left_total[:, :1, -1:]
            right_rows, right_total = rows - left_rows, total - left_total
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = (left_total**2 / left_rows + right_total**2 / right_rows - total**2 / rows) / rows
                # What rounding leaves of equal labels is no gain.
                allowed = (left_rows >= growth.min_leaf) & (right_rows >= growth.min_leaf) & (gain > 1e-12 * (total / rows) ** 2)
            drawn = np.random.default_rng([growth.seed, tree, level]).random((2**level, len(bounds))).argsort(axis=1).argsort(axis=1) < growth.features_per_split
            gain = np.where(allowed & drawn[:, used, None], gain, -1.0).reshape(2**level, -1)
            at, node = gain.argmax(axis=1), np.arange(2**level)
            columns = [
                np.full(2**level, tree), node + 2**level - 1, np.array(used)[at // RANGES], at % RANGES, gain[node, at], rows.ravel(), total.ravel(),
                left_rows.reshape(2**level, -1)[node, at], left_total.reshape(2**level, -1)[node, at],
            ]
            reached = rows.ravel() > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[reached]) for c in columns], names)

    return best


def grow(rows: DataFrame, n_features: int, growth: Growth) -> pa.Table:
    """The nodes of all trees grown on ``rows`` with ``features`` (no nulls) and ``label``.

    Every tree has its own sample, as large as the rows and with repeats. Returns for each node
    ``tree``, ``id`` (from 0, children after their parent), ``prediction``, ``rows`` of the sample,
    ``gain``, ``left`` and ``right`` child, ``feature`` and ``threshold``; a leaf has -1 for the
    gain, the children and the feature. The same partitions of rows give the same trees.
    """
    rows = rows.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds, nodes = value_ranges(rows, n_features), Nodes(growth)
        if any(len(b) for b in bounds):
            for level in range(growth.depth):
                sums = rows.mapInArrow(_sums(nodes, level, bounds, growth), "tree int, sums binary").repartition("tree")
                schema = "tree long, node long, feature long, cut long, gain double, rows double, total double, left_rows double, left_total double"
                if not nodes.add(sums.mapInArrow(_best_splits(level, bounds, growth), schema).toArrow()):
                    break
        else:  # equal features everywhere
            n, total = rows.agg(F.count("*"), F.sum("label")).first()
            nodes.rows[:, 0], nodes.total[:, 0] = n, total
    finally:
        rows.unpersist()
    split, exists = nodes.gain > 0, nodes.rows > 0
    ids = exists.cumsum(axis=1) - 1
    tree, node = np.nonzero(exists)
    inner = split[tree, node]
    child = np.where(inner, 2 * node + 1, 0)
    threshold = [bounds[f][c] if i else 0.0 for f, c, i in zip(nodes.feature[tree, node], nodes.cut[tree, node], inner)]
    return pa.table({
        "tree": tree, "id": ids[tree, node], "prediction": nodes.total[tree, node] / nodes.rows[tree, node], "rows": nodes.rows[tree, node],
        "gain": nodes.gain[tree, node], "left": np.where(inner, ids[tree, child], -1), "right": np.where(inner, ids[tree, child + inner], -1),
        "feature": np.where(inner, nodes.feature[tree, node], -1), "threshold": np.array(threshold, "float64"),
    })
