"""Exact search for the rows with the highest inner products, by distributed histogram selection.

Every query is scored against every row. Instead of moving scores, each partition counts them in a
histogram, and the sum of all histograms tells in which bin a query's kth highest score lies. The
next pass splits that bin, until the kth score is known exactly. A last pass returns the rows above
it, and of those equal to it the ones with the smallest ids.

Queries go in blocks of bounded size; a block is all that a task holds besides a batch of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.vectors import exact_product, lengths, matrices

#: Queries of one block: their histograms take 32 MB in a task.
BLOCK = 2048
#: Score bits that one pass settles.
_BITS = 11
_BINS = 1 << _BITS


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, as (query_id, rank, vec_id, score).

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; other columns are ignored.
    A query is never its own result, rows with equal scores go by smaller vec_id, and there are fewer
    than ``k`` ranks where fewer rows can be compared. Only vectors of the same length are compared;
    rows without id or with an empty vector take no part. Scores must fit in 64 bits. Repeated ids
    are ranked as rows of their own; as queries they must not repeat.
    """
    spark = rows.sparkSession
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    rows, queries = (table.where(usable).select("vec_id", "vector") for table in (rows, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for length in lengths(queries, "vector"):
        some, asked = rows.where(F.size("vector") == length), queries.where(F.size("vector") == length)
        # No inner product exceeds the square of the greatest norm; a little more makes up for rounding.
        bound = int(some.unionByName(asked).agg(F.max(square)).first()[0] * 1.001) + 1
        blocks = math.ceil(asked.count() / BLOCK)
        for block in range(blocks):
            ids, vectors = _block(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            if len(ids):
                found = found.unionByName(_select(some, ids, vectors, bound, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _block(asked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block of queries."""
    parts = list(matrices(iter(asked.orderBy("vec_id").toArrow().to_batches())))
    return (np.concatenate([ids.to_numpy() for ids, _ in parts]), np.concatenate([x for _, x in parts])) if parts else (np.zeros(0), np.zeros((0, 1)))


def _select(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, bound: int, k: int) -> DataFrame:
    """Rows that score above each query's kth score, and those equal to it that may be needed."""
    spark = rows.sparkSession
    known, left = np.zeros(len(ids), dtype=np.int64), np.full(len(ids), k)  # leading bits of the kth score; ranks still open there
    asked = spark.sparkContext.broadcast((ids, np.ascontiguousarray(vectors.T), bound))
    for shift in range(_BITS * (-(-(2 * bound).bit_length() // _BITS) - 1), -1, -_BITS):
        counts = rows.mapInArrow(_histograms(asked, known, left, shift), "query int, bin int, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        reached = counts.withColumn("upto", above).groupBy("query").agg(F.collect_list(F.struct("upto", "bin", "n")).alias("bins"))
        # The first bin, from the top, at which the count reaches the open ranks; none if there are too few rows.
        totals = {r.query: sorted(r.bins) for r in reached.collect()}
        for query in range(len(ids)):
            hit = next((b for b in totals.get(query, ()) if b.upto >= left[query]), None)
            if known[query] < 0 or hit is None:
                known[query], left[query] = -1, 0
            else:
                known[query] = known[query] << _BITS | hit.bin
                left[query] -= hit.upto - hit.n
    return rows.mapInArrow(_winners(asked, known, left), "query_id long, vec_id long, score long").checkpoint(eager=True)


def _keys(asked, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of a few rows and their scores for all queries, raised to 0 and more; -1 for the query itself."""
    ids, vectors, bound = asked.value
    for column, matrix in matrices(batches, 1024):
        rows = column.to_numpy()
        keys = exact_product(matrix, vectors) + bound
        keys[rows[:, None] == ids] = -1
        yield rows, keys


def _histograms(asked, known: np.ndarray, left: np.ndarray, shift: int):
    """Counts of the scores that begin with the known bits, by their next bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(known) * _BINS, dtype=np.int64)
        for _, keys in _keys(asked, batches):
            bins = keys >> shift
            row, query = np.nonzero((bins >> _BITS) == known)
            totals += np.bincount(query * _BINS + (bins[row, query] & (_BINS - 1)).astype(np.int64), minlength=len(totals))
        totals = totals.reshape(-1, _BINS)
        # From the top, bins beyond the open ranks can't hold the kth score of all partitions.
        higher = np.cumsum(totals[:, ::-1], axis=1)[:, ::-1] - totals
        query, bins = np.nonzero((totals > 0) & (higher < left[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(bins, pa.int32()), pa.array(totals[query, bins])], ["query", "bin", "n"])

    return count


def _winners(asked, kth: np.ndarray, left: np.ndarray):
    """Rows above the kth score, and as many equal ones as ranks are left, the smallest ids first."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, _, bound = asked.value
        equal = np.zeros((2, 0), dtype=np.int64)
        for rows, keys in _keys(asked, batches):
            row, query = np.nonzero(keys > kth)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(rows[row]), pa.array((keys[row, query] - bound).astype(np.int64))], ["query_id", "vec_id", "score"])
            row, query = np.nonzero((keys == kth) & (left > 0))
            equal = np.concatenate([equal, [query, rows[row]]], axis=1)
            equal = equal[:, np.lexsort(equal[::-1])]
            first = np.searchsorted(equal[0], equal[0])
            equal = equal[:, np.arange(equal.shape[1]) - first < left[equal[0]]]
        query, rows = equal
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(rows), pa.array(kth[query] - bound)], ["query_id", "vec_id", "score"])

    return pick
