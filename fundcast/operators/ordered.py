"""Lags, leads and row positions within ordered groups, without a per-group task.

A window ``partitionBy(ticker).orderBy(month)`` sends every row of a fund to one task. One fund
can hold a large share of the history (many snapshots per month), so that task would carry it
alone. Instead the rows are sorted globally: the range partitioner samples the full sort key,
so a hot fund is cut across many partitions. Each partition then computes its shifts locally on
whole Arrow columns, with the few rows that straddle a partition boundary supplied from a small
edge table:

1. sort by (keys, order, tie-breakers) and checkpoint, so both passes see the same partitions;
2. pass one collects, per partition, its first ``lead`` rows, its last ``lag`` rows and the
   trailing run length of its last key;
3. the driver chains those edges, so that each partition finds its neighbours' rows there;
4. pass two streams each partition once, adding shifted values and positions.

The edge table grows with the number of partitions, never with the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Shift:
    """``out`` = value of ``source`` ``offset`` rows earlier (offset > 0) or later (< 0)."""

    out: str
    source: str
    offset: int


def _sort_exprs(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _runs(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """The number of the run of equal keys that each of the sorted rows is in, from 0."""
    new = np.zeros(len(rows), dtype=bool)
    for key in keys if len(rows) else []:
        column = rows[key]
        missing = pc.is_null(column, nan_is_null=True).to_numpy()
        differs = pc.fill_null(pc.not_equal(column.slice(1), column.slice(0, len(rows) - 1)), False).to_numpy()
        new[1:] |= np.where(missing[1:] | missing[:-1], missing[1:] != missing[:-1], differs)
    return np.cumsum(new)


def _last(rows: pa.Table, n: int) -> pa.Table:
    return rows.slice(max(0, len(rows) - n))


def shift_within(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    shifts: list[Shift],
    position: str | None = None,
    sequence: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add shifted columns (and optionally a 0-based position within each key) to ``df``.

    Rows are ordered by ``keys`` then ``order``, ascending with NULLs last; rows equal on all
    of these must be interchangeable for the result to be unique. ``sequence`` names an
    optional increasing LONG column that follows the sort order across the whole result, so
    later aggregates can pick "the last row" with ``max_by``.
    """
    sort_cols = keys + order
    # The row before a partition is always needed, to tell whether its run goes on.
    lag_n = max([s.offset for s in shifts if s.offset > 0], default=1)
    lead_n = max([-s.offset for s in shifts if s.offset < 0], default=0)
    near = list(dict.fromkeys(keys + sorted({s.source for s in shifts})))

    sorted_df = df.repartitionByRange(*([num_partitions] if num_partitions else []), *_sort_exprs(sort_cols))
    sorted_df = sorted_df.sortWithinPartitions(*_sort_exprs(sort_cols)).checkpoint(eager=True)
    schema = sorted_df.schema

    def edges(batches):
        head = tail = None
        n = run = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch])
            ids = _runs(rows if tail is None else pa.concat_tables([_last(tail, 1), rows]), keys)
            in_last = int(np.count_nonzero(ids[-len(rows):] == ids[-1]))
            run = in_last + (run if ids[0] == ids[-1] else 0)
            n += len(rows)
            head = rows.slice(0, lead_n) if head is None else pa.concat_tables([head, rows.slice(0, lead_n - len(head))])
            tail = _last(rows if tail is None else pa.concat_tables([tail, rows]), lag_n)
        if n:
            facts = {"_part": TaskContext.get().partitionId(), "_n": n, "_run": run}
            for is_tail, rows in ((False, head), (True, tail)):
                added = [pa.array([v] * len(rows), pa.int64()) for v in facts.values()] + [pa.array([is_tail] * len(rows), pa.bool_())]
                yield from pa.table([*added, *rows.columns], [*facts, "_tail", *near]).combine_chunks().to_batches()

    facts = [T.StructField(c, T.LongType()) for c in ("_part", "_n", "_run")] + [T.StructField("_tail", T.BooleanType())]
    found = sorted_df.select(*near).mapInArrow(edges, T.StructType(facts + [schema[c] for c in near])).toArrow()
    # Rows of one partition keep their order: the sort is by partition and place.
    found = found.append_column("_place", pa.array(range(len(found)), pa.int64())).sort_by([("_part", "ascending"), ("_place", "ascending")])
    heads, tails = (found.filter(pc.equal(found["_tail"], is_tail)) for is_tail in (False, True))
    parts = {p: (n, run) for p, n, run in zip(*(tails[c].to_pylist() for c in ("_part", "_n", "_run")))}
    tail_parts, head_parts = tails["_part"].to_numpy(), heads["_part"].to_numpy()
    heads, tails = heads.select(near).combine_chunks(), tails.select(near).combine_chunks()
    tail_runs = _runs(tails, keys)

    # Per partition: where its own edge rows begin among all tails, where those of later ones begin
    # among all heads, and how long the run before it is at its start.
    place: dict[int, tuple[int, int, int]] = {}
    length = 0
    for p, (n, run) in parts.items():
        first, end = np.searchsorted(tail_parts, [p, p + 1])
        place[p] = (int(first), int(np.searchsorted(head_parts, p + 1)), length)
        goes_on = run == n and first > 0 and tail_runs[first - 1] == tail_runs[end - 1]
        length = run + (length if goes_on else 0)

    added = [T.StructField(s.out, schema[s.source].dataType) for s in shifts]
    added += [T.StructField(c, T.LongType()) for c in (position, sequence) if c]
    out_schema = T.StructType(schema.fields + added)

    def apply(batches):
        part = TaskContext.get().partitionId()
        if part not in place:
            return
        own, later, length = place[part]
        before, pending, seen = _last(tails.slice(0, own), lag_n), None, 0
        for batch in chain(batches, [None]):
            # Rows wait until those that they look ahead to are there.
            new = [] if batch is None else [pa.Table.from_batches([batch])]
            rows = pa.concat_tables([*([] if pending is None else [pending]), *new])
            after = [heads.slice(later, lead_n).cast(before.schema)] if batch is None else []
            n = len(rows) if batch is None else max(0, len(rows) - lead_n)
            pending = rows.slice(n)
            if n == 0:
                continue
            work = pa.concat_tables([before, rows.select(near).cast(before.schema), *after]).combine_chunks()
            ids, at = _runs(work, keys), np.arange(len(before), len(before) + n)
            columns = list(rows.slice(0, n).columns)
            for s in shifts:
                source = at - s.offset
                inside = (source >= 0) & (source < len(work))
                source = np.where(inside, source, 0)
                columns.append(work[s.source].take(pa.array(source, mask=~(inside & (ids[source] == ids[at])))))
            if position:
                mine = ids[at]
                places = np.arange(n) - np.searchsorted(mine, mine)
                if len(before):
                    places[mine == ids[len(before) - 1]] += length
                length = int(places[-1]) + 1
                columns.append(pa.array(places, pa.int64()))
            if sequence:
                columns.append(pa.array(np.arange(n) + ((part << 33) + seen), pa.int64()))
            seen += n
            before = _last(work.slice(0, len(before) + n), lag_n)
            yield from pa.table(columns, out_schema.names).combine_chunks().to_batches()

    return sorted_df.mapInArrow(apply, out_schema)
