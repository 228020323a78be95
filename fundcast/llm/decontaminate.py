"""Benchmark decontamination as a prefix-filtered set join.

A window of an item is contained in a document only if all its shingles are, so one shingle is
a sufficient prefix, and the rarest one gives the fewest candidates. Shingles are counted over
all documents, every window is indexed under its rarest one, and documents are streamed against
the index: a shared shingle fixes where the window would have to stand, the document's bounds
rule out places that do not fit, and the whole window is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.tables import written
from fundcast.llm.words import ALPHANUMERIC, SequenceHash, covered, split_words, text_blocks

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
#: Benchmark text that is indexed and broadcast at a time; larger benchmarks go in blocks.
BLOCK_BYTES = 32 << 20


@dataclass
class WindowIndex:
    """Distinct windows of a block of items, sorted by their anchor shingle.

    ``anchors`` are hashes of shingles, ``offsets`` the words before the anchor in its window,
    ``sizes`` and ``hashes`` the window's length and content. Window ``w`` belongs to the items
    ``items[first_item[w]:first_item[w + 1]]``.
    """

    anchors: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    first_item: np.ndarray
    shingle_sizes: list[int]


def _item_windows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, SequenceHash]:
    """Start, size and item number of every window; an item shorter than one is a window itself."""
    words = split_words([(t or b"").lower() for t in texts], ALPHANUMERIC)
    n = words.counts
    size = np.minimum(n, WINDOW_WORDS)
    windows = np.where(n > 0, n - size + 1, 0)
    item = np.repeat(np.arange(len(n)), windows)
    start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    return start, size[item], item, SequenceHash(words.hashes)


def _window_shingles(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: its number, and start and size of each of its shingles."""
    width = np.minimum(size, SHINGLE_WORDS)
    n = size - width + 1
    window = np.repeat(np.arange(len(start)), n)
    return window, start[window] + np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n), width[window]


def _document_counts(docs: DataFrame, shingles: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Occurrences of the sorted ``shingles`` in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        total = np.zeros(len(wanted), dtype=np.int64)
        for _, texts in text_blocks(batches):
            words = split_words([(t or b"").lower() for t in texts], ALPHANUMERIC)
            for size in sizes:
                found = _lookup(wanted, words.windows(size)[1])
                total += np.bincount(found[found >= 0], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"shingle": seen, "n": total[seen]})

    found = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(shingles), dtype=np.int64)
    out[found.column("shingle").to_numpy()] = found.column("n").to_numpy()
    return out


def _lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table without repeats, or -1. A bitmap over 16 bits of
    the hashes spares most searches."""
    if not len(table):
        return np.full(len(values), -1)
    near = np.zeros(1 << 20, dtype=bool)
    near[table & np.uint64(len(near) - 1)] = True
    out = np.full(len(values), -1)
    maybe = np.flatnonzero(near[values & np.uint64(len(near) - 1)])
    at = np.minimum(np.searchsorted(table, values[maybe]), len(table) - 1)
    hit = table[at] == values[maybe]
    out[maybe[hit]] = at[hit]
    return out


def build_index(docs: DataFrame, texts: list[bytes | None], item_ids: np.ndarray) -> WindowIndex:
    """Index the windows of a block of items under the shingle that is rarest in ``docs``."""
    start, size, item, sequence = _item_windows(texts)
    window, at, width = _window_shingles(start, size)
    shingle = sequence.of(at, at + width)
    known, number = np.unique(shingle, return_inverse=True)
    sizes = sorted(set(width.tolist()))
    rarity = _document_counts(docs, known, sizes)
    # The first shingle of each window in the order of rarity; equally rare ones by hash.
    order = np.lexsort((at, shingle, rarity[number], window))
    first = order[np.searchsorted(window[order], np.arange(len(start)))]
    content = sequence.of(start, start + size)
    # Windows of equal content share an anchor; each is kept once, with all its items.
    order = np.lexsort((item, content, shingle[first]))
    new = np.diff(content[order], prepend=content[order[:1]] ^ np.uint64(1)) != 0 if len(order) else np.zeros(0, dtype=bool)
    kept = order[new]
    return WindowIndex(shingle[first][kept], (at[first] - start)[kept], size[kept], content[kept], item_ids[item][order], np.append(np.flatnonzero(new), len(order)), sizes)


def _occurrences(words, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of the index in a block of texts, and the windows' numbers."""
    sequence, starts, windows = SequenceHash(words.hashes), [], []
    anchors, first = np.unique(index.anchors, return_index=True)
    last = np.append(first[1:], len(index.anchors))
    for size in index.shingle_sizes:
        at, hashes = words.windows(size)
        found = _lookup(anchors, hashes)
        at, found = at[found >= 0], found[found >= 0]
        n = last[found] - first[found]
        window = np.repeat(first[found] - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(at, n) - index.offsets[window]
        text = np.searchsorted(words.first, np.repeat(at, n), side="right") - 1
        fits = (start >= words.first[text]) & (start + index.sizes[window] <= words.first[text + 1])
        start, window = start[fits], window[fits]
        same = sequence.of(start, start + index.sizes[window]) == index.hashes[window]
        starts.append(start[same])
        windows.append(window[same])
    return np.concatenate([np.zeros(0, dtype=np.int64), *starts]), np.concatenate([np.zeros(0, dtype=np.int64), *windows])


def _add_matches(docs: DataFrame, index: WindowIndex) -> DataFrame:
    """``docs``, whose ``hits`` and ``item_ids`` gain what the index finds."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch, texts in text_blocks(batches):
            words = split_words([(t or b"").lower() for t in texts], ALPHANUMERIC)
            starts, windows = _occurrences(words, index)
            owner = np.searchsorted(words.first, starts, side="right") - 1
            hits, items = batch.column("hits").to_pylist(), [set(x) for x in batch.column("item_ids").to_pylist()]
            places: dict[int, list] = {}
            for t, a, w in zip(owner.tolist(), (starts - words.first[owner]).tolist(), windows.tolist()):
                places.setdefault(t, []).append((a, w))
            for t, own in places.items():
                at = np.array([*((h["start"], h["end"]) for h in hits[t]), *((a, a + index.sizes[w]) for a, w in own)])
                hit = covered(int(words.counts[t]), at[:, 0], at[:, 1] - at[:, 0])
                edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
                hits[t] = [{"start": a, "end": b} for a, b in edges.tolist()]
                for w in {w for _, w in own}:
                    items[t].update(x for x in index.items[index.first_item[w] : index.first_item[w + 1]] if x is not None)
            new = {"n_words": pa.array(words.counts, pa.int64()), "hits": pa.array(hits, run), "item_ids": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)], batch.schema.names)

    return docs.mapInArrow(match, docs.schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs`` with the benchmark windows that occur in their texts.

    Adds ``n_words``, ``hits`` (runs of words inside an occurrence), ``n_hit`` (their words),
    ``item_ids`` (sorted strings, each once) and ``contaminated``: at least one word in twenty is
    hit. Words are runs of digits, ASCII letters without regard to case and all characters
    beyond ASCII. Null and empty texts have no words and match nothing; items without words
    have no windows; an item without an id counts for hits and is not listed. Columns with the
    names of the new ones are replaced.
    """
    new = {"n_words": "0L", "hits": "cast(array() as array<struct<start: bigint, end: bigint>>)", "item_ids": "cast(array() as array<string>)"}
    rows = docs.select(*[c for c in docs.columns if c.lower() not in (*new, "n_hit", "contaminated")])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_BYTES
    found = rows.selectExpr("*", *[f"{value} as {name}" for name, value in new.items()])
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = build_index(rows, own.column("text").cast(pa.binary()).to_pylist(), np.array(own.column("item_id").to_pylist(), dtype=object))
        found = _add_matches(found, index)
        if block < blocks - 1:  # only one block's index is in memory at a time
            found = written(found, "contamination")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
