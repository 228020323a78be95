"""Removal of long passages that a corpus repeats.

A passage is repeated if a window of ``window`` words starts at two places, in one document or
in two. Window hashes meet in packed buckets, where the places of repeated ones are found; they
return to their documents as runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.packed import bucket_count, bucket_of, from_low_bytes, low_bytes, parts, squeeze, unsqueeze
from fundcast.llm.words import SPACED, split_words, text_blocks

WINDOW_WORDS = 35
#: With the bucket, these bytes hold all 64 bits of a hash from 256 buckets on.
_HASH_BYTES = 7
_PACKED = "items long, keys binary, places binary"
_PACKED_TYPES = (pa.int64(), pa.binary(), pa.binary())


def _steps(places: np.ndarray) -> bytes:
    """Ascending numbers as small steps, which compress well."""
    return squeeze(np.diff(places, prepend=places[:1] * 0).astype(np.int64))


def _read(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([unsqueeze(r["keys"], r["items"], np.int64) for r in rows])
    return keys, np.concatenate([np.cumsum(unsqueeze(r["places"], r["items"], np.int64)) for r in rows])


def _table(names: list[str], types: tuple, rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)]


def repeated_runs(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``key`` and ``runs``: the word runs that repeated windows cover, for texts that have any.

    ``texts`` has ``(key, text)``; equal keys mean equal texts, and each row counts as a place.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = bucket_count(size // 6, texts)  # a word and its space take about six bytes

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["bucket", "items", "keys", "places", "hashes"], (pa.int32(), *_PACKED_TYPES, pa.binary())
        for batch, raw in text_blocks(batches):
            words = split_words(raw, SPACED)
            starts, hashes = words.windows(window)
            text = np.searchsorted(words.first, starts, side="right") - 1
            keys, places = batch.column("key").to_numpy()[text], starts - words.first[text]
            order, slices = parts(bucket_of(hashes, buckets), buckets)
            rows = [(b, s.stop - s.start, squeeze(keys[order[s]]), _steps(places[order[s]]), low_bytes(hashes[order[s]], _HASH_BYTES)) for b, s in slices]
            yield pa.RecordBatch.from_arrays(_table(names, types, rows), names)

    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = from_low_bytes(b"".join(r["hashes"] for r in rows), _HASH_BYTES)
        order = np.argsort(hashes)
        hashes = hashes[order]
        same = np.zeros(len(hashes) + 1, dtype=bool)
        same[1:-1] = hashes[1:] == hashes[:-1]
        found = np.sort(order[same[1:] | same[:-1]])
        keys, places = _read(rows)
        keys, places = keys[found], places[found]
        order, slices = parts(bucket_of(keys.view(np.uint64), buckets), buckets)
        names = ["part", "items", "keys", "places"]
        return pa.Table.from_arrays(_table(names, (pa.int32(), *_PACKED_TYPES), [(p, s.stop - s.start, squeeze(keys[order[s]]), _steps(places[order[s]])) for p, s in slices]), names)

    def join_up(table: pa.Table) -> pa.Table:
        keys, places = _read(table.to_pylist())
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (places[1:] > places[:-1] + window)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(keys)) - 1
        names = ["key", "start", "end"]
        return pa.Table.from_arrays([pa.array(keys[first]), pa.array(places[first]), pa.array(places[last] + window)], names)

    sent = texts.select("key", "text").mapInArrow(send, f"bucket int, {_PACKED}, hashes binary")
    matched = sent.groupBy("bucket").applyInArrow(match, f"part int, {_PACKED}")
    runs = matched.groupBy("part").applyInArrow(join_up, "key long, start long, end long")
    return runs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All rows of ``docs`` without the words that lie in a repeated window.

    Adds ``n_words`` and ``n_removed``; ``text`` becomes the words left, joined by one space.
    Windows are judged on the input, so every copy of a passage goes, the first one included.
    Words are runs without ASCII spaces; a null text has none and becomes empty, and texts
    shorter than a window stay whole. Columns with the names of the new ones are replaced.
    """
    new = ("n_words", "n_removed")
    keyed = docs.select(*[c for c in docs.columns if c.lower() not in new], F.xxhash64("doc_id", "text").alias("__key"))
    runs = repeated_runs(keyed.select(F.col("__key").alias("key"), "text"), window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw in text_blocks(batches):
            kept, n_words, n_removed = [], [], []
            for data, own in zip(raw, batch.column("__runs").to_pylist()):
                words = (data or b"").split()
                n_words.append(len(words))
                for run in reversed(own or ()):
                    del words[run["start"] : run["end"]]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            new = {"text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            names = [c for c in batch.schema.names if c != "__runs"]
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c) if c not in new else None) for c in names] + [new["n_words"], new["n_removed"]], [*names, "n_words", "n_removed"])

    rows = keyed.join(runs.toDF("__key", "__runs"), "__key", "left").drop("__key")
    return rows.mapInArrow(remove, rows.drop("__runs").selectExpr("*", "0L as n_words", "0L as n_removed").schema)
