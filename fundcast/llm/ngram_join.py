"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches 0.75. A linked pair
shares most of its shingles, so in one common order of all shingles, the rarest first, it shares
at least ``l`` of those in its prefixes, when both prefixes are ``l - 1`` longer than a single
shared shingle would need. Each document picks the ``l`` for which its candidates cost least, and
a pair is verified if it shares as many as the smaller ``l`` of the two.

Shingles are counted in packed buckets; one that no other text has can link nothing and is left
behind there, with every document that has too many of them. Members of a large group of near
copies are compared with one of them and joined to its component; pairs are only listed for
documents that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.components import connected_components
from fundcast.llm.packed import bucket_count, bucket_of, from_low_bytes, low_bytes, parts, squeeze, unsqueeze
from fundcast.llm.set_join import SIMILARITY, similar_sets
from fundcast.llm.tables import written
from fundcast.llm.words import SPACED, SequenceHash, Words, mix, split_words, text_blocks

SHINGLE_WORDS = 5
#: The longest extension of a prefix that is tried.
MAX_SHARED = 8
#: Bytes of a shingle's hash besides its bucket: two different shingles of a bucket are taken for
#: one with a chance of 2**-40, at any size of the corpus.
_TOKEN_BYTES = 5


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text, hash) sorted by both, the size of each set and a
    fingerprint of its content. A text with fewer words than a shingle has one: all of them."""
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    starts, hashes = words.windows(SHINGLE_WORDS)
    owner = np.concatenate([np.searchsorted(words.first, starts, side="right") - 1, short])
    hashes = np.concatenate([hashes, SequenceHash(words.hashes).of(words.first[short], words.first[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    sizes = np.bincount(owner, minlength=len(counts))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return owner, hashes, sizes, mix(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64))


def shingle_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``print``: equal for documents with equal shingle sets."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            _, _, sizes, prints = _shingle_sets(split_words([(t or b"").lower() for t in texts], SPACED))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "n_shingles", "print"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(fingerprint, rows.selectExpr("doc_id", "0L as n_shingles", "0L as print").schema)


def _shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """A row for every distinct shingle set that can link with another one, as
    :func:`~fundcast.llm.set_join.similar_sets` takes it; ``id`` is the fingerprint."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # copies within a task are sent once
        for _, texts in text_blocks(batches):
            owner, hashes, sizes, prints = _shingle_sets(split_words([(t or b"").lower() for t in texts], SPACED))
            fresh = np.zeros(len(sizes), dtype=bool)
            for i, p in enumerate(prints.tolist()):
                if p not in sent:
                    sent.add(p)
                    fresh[i] = True
            owner, hashes = owner[fresh[owner]], hashes[fresh[owner]]
            order, slices = parts(bucket_of(hashes, buckets), buckets)
            rows = [(b, s.stop - s.start, low_bytes(hashes[order[s]], _TOKEN_BYTES), squeeze(prints[owner[order[s]]]), squeeze(sizes[owner[order[s]]].astype(np.int32))) for b, s in slices]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "items", "tokens", "prints", "sizes"])

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        bucket = rows[0]["bucket"]
        token = from_low_bytes(b"".join(r["tokens"] for r in rows), _TOKEN_BYTES)
        prints = np.concatenate([unsqueeze(r["prints"], r["items"], np.uint64) for r in rows])
        sizes = np.concatenate([unsqueeze(r["sizes"], r["items"], np.int32) for r in rows])
        del rows
        order = np.argsort(token)
        token = token[order]
        again = np.zeros(len(token) + 1, dtype=bool)
        again[1:-1] = token[1:] == token[:-1]
        order, token = order[again[1:] | again[:-1]], token[again[1:] | again[:-1]]
        by = np.lexsort((prints[order], token))
        order, token = order[by], token[by]
        own = prints[order]
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (own[1:] != own[:-1])
        order, token = order[new], token[new]
        _, at, n = np.unique(token, return_inverse=True, return_counts=True)
        rarity = n[at]
        order, token, rarity = order[rarity > 1], token[rarity > 1], np.minimum(rarity[rarity > 1], 2**31 - 1).astype(np.int32)
        own, sizes = prints[order], sizes[order]
        by = np.argsort(own)
        own, sizes, token, rarity = own[by], sizes[by], token[by], rarity[by]
        order, slices = parts(bucket_of(own, buckets), buckets)
        out = [(p, bucket, s.stop - s.start, low_bytes(token[order[s]], _TOKEN_BYTES), squeeze(own[order[s]]), squeeze(sizes[order[s]]), squeeze(rarity[order[s]])) for p, s in slices]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))], ["part", "bucket", "items", "tokens", "prints", "sizes", "rarity"])

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        token = np.concatenate([from_low_bytes(r["tokens"], _TOKEN_BYTES) | np.uint64(r["bucket"] << 8 * _TOKEN_BYTES) for r in rows])
        own, sizes, rarity = (np.concatenate([unsqueeze(r[c], r["items"], t) for r in rows]) for c, t in (("prints", np.uint64), ("sizes", np.int32), ("rarity", np.int32)))
        order = np.lexsort((token, rarity, own))
        token, own, sizes, rarity = token[order], own[order], sizes[order], rarity[order]
        first = np.flatnonzero(np.diff(own, prepend=own[:1] ^ np.uint64(1)))
        last = np.append(first[1:], len(own))
        n = sizes[first].astype(np.int64)
        # A partner shares at least this many; all others are in the prefix, rarest first.
        least = -(-SIMILARITY * n // 100)
        linkable = np.flatnonzero(last - first >= least)
        out = []
        for i in linkable.tolist():
            mine = slice(first[i], last[i])
            prefix, shared = _prefix(rarity[mine], int(last[i] - first[i] - least[i]))
            out.append((int(own[first[i]].view(np.int64)), int(n[i]), prefix, shared, token[mine].view(np.int64)))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())))], ["id", "n", "prefix", "shared", "tokens"])

    sent = docs.select("text").mapInArrow(send, "bucket int, items long, tokens binary, prints binary, sizes binary")
    counted = sent.groupBy("bucket").applyInArrow(count, "part int, bucket int, items long, tokens binary, prints binary, sizes binary, rarity binary")
    return counted.groupBy("part").applyInArrow(gather, "id long, n long, prefix int, shared int, tokens array<long>")


def _prefix(rarity: np.ndarray, spare: int) -> tuple[int, int]:
    """Prefix length and required shared shingles of a document with the least estimated cost.

    A prefix of ``spare + l`` shared shingles asks for ``l`` common ones. Its postings are read,
    and at most a ``1/l`` part of them are candidates, each of which costs a verification.
    """
    most = min(MAX_SHARED, len(rarity) - spare)
    postings = np.cumsum(rarity[: spare + most] - 1)[spare:]
    wanted = np.arange(1, most + 1)
    best = int(np.argmin(postings * (1 + len(rarity) / 16 / wanted)))
    return spare + best + 1, best + 1


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """A row for every row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links. Texts without words
    and null texts have no shingles and stand alone; copies link whatever their length, if they
    have a word. Only ``doc_id`` and ``text`` are read.
    """
    prints = written(shingle_fingerprints(docs), "fingerprints")
    total = prints.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    sets = written(_shared_shingles(docs, bucket_count(total, docs)), "shingle-sets")
    # Sets are named by their smallest document, so that components are, too.
    names = written(prints.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("name")), "names")
    a, b = (names.select(F.col("print").alias(x), F.col("name").alias(f"name_{x}")) for x in "ab")
    roots = connected_components(similar_sets(sets).join(a, "a").join(b, "b").select("name_a", "name_b"))
    groups = names.join(roots, F.col("name") == F.col("node"), "left").select("print", F.coalesce("root", "name").alias("group"))
    own = prints.join(groups, "print", "left")
    return own.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id"))
