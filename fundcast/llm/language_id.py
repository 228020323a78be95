"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the hashed 1- to 3-grams of every labelled text in the tasks that read them and
adds the counts up in Spark. The log-probabilities form one matrix of fixed height, which is
broadcast; scoring adds the matrix rows of a batch's n-grams up with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.words import text_blocks

#: Hash slots of the n-grams; a power of two.
SLOTS = 1 << 14
#: The model is broadcast; more labels than this are refused rather than sent.
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
_SMOOTHING = 0.1
_SEGMENT = 1 << 16
_PLAIN = np.array([c if chr(c).isalpha() else 0x20 for c in range(128)], dtype=np.uint32)


def _slots(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashed n-grams of texts, piece by piece: slots of shape (3, positions), where each text's
    positions begin in the piece, and the number of the first text. Case, digits, spaces and
    ASCII signs do not count; n-grams do not reach into the next text."""
    lowered = [t.lower() + "  " for t in texts]
    codes = np.frombuffer("".join([*lowered, "  "]).encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
    starts = np.cumsum([0, *map(len, lowered)])
    for a in range(0, starts[-1], _SEGMENT):
        b = min(a + _SEGMENT, starts[-1])
        one = codes[a:b] * np.uint32(0x9E3779B1)
        two = (one ^ codes[a + 1 : b + 1]) * np.uint32(0x85EBCA77)
        three = (two ^ codes[a + 2 : b + 2]) * np.uint32(0xC2B2AE3D)
        first = int(np.searchsorted(starts, a, side="right")) - 1
        inside = starts[first + 1 : np.searchsorted(starts, b)]
        yield np.stack([one, two, three]) >> np.uint32(32 - SLOTS.bit_length() + 1), np.concatenate([[a], inside]) - a, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task: the texts (slot -1) and the n-grams of every slot."""
    counts: dict[str, np.ndarray] = {}
    for batch, texts in text_blocks(batches):
        by_language: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            by_language.setdefault(lang, []).append(text.decode())
        for lang, own in by_language.items():
            total = counts.setdefault(lang, np.zeros(SLOTS + 1, dtype=np.int64))
            total[SLOTS] += len(own)
            for slots, _, _ in _slots(own):
                total[:SLOTS] += np.bincount(slots.ravel(), minlength=SLOTS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "slot": used.astype(np.int32), "n": total[used]})


@dataclass
class LanguageModel:
    """Languages in order, and log-probabilities: a row for each slot, the last one the priors."""

    languages: list[str]
    weights: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` whose ``text`` and ``lang`` are not null."""
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    # One row per language and used slot: at most MAX_LANGUAGES * (SLOTS + 1) rows come back.
    if counts.where(F.col("slot") == SLOTS).count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct languages")
    table = counts.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    at = {lang: i for i, lang in enumerate(languages)}
    seen = np.zeros((SLOTS + 1, len(languages)))
    seen[table.column("slot").to_numpy(), [at[x] for x in table.column("lang").to_pylist()]] = table.column("n").to_numpy()
    grams, texts = seen[:SLOTS] + _SMOOTHING, seen[SLOTS:]
    return LanguageModel(languages, np.log(np.vstack([grams / grams.sum(axis=0), texts / max(1, texts.sum())])))


def _scores(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in each language, and in no language: there its characters are as
    likely as in the best one, but its pairs and triples fall evenly on all slots."""
    out = np.repeat(weights[SLOTS:], len(texts), axis=0)
    lone, sizes = out.copy(), np.zeros(len(texts))
    for slots, bounds, first in _slots(texts):
        own = slice(first, first + len(bounds))
        singles = weights[slots[0]]
        lone[own] += np.add.reduceat(singles, bounds, axis=0)
        out[own] += np.add.reduceat(singles + weights[slots[1]] + weights[slots[2]], bounds, axis=0)
        sizes[own] += np.diff(bounds, append=slots.shape[1])
    best = out.argmax(axis=1)
    return out, lone[np.arange(len(texts)), best] - 2 * np.log(3 * SLOTS) * sizes


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score``: its probability among all
    languages and text of none, so that random letters and unknown scripts score near 0.

    Only ``text`` is looked at. A null text, one without any letter, and every text when the
    model knows no language, is ``und`` with score 0. Equal scores go to the first language in
    alphabetical order. Columns of ``docs`` with the names of the new ones are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        for batch, raw in text_blocks(batches):
            texts = [(t or b"").decode() for t in raw]
            has_letter = np.fromiter((any(map(str.isalpha, t)) for t in texts), dtype=bool, count=len(texts))
            labels, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if languages and has_letter.any():
                logs, none = _scores(texts, weights)
                best, top = logs.argmax(axis=1), logs.max(axis=1)
                # Kept above zero where the text is long and far from every language.
                others = np.exp(np.minimum(none - top, 700))
                score = np.where(has_letter, 1 / (np.exp(logs - top[:, None]).sum(axis=1) + others), 0.0)
                labels = [languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)]
            columns = [batch.column(i) for i, c in enumerate(batch.schema.names) if c != "__text"]
            names = [c for c in batch.schema.names if c != "__text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(labels, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    rows = docs.select(*kept)
    return rows.mapInArrow(predict, rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
