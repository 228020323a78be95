"""Quality rules as a short-circuit cascade.

A document is kept if it breaks no rule, so the rules' order changes the cost and never the
verdict. Each rule's cost and rejection rate are measured on a sample, and rules run in the
order of rejections per second: most documents that fall do so at a cheap rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.words import SPACED, covered, split_words, text_blocks

#: Documents on which costs and rejection rates are measured.
SAMPLE_ROWS = 2000
_SPACES = b" \t\n\r\v\f"
_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())


class TextMeasures:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def n_words(self) -> int:
        """Runs of characters that are not ASCII spaces."""
        return len(self.data.split())

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.data.translate(None, _SPACES).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word runs that the text has at least twice, the first one included."""
        words = split_words([self.data], SPACED)
        starts, hashes = words.windows(5)
        _, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
        return int(covered(len(words.hashes), starts[n[at] > 1], 5).sum())

    @cached_property
    def n_letter_bytes(self) -> int:
        """Bytes of ASCII letters and of all characters beyond ASCII."""
        return len(self.data.translate(None, _NOT_LETTERS))

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


#: Rejects on whole counts only, so that no verdict hangs on rounding.
RULES = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
    Rule("symbols", lambda t: 100 * t.n_symbols > 10 * t.word_chars),
    Rule("repeated_lines", lambda t: 100 * t.n_dup_lines > 30 * t.n_lines),
    Rule("short_words", lambda t: t.word_chars < 2 * t.n_words),
    Rule("long_words", lambda t: t.word_chars > 20 * t.n_words),
    Rule("few_letters", lambda t: 2 * t.n_letter_bytes < t.word_chars),
)


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, measured on ``sample_rows`` documents; rules that
    reject nothing there come last, the cheapest first."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), dtype=np.int64)
        for _, texts in text_blocks(batches):
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += sum(rule.rejects(TextMeasures(t)) for t in texts)
                seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": np.arange(len(rules)), "seconds": seconds, "rejected": rejected})

    found = docs.select("text").limit(sample_rows).mapInArrow(measure, "rule long, seconds double, rejected long")
    cost = {r.rule: (-r.rejected / max(r.seconds, 1e-9), r.seconds) for r in found.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: cost.get(i, (0.0, 0.0)))]


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()) -> DataFrame:
    """All rows of ``docs`` with ``kept`` and, where asked for, the named measures.

    Rules of one document stop at the first that rejects it. A null text counts as empty.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    new = [*measures, "kept"]
    rows = docs.select(*[c for c in docs.columns if c.lower() not in new])
    ordered = cascade_order(rows, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            out: dict[str, list] = {name: [] for name in new}
            for data in texts:
                text = TextMeasures(data)
                out["kept"].append(not any(rule.rejects(text) for rule in ordered))
                for name in measures:
                    out[name].append(getattr(text, name))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(out[m], pa.int64()) for m in measures), pa.array(out["kept"], pa.bool_())], [*batch.schema.names, *new])

    schema = rows.select("*", *[F.lit(0).cast("long").alias(m) for m in measures], F.lit(True).alias("kept")).schema
    return rows.mapInArrow(judge, schema)
