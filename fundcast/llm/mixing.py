"""Mixing sources to target weights along a curriculum.

A source's weight may change while training runs. Its schedule is a straight line whose
integral over the run is the source's target, so cumulative demand is a quadratic in time, and
the time at which a document's words are due is the inverse of that quadratic. Sorting by this
position gives the training order. Everything is SQL on aggregates: no source is ever in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.llm.tables import written

#: A document is used at most so many times.
MAX_REPEATS = 3
#: Words of one source that one task puts in order.
SLICE_WORDS = 1_000_000

WORDS = r"[^\x20\x09-\x0D]+"


def size_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the words of the text, 0 for a null text."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Words to take from every source, as ``(source, weight, slope, source_size, target)``.

    ``weights`` has ``(source, weight, slope)``. All words together are shared out by weight; a
    source gives ``MAX_REPEATS`` times its size at most, and what is over goes to the others by
    weight until no source is above. Each round fixes the sources that are above and needs one
    aggregate over one row per source. A source without words has target 0.
    """
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"))
    table = written(rows.selectExpr("s.source", "weight", "slope", "source_size", f"cast({MAX_REPEATS} * source_size as double) as most"), "sources")
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    level, fixed = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        n, taken, weight = table.agg(F.count_if(full), F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == fixed or not weight:
            break
        level, fixed = (total - taken) / weight, n
    return table.select("source", "weight", "slope", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _due(share: Column, slope: Column) -> Column:
    """Time in [0, 1] by which a source has given ``share`` of its target, when its weight runs
    from ``1 - slope`` to ``1 + slope`` of its mean: the root of (1 - slope) t + slope t**2."""
    rest = 1 - slope
    return F.least(F.lit(1.0), 2 * share / F.greatest(F.lit(1e-12), rest + F.sqrt(rest * rest + 4 * slope * share)))


def mix_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Assign training positions to the documents of a mix.

    ``sizes`` has ``(doc_id, source, size)``, ``weights`` a row ``(source, weight, slope)`` for
    every source, with slopes in [-1, 1]: a source with a positive slope comes more often late in
    training. Adds ``source_size``, ``target`` (words to take from the source), ``taken`` (words
    taken from the document, repeats counted) and ``positions`` (times in [0, 1] at which it is
    due, one for each use), and sorts by the first position.

    A source is gone through in a fixed random order, as often as its target asks; the last use
    is cut where the target is reached, so taken words add up to the rounded target. Null is a
    source like any other. Documents without words are not taken. Rows that repeat count each.
    """
    targets = written(source_targets(sizes, weights), "targets")
    # Cumulative sizes in two steps, so that a source of any size is ordered in slices.
    slices = F.ceil((F.col("source_size") + 1) / SLICE_WORDS)
    rows = (
        sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select("d.doc_id", "d.source", "d.size", "t.source_size", "t.target", "t.slope", F.xxhash64("d.doc_id", F.lit("order")).alias("h"))
        .withColumn("slice", F.pmod("h", slices))
    )
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "slice").agg(F.sum("size").alias("n")).select("source", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "slice").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("r")
        .join(offsets.alias("o"), F.expr("r.source <=> o.source and r.slice = o.slice"))
        .select("r.*", (F.col("ahead") + F.col("offset")).alias("at"))
    )
    goal = F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    starts = F.filter(F.transform(passes, lambda k: k * F.col("source_size") + F.col("at")), lambda a: (a < goal) & (F.col("size") > 0))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda n, a: n + F.least(F.col("size"), goal - a))
    positions = F.transform(starts, lambda a: _due(a / F.col("target"), F.col("slope")))
    return (
        placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"))
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def training_order(mixed: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of a mix in training order: a row for each use of a document.

    Adds ``position``, ``pass`` (0 for a document's first use) and ``words`` (how many it gives,
    counted from its start: less than it has where its source's target ends). Rows are
    range-partitioned and sorted by position; documents that the mix does not take are left out.
    """
    new = ("position", "pass", "words")
    uses = mixed.select("doc_id", "size", "taken", F.posexplode("positions").alias("pass", "position"))
    uses = uses.select("doc_id", "position", "pass", F.least(F.col("size"), F.col("taken") - F.col("pass") * F.col("size")).alias("words"))
    return docs.select(*[c for c in docs.columns if c.lower() not in new]).join(uses, "doc_id").orderBy("position", "doc_id", "pass")


def ranked_weights(sizes: DataFrame, cycle: tuple[float, ...], slopes: tuple[float, ...]) -> DataFrame:
    """Weights and slopes that repeat in the order of the source names (by code point, null last).

    The window runs over one row per source, after all documents are aggregated.
    """
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (at % len(values) + 1).cast("int"))
    return sizes.select("source").distinct().select("source", pick(cycle).alias("weight"), pick(slopes).alias("slope"))
