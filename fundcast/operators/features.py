"""Training scope, lag features, labelled samples and the per-group decisions made on them.

Groups are (segment, variant). There are only a handful of segments, so nothing here windows
by segment: group-level facts (feature choice, the split cut, sample counts) are computed as
aggregates and joined back, and positions within a group come from ``shift_within``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.operators.ordered import Shift, shift_within
from fundcast.operators.panel import exclude_period

GROUP = ["segment", "variant"]
LAGS = ["dy_lag1", "dy_lag2", "dy_lag3"]


def is_complete():
    """Three yield lags and the target are present."""
    return F.col("dy_lag1").isNotNull() & F.col("dy_lag2").isNotNull() & F.col("dy_lag3").isNotNull() & F.col("dy_target").isNotNull()


SEQ = "_seq"

_LAG_SHIFTS = [
    Shift("dy_lag1", "dy", 1),
    Shift("dy_lag2", "dy", 2),
    Shift("dy_lag3", "dy", 3),
    Shift("pvp_lag1", "pvp", 1),
    Shift("dy_target", "dy", -1),
]

SEGMENT_LAG_COLUMNS = [
    "variant", "segment", "ticker", "month", "fund_type", "dy", "pvp", "rate",
    "dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1", "dy_target",
]
FUND_LAG_COLUMNS = [
    "ticker", "month", "segment", "fund_type", "dy", "pvp", "rate",
    "dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1", "dy_target",
]


def scope_training_panel(curated: DataFrame, rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Modelled fund types, minus excluded segments, in segments with enough funds.

    The exclusion is an anti join, so rows with a NULL segment survive it; a NULL segment
    never counts as a segment with enough funds.
    """
    typed = curated.where(F.col("fund_type").isin(list(settings.fund_types)))
    excluded = rules.where(F.col("excluded")).select("segment").distinct()
    kept = typed.join(F.broadcast(excluded), "segment", "left_anti")
    big = (
        kept.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count_distinct("ticker").alias("_funds"))
        .where(F.col("_funds") >= settings.min_segment_funds)
        .select("segment")
    )
    return kept.join(big, "segment", "left_semi").select(*curated.columns)


def segment_lag_features(scoped: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lags and next-row target per (variant, segment, ticker), both variants stacked.

    The 'ex_period' copy drops the shock months before lags are taken, so its lags skip
    them. Lags count rows, not calendar months. Carries ``_seq``, the row order.
    """
    full = scoped.withColumn("variant", F.lit(settings.full_variant))
    ex = exclude_period(scoped, settings.shock_start, settings.shock_end).withColumn("variant", F.lit(settings.ex_variant))
    both = full.unionByName(ex)
    return shift_within(
        both,
        keys=["variant", "segment", "ticker"],
        order=["month", "dy", "pvp", "fund_type", "rate"],
        shifts=_LAG_SHIFTS,
        sequence=SEQ,
    ).select(*SEGMENT_LAG_COLUMNS, SEQ)


def segment_history(scoped: DataFrame) -> DataFrame:
    """The full-period lag features with ``target_month``, the month that the target comes from."""
    return shift_within(
        scoped,
        keys=["segment", "ticker"],
        order=["month", "dy", "pvp", "fund_type", "rate"],
        shifts=[*_LAG_SHIFTS, Shift("target_month", "month", -1)],
        sequence=SEQ,
    )


def fund_lag_features(scoped: DataFrame) -> DataFrame:
    """Lags and next-row target per ticker across segments (full period). Carries ``_seq``."""
    return shift_within(
        scoped,
        keys=["ticker"],
        order=["month", "dy", "pvp", "segment", "fund_type", "rate"],
        shifts=_LAG_SHIFTS,
        sequence=SEQ,
    ).select(*FUND_LAG_COLUMNS, SEQ)


def complete_samples(lags: DataFrame) -> DataFrame:
    """Rows with three yield lags and a target; pvp_lag1 and rate may be NULL."""
    return lags.where(is_complete())


def sample_counts(segment_lags: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Complete samples per (segment, variant) present in the lags, and whether it is enough."""
    return segment_lags.groupBy("segment", "variant").agg(
        F.count(F.when(is_complete(), F.lit(1))).alias("samples")
    ).select("segment", "variant", "samples", (F.col("samples") >= settings.min_group_samples).alias("kept"))


def training_samples(segment_lags: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Complete samples of groups with at least ``min_group_samples`` of them."""
    kept = sample_counts(segment_lags, settings).where("kept").select("segment", "variant")
    return complete_samples(segment_lags).join(F.broadcast(kept), ["segment", "variant"], "left_semi")


def latest_snapshot(fund_lags: DataFrame) -> DataFrame:
    """Per fund, the last non-NULL value of each column among complete samples.

    One aggregate: ``max_by(c, seq)`` over the rows where ``c`` is non-NULL, so columns may
    come from different months. Partial aggregation keeps a hot fund cheap.
    """
    cols = ["dy", "dy_lag1", "pvp_lag1", "dy_lag2", "dy_lag3", "segment", "fund_type"]
    samples = complete_samples(fund_lags)
    return samples.groupBy("ticker").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(c) for c in cols]
    )


def yield_stats(segment_lags: DataFrame, rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per fund of a normalised segment: mean and sample deviation of dy (1 if NULL or 0)."""
    normalized = rules.where(F.col("normalized")).select("segment").distinct()
    rows = complete_samples(segment_lags.where(F.col("variant") == settings.full_variant)).join(
        F.broadcast(normalized), "segment", "left_semi"
    )
    std = F.stddev_samp("dy")
    return rows.groupBy("ticker").agg(
        F.avg("dy").alias("dy_mean"),
        F.coalesce(F.when(std != 0, std), F.lit(1.0)).alias("dy_std"),
    )


STANDARDIZED = [*LAGS, "dy_target"]


def standardized(rows: DataFrame, by: list[str]) -> DataFrame:
    """Adds each fund's yield statistics over the train rows of its ``by`` group, ``dy_mean`` and
    ``dy_std``, and ``z_<column>`` for the lags and the target.

    A missing or zero deviation counts as 1, and a fund without train rows has mean 0 and
    deviation 1, so test rows never influence the statistics.
    """
    std = F.stddev_samp("dy")
    stats = rows.where("split = 'train'").groupBy(*by, "ticker").agg(F.avg("dy").alias("dy_mean"), F.coalesce(F.when(std != 0, std), F.lit(1.0)).alias("dy_std"))
    known = rows.join(stats, [*by, "ticker"], "left").fillna({"dy_mean": 0.0, "dy_std": 1.0})
    return known.withColumns({f"z_{c}": (F.col(c) - F.col("dy_mean")) / F.col("dy_std") for c in STANDARDIZED})


def use_standardized(rows: DataFrame) -> DataFrame:
    """The same rows with the standardised values in place of the raw ones; the raw target stays
    as ``raw_target``."""
    return rows.withColumns({"raw_target": F.col("dy_target"), **{c: F.col(f"z_{c}") for c in STANDARDIZED}})


def raw_scale(column: str) -> Column:
    """A standardised value turned back into a yield."""
    return F.col(column) * F.col("dy_std") + F.col("dy_mean")


def select_features(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per group: the three lags, then pvp_lag1 and rate when more than ``min_fill`` filled;
    fund_type as a category when the group has more than one."""
    n = F.count(F.lit(1))
    agg = samples.groupBy("segment", "variant").agg(
        n.alias("_n"),
        F.count("pvp_lag1").alias("_pvp"),
        F.count("rate").alias("_rate"),
        F.count_distinct("fund_type").alias("_types"),
    )
    fill = settings.min_fill
    num = F.array_compact(
        F.array(
            *[F.lit(c) for c in LAGS],
            F.when(F.col("_pvp") > fill * F.col("_n"), F.lit("pvp_lag1")),
            F.when(F.col("_rate") > fill * F.col("_n"), F.lit("rate")),
        )
    )
    cat = F.when(F.col("_types") > 1, F.array(F.lit("fund_type"))).otherwise(F.array().cast("array<string>"))
    return agg.select("segment", "variant", num.alias("num_cols"), cat.alias("cat_cols"))


def split_cuts(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per group: the interpolated ``split_quantile`` of row dates as a day number.

    ``percentile`` keeps one counter per distinct value, and row dates are months, so its
    state stays a few hundred entries whatever the group size.
    """
    return samples.groupBy("segment", "variant").agg(
        F.percentile(F.unix_date("month").cast("double"), F.lit(settings.split_quantile)).alias("cut_day")
    )


def temporal_split(samples: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Samples with ``split`` = 'train' (month before the cut) or 'test'."""
    cuts = split_cuts(samples, settings)
    return samples.join(F.broadcast(cuts), ["segment", "variant"], "inner").withColumn(
        "split", F.when(F.unix_date("month") < F.col("cut_day"), F.lit("train")).otherwise(F.lit("test"))
    )


def split_report(split: DataFrame) -> DataFrame:
    return split.groupBy("segment", "variant").agg(
        F.first("cut_day").alias("cut_day"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    )


def add_positions(split: DataFrame) -> DataFrame:
    """Adds ``_pos``: 0-based position among the train (or test) rows of the group, ordered by
    ticker, month, dy, pvp, fund_type (NULLs last), then the original row order."""
    return shift_within(
        split,
        keys=["segment", "variant", "split"],
        order=["ticker", "month", "dy", "pvp", "fund_type", SEQ],
        shifts=[],
        position="_pos",
    )


def fold_bounds(positions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per group with enough train rows and fold i: test positions [start, end]."""
    k = settings.cv_folds
    counts = positions.groupBy("segment", "variant").agg(F.count(F.lit(1)).alias("_n"))
    s = F.floor(F.col("_n") / (k + 1))
    return (
        counts.where(F.col("_n") >= settings.cv_min_rows)
        .select("segment", "variant", "_n", s.alias("_s"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
        .withColumn("start", F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_s"))
        .withColumn("end", F.col("start") + F.col("_s") - 1)
    )


def expanding_folds(positions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per group and fold: sizes, and ticker and month of the first and last test row."""
    bounds = fold_bounds(positions, settings)
    edge_pos = bounds.select("segment", "variant", "fold", F.explode(F.array("start", "end")).alias("_pos"))
    edges = positions.select("segment", "variant", "_pos", "ticker", "month").join(
        F.broadcast(edge_pos), ["segment", "variant", "_pos"], "inner"
    )
    firsts = edges.groupBy("segment", "variant", "fold").agg(
        F.min_by("ticker", "_pos").alias("first_test_ticker"),
        F.min_by("month", "_pos").alias("first_test_month"),
        F.max_by("ticker", "_pos").alias("last_test_ticker"),
        F.max_by("month", "_pos").alias("last_test_month"),
    )
    return bounds.join(firsts, ["segment", "variant", "fold"], "left").select(
        "segment",
        "variant",
        F.col("fold").cast("int").alias("fold"),
        F.col("start").cast("long").alias("train_rows"),
        F.col("_s").cast("long").alias("test_rows"),
        "first_test_ticker",
        "first_test_month",
        "last_test_ticker",
        "last_test_month",
    )
