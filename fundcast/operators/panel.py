"""Building the fund-by-month panel from the parsed registry, history and rate series.

Order matters and follows the modelling rules: period filter, registry join, rate look-up,
positive-yield filter, drop of unclassified rows, then the minimum-history rule counted on
what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.functions.text import has_text
from fundcast.sources.tables import PANEL_COLUMNS


def nulls_last_key(*cols: str) -> Column:
    """A struct that orders rows like ``ORDER BY cols ASC NULLS LAST`` under min/max."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def drop_invalid_funds(registry: DataFrame) -> DataFrame:
    """Keep listings with a ticker that has a non-blank character and a non-empty segment.

    The segment is not trimmed: a segment of only spaces is kept.
    """
    return registry.where(has_text(F.col("ticker")) & F.col("segment").isNotNull() & (F.col("segment") != ""))


def filter_period(df: DataFrame, start: str, end: str, column: str = "month") -> DataFrame:
    """Inclusive month range; NULL months are dropped."""
    return df.where(F.col(column).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def exclude_period(df: DataFrame, start: str, end: str, column: str = "month") -> DataFrame:
    """Remove an inclusive month range; rows with no month stay."""
    m = F.col(column)
    return df.where(m.isNull() | ~m.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def attach_registry(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join on exact ticker: k listings give k rows, no listing gives NULL labels.

    The registry has one row per listing, so the planner broadcasts it when its runtime size
    allows and shuffles both sides otherwise.
    """
    reg = registry.select("ticker", "listing_id", "segment", "fund_type")
    return observations.join(reg, "ticker", "left")


def attach_rate(df: DataFrame, rates: DataFrame, name: str = "rate") -> DataFrame:
    """Rate of exactly the row's month (NULL when missing); replaces an existing column.

    A rate series holds at most one row per calendar month, so it is broadcast.
    """
    base = df.drop(name) if name in df.columns else df
    return base.join(F.broadcast(rates.select("month", F.col("rate").alias(name))), "month", "left")


def keep_positive_yield(df: DataFrame) -> DataFrame:
    """Drop NULL, zero and negative yields (NaN is already NULL). Outliers stay."""
    return df.where(F.col("dy") > 0)


def history_months(df: DataFrame) -> DataFrame:
    """Distinct non-NULL months per ticker.

    Planned as a two-level aggregate on (ticker, month) then ticker, so a fund with many
    snapshots per month is reduced map-side before any shuffle.
    """
    return df.groupBy("ticker").agg(F.count_distinct("month").alias("distinct_months"))


def min_history_report(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per ticker: distinct months and whether it passes the history rule.

    The bar is ``min_history_months``, or ``fallback_history_months`` only when no ticker
    reaches the main bar. The bar comes from a one-row aggregate joined to every ticker.
    """
    months = history_months(df)
    bar = months.agg(
        F.when(F.max("distinct_months") >= settings.min_history_months, F.lit(settings.min_history_months))
        .otherwise(F.lit(settings.fallback_history_months))
        .alias("_bar")
    )
    return months.crossJoin(F.broadcast(bar)).select(
        "ticker", "distinct_months", (F.col("distinct_months") >= F.col("_bar")).alias("kept")
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Meant for tables with one row per fund or per group, which are small in practice but
    have no fixed bound; counting them first keeps a broadcast from ever growing with the
    data. Callers pass a materialised table so the count is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_min_history(df: DataFrame, settings: Settings = DEFAULT, report: DataFrame | None = None) -> DataFrame:
    """Rows of tickers that pass the history rule; ``report`` may be a precomputed
    (materialised) ``min_history_report`` of ``df``."""
    given = report is not None
    kept = (report if given else min_history_report(df, settings)).where("kept").select("ticker")
    if given:
        kept = broadcast_if_small(kept, settings.broadcast_max_rows)
    return df.join(kept, "ticker", "left_semi")


def panel_candidates(observations: DataFrame, registry: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Panel rows before the history rule: period, registry, rate, positive yield, segment."""
    obs = filter_period(observations.select("ticker", "month", "dy", "pvp"), settings.period_start, settings.period_end)
    joined = attach_registry(obs, registry)
    with_rate = attach_rate(joined, rates)
    return keep_positive_yield(with_rate).where(F.col("segment").isNotNull())


def build_panel(
    observations: DataFrame, registry: DataFrame, rates: DataFrame, settings: Settings = DEFAULT, report: DataFrame | None = None
) -> DataFrame:
    """The fund-by-month panel: candidates that pass the history rule, seven columns.

    ``registry`` is the valid registry (after ``drop_invalid_funds``). Repeated fund-months
    stay. With ``report`` (the materialised per-ticker history report of the candidates) the
    history is read once more for the panel and the kept tickers are broadcast when few;
    without it the plan also recomputes the report.
    """
    candidates = panel_candidates(observations, registry, rates, settings)
    return filter_min_history(candidates, settings, report).select(*PANEL_COLUMNS)


def preview_panel(panel: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows by ticker and month, ties by dy, pvp, segment, fund_type; NULLs last.

    ``orderBy(...).limit(n)`` is planned as a per-partition top-n followed by a merge of
    ``n`` rows per partition, not a full sort.
    """
    order = ["ticker", "month", "dy", "pvp", "segment", "fund_type"]
    return panel.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
