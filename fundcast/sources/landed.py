"""Parsers of the landed vendor payloads: fund list, indicator history, policy rate and quotes.

Each takes the landed table as a DataFrame and returns a typed relation with our column
names. Nothing here drops or de-duplicates rows unless the payload's meaning requires it
(the rate series keeps one reading per month; a quote payload yields its first fund).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.dates import day_first_date, to_month
from fundcast.functions.numbers import nan_to_null
from fundcast.sources.versioned import VersionedTables

# A decimal number written with digits and an optional dot ("0.54", "1", ".5").
_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def read_fund_registry(fund_registry: DataFrame) -> DataFrame:
    """One row per listed fund item, values byte-for-byte as landed."""
    return fund_registry.select(
        "listing_id",
        F.col("symbol").alias("ticker"),
        F.col("segment_label").alias("segment"),
        F.col("type_label").alias("fund_type"),
        "mandate",
    )


def read_indicator_history(indicator_history: DataFrame) -> DataFrame:
    """One observation per landed history item: month from the date text, NaN as NULL.

    The month accepts an ISO date in the first ten characters or a whole ``yyyy-MM``; junk
    and impossible dates give NULL. Repeats and restatements are all kept.
    """
    return indicator_history.select(
        "item_id",
        "batch_id",
        F.col("symbol").alias("ticker"),
        to_month("reference_date", day_first=False).alias("month"),
        nan_to_null("dividend_yield_1m").alias("dy"),
        nan_to_null("price_to_nav").alias("pvp"),
        "fetched_at",
    )


def valid_rate_readings(rate_readings: DataFrame) -> DataFrame:
    """Readings with a real ``dd/MM/yyyy`` date and a plain decimal value, as (reading_id, month, rate)."""
    date = day_first_date("data")
    ok = date.isNotNull() & F.col("valor").isNotNull() & F.col("valor").rlike(_DECIMAL)
    return rate_readings.where(ok).select(
        "reading_id",
        F.trunc(date, "month").alias("month"),
        F.round(F.col("valor").cast("double") / 100, 6).alias("rate"),
    )


def read_rate_series(rate_readings: DataFrame) -> DataFrame:
    """Monthly policy rate as a fraction; within a month the highest reading_id wins."""
    return (
        valid_rate_readings(rate_readings)
        .groupBy("month")
        .agg(F.max_by("rate", "reading_id").alias("rate"))
    )


def read_fund_quotes(quote_payloads: DataFrame) -> DataFrame:
    """One quote row per payload with a non-empty fund list, from its first item.

    NULL text fields become '' and NULL numbers stay NULL; text is otherwise untouched.
    """
    first = F.try_element_at("fiis", F.lit(1))

    def text(field: str) -> Column:
        return F.coalesce(first[field], F.lit(""))

    return quote_payloads.where(F.size("fiis") > 0).select(
        "payload_id",
        "requested_symbol",
        "fetched_at",
        text("symbol").alias("ticker"),
        text("name").alias("name"),
        text("segment_label").alias("segment"),
        text("type_label").alias("fund_type"),
        first["dividend_yield_12m"].alias("dy_12m"),
        first["dividend_yield_1m"].alias("dy_1m"),
        first["price_to_nav"].alias("pvp"),
        first["price"].alias("price"),
        first["equity"].alias("equity"),
        first["total_investors"].alias("investors"),
    )


QUOTE_COLUMNS = [
    "ticker", "payload_id", "fetched_at", "name", "segment", "fund_type",
    "dy_12m", "dy_1m", "pvp", "price", "equity", "investors",
]


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The most recent quote per exact ticker (latest fetched_at, then highest payload_id).

    A plain aggregate, so each task reduces its rows before the shuffle: a fund quoted in
    millions of payloads sends one partial row per task, not all of its payloads.
    """
    rest = [c for c in QUOTE_COLUMNS if c != "ticker"]
    best = F.max_by(F.struct(*rest), F.struct("fetched_at", "payload_id"))
    return quotes.groupBy("ticker").agg(best.alias("q")).select("ticker", *[F.col("q")[c].alias(c) for c in rest])


def merge_latest_quotes(current: DataFrame | None, new_quotes: DataFrame) -> DataFrame:
    """Apply newer quotes on top of a current-quotes table; the same as reducing all payloads."""
    incoming = new_quotes.select(*QUOTE_COLUMNS)
    if current is None:
        return latest_quotes(incoming)
    return latest_quotes(current.select(*QUOTE_COLUMNS).unionByName(incoming))


def update_current_quotes(spark: SparkSession, new_quotes: DataFrame, table_path: str) -> DataFrame:
    """Merge quotes into the current-quotes table at ``table_path`` and return its new content.

    The merged table is written as a new version and then switched in."""
    store = VersionedTables(spark, table_path)
    return store.update(lambda current: {"quotes": merge_latest_quotes(current.get("quotes"), new_quotes)})["quotes"]
