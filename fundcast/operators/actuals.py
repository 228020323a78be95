"""Realised yields: yearly per-fund series, the watch-list archive and its month vectors.

Actuals keep every observation with a month and a yield in the year, zero and negative
yields included (they are facts, not model inputs). Values are rounded for display: the
yield to 6 places, the price ratio to 4 with 0 read as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions.dates import month_label
from fundcast.functions.numbers import zero_to_null

MONTH_VALUE = T.StructType([T.StructField("dy", T.DoubleType()), T.StructField("pvp", T.DoubleType())])
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("months", T.MapType(T.StringType(), MONTH_VALUE)),
        T.StructField("year", T.IntegerType()),
    ]
)


def clean_actuals(observations: DataFrame, *years: int) -> DataFrame:
    """Observations of the calendar years with a yield: (item_id, ticker, month, dy, pvp) rounded."""
    return observations.where(F.year("month").isin([int(y) for y in years]) & F.col("dy").isNotNull()).select(
        "item_id",
        "ticker",
        "month",
        F.round("dy", 6).alias("dy"),
        F.round(zero_to_null("pvp"), 4).alias("pvp"),
    )


def yearly_actuals(observations: DataFrame, year: int) -> DataFrame:
    """Per ticker: the number of kept rows and the rows as an ordered (month, dy, pvp) series.

    Ordered by month, dy, then pvp with NULL last; the sort key carries a NULL flag because
    struct ordering puts NULL fields first.
    """
    rows = clean_actuals(observations, year)
    keyed = F.struct(
        month_label("month").alias("m"), F.col("dy").alias("d"), F.col("pvp").isNull().alias("n"), F.col("pvp").alias("p")
    )
    series = F.transform(
        F.sort_array(F.collect_list(keyed)),
        lambda s: F.struct(s["m"].alias("month"), s["d"].alias("dy"), s["p"].alias("pvp")),
    )
    return rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("months"), series.alias("series"))


def watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct watch-list tickers with their first position."""
    return watchlist.groupBy("ticker").agg(F.min("position").alias("first_position"))


def select_watchlist(observations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Full history of the watch-list funds; a fund listed twice counts once."""
    return observations.join(watchlist_tickers(watchlist), "ticker", "inner").select(
        "ticker", "first_position", "item_id", "month", "dy", "pvp"
    )


def actuals_archive(observations: DataFrame, watchlist: DataFrame, years: list[int]) -> DataFrame:
    """One row per year and distinct watch-list ticker with a 'yyyy-MM' -> (dy, pvp) map.

    A repeated month keeps the row with the highest item_id. The month reduction is a plain
    aggregate on (year, ticker, month), so a fund with many snapshots is reduced map-side;
    the maps hold at most twelve entries.
    """
    tickers = watchlist_tickers(watchlist).select("ticker")
    year_df = observations.sparkSession.createDataFrame([(int(y),) for y in years], "year int")
    rows = clean_actuals(observations, *years).withColumn("year", F.year("month")).join(tickers, "ticker", "left_semi")
    per_month = rows.groupBy("year", "ticker", month_label("month").alias("m")).agg(
        F.max_by(F.struct("dy", "pvp"), "item_id").alias("v")
    )
    maps = per_month.groupBy("year", "ticker").agg(F.map_from_entries(F.collect_list(F.struct("m", "v"))).alias("months"))
    empty = F.create_map().cast(T.MapType(T.StringType(), MONTH_VALUE))
    return (
        tickers.crossJoin(F.broadcast(year_df))
        .join(maps, ["year", "ticker"], "left")
        .select(F.col("year").cast("int").alias("year"), "ticker", F.coalesce("months", empty).alias("months"))
    )


def write_actuals_archive(archive: DataFrame, path: str) -> None:
    """One JSON line per year and ticker in ``year=<y>`` folders; only the written years'
    folders are replaced."""
    (
        archive.repartitionByRange("year", "ticker")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .json(path)
    )


def read_actuals_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as (year, ticker, months) rows; filters on year prune folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(path).select("year", "ticker", "months")


def flatten_archive(archive: DataFrame, year: int) -> DataFrame:
    """One row per (ticker, month key) of the year's maps; empty maps give no row."""
    return (
        archive.where(F.col("year") == year)
        .select("ticker", F.explode("months").alias("m", "v"))
        .select(
            "ticker",
            F.try_to_date(F.concat("m", F.lit("-01")), "yyyy-MM-dd").alias("month"),
            F.col("v.dy").alias("dy"),
            F.col("v.pvp").alias("pvp"),
        )
    )


def monthly_vectors(archive: DataFrame, year: int) -> DataFrame:
    """Per ticker of the year: 12-slot January..December arrays of dy and pvp (NULL if absent)."""
    keys = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.format_string(f"{int(year):04d}-%02d", i))
    rows = archive.where(F.col("year") == year)
    return rows.select(
        "ticker",
        F.transform(keys, lambda k: F.try_element_at("months", k)["dy"]).alias("dy"),
        F.transform(keys, lambda k: F.try_element_at("months", k)["pvp"]).alias("pvp"),
    )


def segment_actuals(observations: DataFrame, snapshot: DataFrame, segment: str, year: int, tickers: list[str] | None = None) -> DataFrame:
    """History rows of one year of the snapshot funds whose segment is ``segment``."""
    funds = snapshot.where(F.col("segment") == segment).select("ticker")
    if tickers is not None:
        funds = funds.where(F.col("ticker").isin(list(tickers)))
    return clean_actuals(observations, year).join(funds, "ticker", "left_semi").select("ticker", "month", "dy", "pvp")
