"""Declared schemas of the landed tables and a reader that applies them.

Every landed table is one Parquet dataset named ``<table>.parquet`` under a folder. Reading
with a declared schema keeps the plan stable when a file is missing a nullable column and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_QUOTE_ITEM = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("segment_label", T.StringType()),
        T.StructField("type_label", T.StringType()),
        T.StructField("dividend_yield_12m", T.DoubleType()),
        T.StructField("dividend_yield_1m", T.DoubleType()),
        T.StructField("price_to_nav", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("equity", T.DoubleType()),
        T.StructField("total_investors", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "indicator_history": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("reference_date", T.StringType()),
            T.StructField("dividend_yield_1m", T.DoubleType()),
            T.StructField("price_to_nav", T.DoubleType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "fund_registry": T.StructType(
        [
            T.StructField("listing_id", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("segment_label", T.StringType()),
            T.StructField("type_label", T.StringType()),
            T.StructField("mandate", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "rate_readings": T.StructType(
        [
            T.StructField("reading_id", T.LongType()),
            T.StructField("data", T.StringType()),
            T.StructField("valor", T.StringType()),
        ]
    ),
    "quote_payloads": T.StructType(
        [
            T.StructField("payload_id", T.LongType()),
            T.StructField("requested_symbol", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("fiis", T.ArrayType(_QUOTE_ITEM)),
        ]
    ),
    "forecast_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("segment", T.StringType()),
            T.StructField("dy_lag1", T.DoubleType()),
            T.StructField("dy_lag2", T.DoubleType()),
            T.StructField("dy_lag3", T.DoubleType()),
            T.StructField("pvp", T.DoubleType()),
            T.StructField("fund_type", T.StringType()),
            T.StructField("reference_date", T.DateType()),
            T.StructField("exclude_period", T.BooleanType()),
            T.StructField("algorithm", T.StringType()),
            T.StructField("horizon", T.IntegerType()),
        ]
    ),
    "label_overrides": T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("segment", T.StringType()),
            T.StructField("fund_type", T.StringType()),
        ]
    ),
    "label_synonyms": T.StructType(
        [
            T.StructField("field", T.StringType()),
            T.StructField("raw", T.StringType()),
            T.StructField("canonical", T.StringType()),
        ]
    ),
    "segment_rules": T.StructType(
        [
            T.StructField("segment", T.StringType()),
            T.StructField("macro", T.StringType()),
            T.StructField("normalized", T.BooleanType()),
            T.StructField("excluded", T.BooleanType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "denied_funds": T.StructType(
        [T.StructField("ticker", T.StringType()), T.StructField("note", T.StringType())]
    ),
    "watchlist_entries": T.StructType(
        [T.StructField("position", T.LongType()), T.StructField("ticker", T.StringType())]
    ),
}

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("fund_type", T.StringType()),
        T.StructField("dy", T.DoubleType()),
        T.StructField("pvp", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
    ]
)
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Landed:
    """The landed tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def indicator_history(self) -> DataFrame:
        return self.table("indicator_history")

    @property
    def fund_registry(self) -> DataFrame:
        return self.table("fund_registry")

    @property
    def rate_readings(self) -> DataFrame:
        return self.table("rate_readings")

    @property
    def quote_payloads(self) -> DataFrame:
        return self.table("quote_payloads")

    @property
    def forecast_requests(self) -> DataFrame:
        return self.table("forecast_requests")

    @property
    def label_overrides(self) -> DataFrame:
        return self.table("label_overrides")

    @property
    def label_synonyms(self) -> DataFrame:
        return self.table("label_synonyms")

    @property
    def segment_rules(self) -> DataFrame:
        return self.table("segment_rules")

    @property
    def denied_funds(self) -> DataFrame:
        return self.table("denied_funds")

    @property
    def watchlist_entries(self) -> DataFrame:
        return self.table("watchlist_entries")
