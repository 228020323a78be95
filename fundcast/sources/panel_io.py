"""Persisting and loading the panel as Parquet (the working format) or delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions.numbers import nan_to_null
from fundcast.sources.tables import PANEL_COLUMNS, PANEL_SCHEMA


def _sorted_for_write(panel: DataFrame) -> DataFrame:
    # Range partitioning on (ticker, month) keeps each output file a contiguous, sorted slice,
    # and cuts a fund with many rows across several files.
    order = [F.col("ticker").asc_nulls_last(), F.col("month").asc_nulls_last()]
    return panel.select(*PANEL_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the seven panel columns ordered by ticker then month, replacing the folder."""
    _sorted_for_write(panel).write.mode("overwrite").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Delimited text with a header; months as ``yyyy-MM-dd``."""
    out = panel.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "month" else F.col(c) for c in PANEL_COLUMNS])
    (
        _sorted_for_write(out)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PANEL_COLUMNS])


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a panel saved as delimited text with a header.

    Every field is read as text and converted here: a month that is not a ``yyyy-MM-dd``
    date becomes NULL (the row stays); 'NaN', empty or unparseable numbers become NULL;
    empty text becomes NULL.
    """
    raw = (
        spark.read.schema(_TEXT_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

    def number(c: str):
        return nan_to_null(F.expr(f"try_cast(`{c}` AS DOUBLE)"))

    m = F.col("month")
    return raw.select(
        F.when(m.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(m, "yyyy-MM-dd")).alias("month"),
        F.when(F.col("ticker") != "", F.col("ticker")).alias("ticker"),
        F.when(F.col("segment") != "", F.col("segment")).alias("segment"),
        F.when(F.col("fund_type") != "", F.col("fund_type")).alias("fund_type"),
        number("dy").alias("dy"),
        number("pvp").alias("pvp"),
        number("rate").alias("rate"),
    )
