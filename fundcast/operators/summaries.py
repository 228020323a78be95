"""Size and composition reports of a panel. All counts are exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def panel_summary(panel: DataFrame) -> DataFrame:
    """One row: rows, funds, segments, first and last month, mean dy and mean pvp."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("funds"),
        F.count_distinct("segment").alias("segments"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.avg("dy").alias("mean_dy"),
        F.avg("pvp").alias("mean_pvp"),
    )


def funds_by(panel: DataFrame, *labels: str, types: Sequence[str] | None = None) -> DataFrame:
    """Distinct funds per exact label (or label pair), NULL labels left out, largest first.

    A fund listed under two labels counts in both. ``types`` keeps only rows whose fund
    type is listed.
    """
    df = panel
    if types is not None:
        df = df.where(F.col("fund_type").isin(list(types)))
    for c in labels:
        df = df.where(F.col(c).isNotNull())
    return (
        df.groupBy(*labels)
        .agg(F.count_distinct("ticker").alias("funds"))
        .orderBy(F.desc("funds"), *[F.asc(c) for c in labels])
    )


def segment_profile(panel: DataFrame) -> DataFrame:
    """Per segment: distinct funds and the sorted distinct fund types present."""
    return panel.groupBy("segment").agg(
        F.count_distinct("ticker").alias("funds"),
        F.sort_array(F.collect_set("fund_type")).alias("fund_types"),
    )
