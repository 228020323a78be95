"""Curation of the built panel: deny list, untyped rows, manual overrides and label synonyms.

Order (and so the result) follows the curation rules: denied funds first, then rows without
a fund type, then overrides, then one pass of exact-match synonyms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions.text import has_text
from fundcast.operators.panel import nulls_last_key


def exclude_tickers(df: DataFrame, denied: DataFrame) -> DataFrame:
    """Remove rows whose ticker is on the deny list (exact match). The list is fixed-size."""
    return df.join(F.broadcast(denied.select("ticker").distinct()), "ticker", "left_anti")


def drop_untyped(df: DataFrame) -> DataFrame:
    """Remove rows whose fund type is NULL or only white space."""
    return df.where(has_text(F.col("fund_type")))


def apply_overrides(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every row of an overridden fund takes the override's segment and fund type."""
    cols = df.columns
    o = overrides.select(
        "ticker",
        F.col("segment").alias("_o_segment"),
        F.col("fund_type").alias("_o_fund_type"),
        F.lit(True).alias("_o_hit"),
    )
    joined = df.join(o, "ticker", "left")
    hit = F.col("_o_hit").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col("_o_segment")).otherwise(F.col("segment")).alias("segment")
            if c == "segment"
            else F.when(hit, F.col("_o_fund_type")).otherwise(F.col("fund_type")).alias("fund_type")
            if c == "fund_type"
            else F.col(c)
            for c in cols
        ]
    )


def _synonyms_for(synonyms: DataFrame, field: str, alias: str) -> DataFrame:
    # Rows equal in (field, raw) are copies, so one canonical value per raw label.
    return (
        synonyms.where(F.col("field") == field)
        .groupBy("raw")
        .agg(F.min("canonical").alias(alias))
    )


def standardize_labels(df: DataFrame, synonyms: DataFrame) -> DataFrame:
    """One pass of exact-match label mapping for segment and fund type; others pass through."""
    cols = df.columns
    seg = _synonyms_for(synonyms, "segment", "_seg_canon").withColumnRenamed("raw", "_seg_raw")
    typ = _synonyms_for(synonyms, "fund_type", "_typ_canon").withColumnRenamed("raw", "_typ_raw")
    joined = df.join(F.broadcast(seg), F.col("segment") == F.col("_seg_raw"), "left").join(
        F.broadcast(typ), F.col("fund_type") == F.col("_typ_raw"), "left"
    )
    return joined.select(
        *[
            F.coalesce("_seg_canon", "segment").alias("segment")
            if c == "segment"
            else F.coalesce("_typ_canon", "fund_type").alias("fund_type")
            if c == "fund_type"
            else F.col(c)
            for c in cols
        ]
    )


def curate_panel(panel: DataFrame, denied: DataFrame, overrides: DataFrame, synonyms: DataFrame) -> DataFrame:
    return standardize_labels(apply_overrides(drop_untyped(exclude_tickers(panel, denied)), overrides), synonyms)


def step_counts(step: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and distinct tickers removed by one cleaning step, as one row."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct("ticker").alias("funds_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"), F.count_distinct("ticker").alias("funds_after"))
    return b.crossJoin(a).select(
        F.lit(step).alias("step"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "funds_before",
        "funds_after",
        (F.col("funds_before") - F.col("funds_after")).alias("funds_removed"),
    )


def override_audit(typed_panel: DataFrame, overrides: DataFrame) -> DataFrame:
    """Funds whose labels an override really changes, with the labels of their first row.

    The first row is the earliest month (ties by dy, pvp, segment, fund_type, NULLs last),
    found with one ``min_by`` aggregate per fund.
    """
    first = typed_panel.groupBy("ticker").agg(
        F.min_by(F.struct("segment", "fund_type"), nulls_last_key("month", "dy", "pvp", "segment", "fund_type")).alias("_first")
    )
    o = overrides.select("ticker", F.col("segment").alias("new_segment"), F.col("fund_type").alias("new_fund_type"))
    joined = first.join(o, "ticker", "inner").select(
        "ticker",
        F.col("_first.segment").alias("old_segment"),
        F.col("_first.fund_type").alias("old_fund_type"),
        "new_segment",
        "new_fund_type",
    )
    same = F.col("old_segment").eqNullSafe(F.col("new_segment")) & F.col("old_fund_type").eqNullSafe(F.col("new_fund_type"))
    return joined.where(~same)


def unresolved_funds(curated: DataFrame, label: str = "Multicategoria") -> DataFrame:
    """Distinct tickers with a row in the catch-all segment; they are reported, not removed."""
    return curated.where(F.col("segment") == label).select("ticker").distinct()
