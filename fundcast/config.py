"""Job settings: every threshold of the panel, training and serving steps in one frozen object.

Defaults describe the published modelling setup: the 2019-2024 panel, the 2020-03..2020-12
shock window, the 60-month history rule with a 48-month fallback, per-segment random forests
of 200 depth-5 trees and twelve-month recursive forecasts starting in January 2025.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Panel period (inclusive months) and the shock window left out by the 'ex_period' variant.
    period_start: str = "2019-01-01"
    period_end: str = "2024-12-01"
    shock_start: str = "2020-03-01"
    shock_end: str = "2020-12-01"

    # History rule: funds need this many distinct yield months; the fallback applies only
    # when no fund reaches the main bar.
    min_history_months: int = 60
    fallback_history_months: int = 48

    # Training scope.
    fund_types: tuple[str, ...] = ("Tijolo", "Papel")
    min_segment_funds: int = 3
    min_group_samples: int = 20
    min_fill: float = 0.3

    # Split and validation.
    split_quantile: float = 0.8
    cv_folds: int = 5
    cv_min_rows: int = 50

    # Forest.
    num_trees: int = 200
    max_depth: int = 5
    min_leaf: int = 3
    pooled_min_leaf: int = 5
    feature_fraction: float = 0.7
    seed: int = 42
    algorithm: str = "Random Forest"
    # Boosted trees, the other candidate.
    boosted_algorithm: str = "Gradient Boosting"
    boosting_rounds: int = 30
    boosting_step: float = 0.1
    boosting_depth: int = 3
    # Largest per-fund or per-group table that joins broadcast (checked by counting it).
    broadcast_max_rows: int = 2_000_000
    # Rows per partition when fitting one forest.
    fit_rows_per_partition: int = 200_000
    # Rows up to which MLlib fits a forest sooner than growing all its trees level by level.
    small_fit_rows: int = 20_000
    median_rank_error: float = 0.001

    # Serving.
    default_rate: float = 0.0104
    default_fund_type: str = "Tijolo"
    forecast_start: str = "2025-01-01"
    max_horizon: int = 12
    catch_all_segment: str = "Multicategoria"

    # Variant names.
    full_variant: str = "full"
    ex_variant: str = "ex_period"

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
