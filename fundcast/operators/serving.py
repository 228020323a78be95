"""Batch serving: request clean-up and validation, model routing, request features, one-step
and recursive forecasts.

Requests are rows of a table, so one job answers any number of them. Model choice is a join
against the catalogue; the routed requests are written once partitioned by model, and
scoring runs once per model over that model's folder; the recursion of a multi-month
forecast stays inside each row (twelve chained scoring steps), so it needs no shuffle.

Models are *scorers*: objects with ``score(rows, out)`` that add a prediction column to rows
carrying the named inputs ``dy_lag1..3``, ``pvp_lag1``, ``rate``, ``fund_type`` and
``segment``. Trained forests are wrapped by :class:`ForestScorer`; any other scorer (for
example a rule-based stand-in) can be passed in their place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.functions.dates import month_label
from fundcast.functions.numbers import clean_number, yield_units
from fundcast.functions.text import blank_to_null
from fundcast.operators.training import Recipe, predict
from fundcast.session import run_path
from fundcast.sources.staging import stage_partitioned

REQUEST_COLUMNS = [
    "request_id", "ticker", "segment", "dy_lag1", "dy_lag2", "dy_lag3", "pvp",
    "fund_type", "reference_date", "exclude_period", "algorithm", "horizon",
]
INPUTS = ["dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1", "rate", "fund_type", "segment"]
STEP_COLUMNS = [
    "request_id", "step", "month", "model_key", "status", "dy_pred", "pct_month", "pct_year", "r2", "mape",
]
PREDICTION_COLUMNS = [
    "request_id", "ticker", "segment", "status", "reason", "model_key", "macro", "normalized",
    "dy_pred", "pct_month", "pct_year", "r2", "mape", "cv_r2",
]


# -- requests ---------------------------------------------------------------------------------


def sanitize_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trimmed upper-case tickers, trimmed text with empty as NULL, numbers NaN-free to 6 places.

    Further columns named in ``keep`` go along unchanged, here and in the next steps.
    """
    return requests.select(
        "request_id",
        F.upper(blank_to_null("ticker")).alias("ticker"),
        blank_to_null("segment").alias("segment"),
        *[clean_number(c).alias(c) for c in ["dy_lag1", "dy_lag2", "dy_lag3", "pvp"]],
        blank_to_null("fund_type").alias("fund_type"),
        "reference_date",
        "exclude_period",
        blank_to_null("algorithm").alias("algorithm"),
        "horizon",
        *keep,
    )


def validate_requests(sanitized: DataFrame, rules: DataFrame, settings: Settings = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """Sanitised requests with ``status`` ('ok' or 'refused'), ``reason`` and ``horizon_used``.

    The first failing rule gives the reason. The segment rules are a fixed-size table, so
    they are broadcast.
    """
    why = F.coalesce(F.min("reason"), F.lit("excluded_segment"))
    excluded = rules.where(F.col("excluded")).groupBy("segment").agg(why.alias("_excluded_reason"))
    h = F.coalesce(F.col("horizon"), F.lit(settings.max_horizon))
    joined = sanitized.withColumn("horizon_used", h.cast("int")).join(F.broadcast(excluded), "segment", "left")
    reason = (
        F.when(F.col("ticker").isNull(), F.lit("missing_ticker"))
        .when(F.col("segment").isNull(), F.lit("missing_segment"))
        .when(F.col("dy_lag1").isNull() | F.col("dy_lag2").isNull() | F.col("dy_lag3").isNull(), F.lit("missing_lag"))
        .when((F.col("horizon_used") < 1) | (F.col("horizon_used") > settings.max_horizon), F.lit("bad_horizon"))
        .when(F.col("_excluded_reason").isNotNull(), F.col("_excluded_reason"))
    )
    return joined.select(
        *REQUEST_COLUMNS,
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("refused")).alias("status"),
        reason.alias("reason"),
        "horizon_used",
        *keep,
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status") == "ok")


def flag_untrained(sanitized: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``untrained`` is true when the sanitised ticker is NULL or not in the snapshot."""
    known = snapshot.select(F.col("ticker").alias("_known")).distinct().withColumn("_hit", F.lit(True))
    return sanitized.join(known, F.col("ticker") == F.col("_known"), "left").select(
        "request_id", "ticker", F.col("_hit").isNull().alias("untrained")
    )


# -- routing ----------------------------------------------------------------------------------


def route_model(accepted_requests: DataFrame, catalog: DataFrame, mode: str, settings: Settings = DEFAULT) -> DataFrame:
    """Adds ``model_key``, ``model_id`` and ``route`` for mode 'one_step' or 'series'.

    one_step tries the (segment, variant) model, then (segment, 'full'), then the pooled
    model; series first tries the requested algorithm (NULL means the default one) for
    (segment, variant). The catalogue has one row per model, so its look-ups are broadcast.
    """
    variant = F.when(F.col("exclude_period"), F.lit(settings.ex_variant)).otherwise(F.lit(settings.full_variant))
    req = accepted_requests.withColumn("_variant", variant).withColumn(
        "_algorithm", F.coalesce(F.col("algorithm"), F.lit(settings.algorithm))
    )
    seg = catalog.where(F.col("segment").isNotNull())
    model = F.struct("model_key", "model_id")
    best = seg.where(F.col("is_best")).groupBy("segment", "variant").agg(F.min(model).alias("_key"))
    by_algo = seg.groupBy("segment", "variant", "algorithm").agg(F.min(model).alias("_key"))
    # The catalogue holds one row per model, so asking whether it has a pooled model is cheap.
    has_pooled = not catalog.where(F.col("model_id") == "pooled").isEmpty()

    def look(df: DataFrame, table: DataFrame, on: list, name: str) -> DataFrame:
        t = table.select(*[F.col(b).alias(f"{name}_{b}") for _, b in on], F.col("_key").alias(name))
        cond = None
        for a, b in on:
            c = F.col(a) == F.col(f"{name}_{b}")
            cond = c if cond is None else cond & c
        return df.join(F.broadcast(t), cond, "left").drop(*[f"{name}_{b}" for _, b in on])

    full_tbl = best.where(F.col("variant") == settings.full_variant)
    req = look(req, best, [("segment", "segment"), ("_variant", "variant")], "_k_sv")
    req = req.withColumn("_full", F.lit(settings.full_variant))
    req = look(req, full_tbl, [("segment", "segment"), ("_full", "variant")], "_k_sf")
    if mode == "series":
        req = look(req, by_algo, [("segment", "segment"), ("_variant", "variant"), ("_algorithm", "algorithm")], "_k_algo")
    req = req.withColumn("_pooled", F.lit(True) if has_pooled else F.lit(None).cast("boolean"))
    options = [("_k_sv", "segment_variant"), ("_k_sf", "segment_full")]
    if mode == "series":
        options = [("_k_algo", "segment_variant")] + options
    key = F.coalesce(*[F.col(c) for c, _ in options], F.when(F.col("_pooled"), F.struct(F.lit("pooled").alias("model_key"), F.lit("pooled").alias("model_id"))))
    route = F.lit("no_model")
    for c, name in reversed(options + [("_pooled", "pooled")]):
        route = F.when(F.col(c).isNotNull(), F.lit(name)).otherwise(route)
    return req.withColumns({"model_key": key["model_key"], "model_id": key["model_id"], "route": route}).drop(
        "_variant", "_algorithm", "_full", "_k_sv", "_k_sf", "_k_algo", "_pooled"
    )


# -- features ---------------------------------------------------------------------------------


def request_features(accepted_requests: DataFrame, rules: DataFrame, stats: DataFrame, snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Requests with raw lags ``r1..r3``, the model inputs and normalisation facts.

    ``normalized`` is true when the segment's rule says so and the fund has statistics; the
    lags are then z-scored with the fund's mean and deviation. Statistics that have a ``model_id``
    hold for requests routed to that model alone. ``pvp_lag1`` is the request's
    price ratio, ``rate`` the request's own ``request_rate`` where it has one, else the snapshot's
    last non-NULL rate (or the default), and a missing fund type becomes the default type.
    """
    norm_segments = rules.where(F.col("normalized")).select(F.col("segment").alias("_ns")).distinct()
    of_model = "model_id" in stats.columns
    st = stats.select(F.col("ticker").alias("_st"), *[F.col("model_id").alias("_sm")] * of_model, "dy_mean", "dy_std")
    same = F.col("ticker") == F.col("_st")
    rate = latest_rate(snapshot, settings)
    own_rate = [F.col("request_rate")] if "request_rate" in accepted_requests.columns else []
    df = (
        accepted_requests.join(F.broadcast(norm_segments), F.col("segment") == F.col("_ns"), "left")
        .join(st, same & (F.col("model_id") == F.col("_sm")) if of_model else same, "left")
        .crossJoin(F.broadcast(rate))
    )
    normalized = F.col("_ns").isNotNull() & F.col("_st").isNotNull()
    return df.select(
        *[c for c in accepted_requests.columns if c not in ("fund_type",)],
        normalized.alias("normalized"),
        F.when(normalized, F.col("dy_mean")).alias("dy_mean"),
        F.when(normalized, F.col("dy_std")).alias("dy_std"),
        F.col("dy_lag1").alias("r1"),
        F.col("dy_lag2").alias("r2l"),
        F.col("dy_lag3").alias("r3"),
        F.col("pvp").alias("pvp_lag1"),
        F.coalesce(*own_rate, F.col("_rate")).alias("rate"),
        F.coalesce(F.col("fund_type"), F.lit(settings.default_fund_type)).alias("fund_type"),
    )


def latest_rate(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row: the last non-NULL snapshot rate in ticker order, or the default when there is
    none or it is zero."""
    if "rate" not in snapshot.columns:
        return snapshot.sparkSession.range(1).select(F.lit(settings.default_rate).alias("_rate"))
    last = snapshot.where(F.col("rate").isNotNull()).agg(F.max_by("rate", "ticker").alias("_r"))
    return last.select(F.coalesce(F.when(F.col("_r") != 0, F.col("_r")), F.lit(settings.default_rate)).alias("_rate"))


def _scaled_lags() -> dict[str, Column]:
    def z(c: str) -> Column:
        return F.when(F.col("normalized"), (F.col(c) - F.col("dy_mean")) / F.col("dy_std")).otherwise(F.col(c))

    return {"dy_lag1": z("r1"), "dy_lag2": z("r2l"), "dy_lag3": z("r3")}


def normalised_lags(df: DataFrame) -> DataFrame:
    """Sets ``dy_lag1..3`` from the raw lags ``r1, r2l, r3``, z-scored when ``normalized``."""
    return df.withColumns(_scaled_lags())


def denormalised(col: str) -> Column:
    return F.when(F.col("normalized"), F.col(col) * F.col("dy_std") + F.col("dy_mean")).otherwise(F.col(col))


# -- scorers ----------------------------------------------------------------------------------


class ForestScorer:
    """A fitted tree ensemble with the recipe of its feature vector."""

    def __init__(self, model, recipe: Recipe):
        self.model = model
        self.recipe = recipe

    def score(self, rows: DataFrame, out: str) -> DataFrame:
        return predict(self.model, rows.withColumn("features", self.recipe.features), out).drop("features")


def stage_by_model(rows: DataFrame, path: str | None = None) -> tuple[DataFrame, list[str]]:
    """Write routed rows once, partitioned by ``model_id``, and read them back.

    Every model then scans only its own folder (partition pruning), so the request
    pipeline behind ``rows`` runs once however many models there are, and a lost executor
    recomputes from this table rather than from the raw requests. Returns the staged rows
    and the sorted identities of the models present (a short list: one value per model).
    """
    staged = stage_partitioned(rows, ["model_id"], ["request_id"], "routed", path)
    keys = sorted(r[0] for r in staged.select("model_id").where(F.col("model_id").isNotNull()).distinct().collect())
    return staged, keys


def _unscored(staged: DataFrame, scorers: Mapping[str, object]) -> DataFrame:
    return staged.where(F.col("model_id").isNull() | ~F.col("model_id").isin(list(scorers.keys()) or [""]))


def score_once(routed_features: DataFrame, scorers: Mapping[str, object], path: str | None = None) -> DataFrame:
    """Routed requests with ``dy_pred_raw``: the scored model's prediction on the raw scale.

    Requests whose model has no scorer get NULL.
    """
    staged, keys = stage_by_model(normalised_lags(routed_features), path)
    res = _unscored(staged, scorers).withColumn("_p", F.lit(None).cast("double"))
    for k in keys:
        s = scorers.get(k)
        if s is not None:
            res = s.score(staged.where(F.col("model_id") == k), "_p").unionByName(res)
    return res.withColumn("dy_pred_raw", denormalised("_p")).drop("_p")


def _step_columns(steps: int) -> list[tuple[dict[str, Column], dict[str, Column]]]:
    """Per step, its result columns ``_pred<i>`` and ``_stat<i>``, and the raw lags of the next step."""
    raw = denormalised("_p")
    bad = raw.isNull() | F.isnan(raw)
    pred, stat = F.when(bad, F.col("r1")).otherwise(raw), F.when(bad, F.lit("carried_forward")).otherwise(F.lit("ok"))
    return [
        ({f"_pred{i}": pred, f"_stat{i}": stat}, {"r3": F.col("r2l"), "r2l": F.col("r1"), "r1": F.col(f"_pred{i}")})
        for i in range(1, steps + 1)
    ]


def _recursive_steps(rows: DataFrame, scorer, steps: list) -> DataFrame:
    """Adds the columns of all steps to rows of one model."""
    scaled = _scaled_lags()
    for result, shifted in steps:
        rows = scorer.score(rows.withColumns(scaled), "_p").withColumns(result).drop("_p").withColumns(shifted)
    return rows


def forecast_recursive(
    routed_features: DataFrame, scorers: Mapping[str, object], settings: Settings = DEFAULT, path: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per request and step 1..horizon_used with its month, ``dy_pred_raw`` and ``status``.

    Each step z-scores the current raw lags, scores, de-normalises, and shifts the unrounded
    prediction into lag 1. A NULL or NaN prediction repeats the raw lag 1 with status
    'carried_forward'. Price ratio, rate and type stay constant. Steps beyond a request's
    horizon are computed but not returned.

    The routed rows are staged by model; each model's twelve chained steps run as their own
    small job over its own folder and write their own result folder, so no plan grows with
    the number of models and the steps need no shuffle.
    """
    spark = routed_features.sparkSession
    steps = settings.max_horizon
    path = path or run_path(spark, "series")
    staged, keys = stage_by_model(routed_features, f"{path}/routed")
    request = ["request_id", "model_key", "model_id", *keep]
    cols = [*request, "horizon_used"] + [f"_pred{i}" for i in range(1, steps + 1)] + [f"_stat{i}" for i in range(1, steps + 1)]
    scored_keys = [k for k in keys if scorers.get(k) is not None]
    columns = _step_columns(steps)

    def run(job: tuple[int, str]) -> str:
        i, k = job
        out = f"{path}/steps/model={i}"
        _recursive_steps(staged.where(F.col("model_id") == k), scorers[k], columns).select(*cols).write.parquet(out)
        return out

    # Each model's job is small and distributed; a few run at once to keep the cluster busy.
    workers = max(1, min(len(scored_keys), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        outputs = list(pool.map(run, enumerate(scored_keys)))
    missing = _unscored(staged, scorers).withColumns(
        {**{f"_pred{i}": F.lit(None).cast("double") for i in range(1, steps + 1)},
         **{f"_stat{i}": F.lit("no_model") for i in range(1, steps + 1)}}
    ).select(*cols)
    res = missing
    if outputs:
        res = spark.read.schema(missing.schema).parquet(*outputs).select(*cols).unionByName(missing)
    arr = F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"_pred{i}").alias("p"), F.col(f"_stat{i}").alias("s")) for i in range(1, steps + 1)])
    return (
        res.select(*request, "horizon_used", F.explode(arr).alias("_x"))
        .where(F.col("_x.step") <= F.col("horizon_used"))
        .select(
            *request,
            F.col("_x.step").cast("int").alias("step"),
            step_month(F.col("_x.step"), settings).alias("month"),
            F.col("_x.s").alias("status"),
            F.col("_x.p").alias("dy_pred_raw"),
        )
    )


def with_units(df: DataFrame, raw: str = "dy_pred_raw") -> DataFrame:
    frac, pm, py = yield_units(raw)
    return df.withColumns({"dy_pred": frac, "pct_month": pm, "pct_year": py})


def step_month(step: Column, settings: Settings = DEFAULT) -> Column:
    """The month of a forecast step: step 1 is the start month."""
    return F.add_months(F.to_date(F.lit(settings.forecast_start)), step - 1)


def forecast_calendar(accepted_requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per accepted request and step 1..horizon_used, months from the start month."""
    return accepted_requests.select(
        "request_id", F.explode(F.sequence(F.lit(1), F.col("horizon_used"))).alias("step")
    ).select(
        "request_id",
        F.col("step").cast("int").alias("step"),
        step_month(F.col("step"), settings).alias("month"),
    ).withColumn("label", month_label("month"))


def model_metrics(catalog: DataFrame) -> DataFrame:
    """r2, mape and cv_r2 of each model: NULL for the pooled model, which has no test set, and
    for all models of a catalogue without metrics."""
    return catalog.select("model_id", *[F.col(c) if c in catalog.columns else F.lit(None).cast("double").alias(c) for c in ("r2", "mape", "cv_r2")])
