"""Model inputs, forest fitting and test metrics for grouped regression models.

Preprocessing is learnt from each group's training rows only and expressed as small
per-group tables (medians, category lists); applying it is a broadcast join plus native
array and map expressions, so assembling features never leaves the JVM. There is one forest
per group; their fits are launched concurrently from the driver over the short list of groups,
and each fit is itself distributed over the group's rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fundcast.config import DEFAULT, Settings
from fundcast.operators.forests import BoostedTrees, Forest, forest_of
from fundcast.operators.tree_growing import Growth, grow

NUMERIC = ["dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1", "rate"]
CATEGORICAL = ["fund_type", "segment"]


def _long_values(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    return rows.select(*by, kv.alias("_kv")).select(*by, "_kv.column", "_kv.value")


def exact_medians(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Median of the non-NULL ``value`` of every group, without a task that holds a whole group.

    Equal values are counted first. The distinct ones are sorted over all partitions; the
    counts per partition tell which of them holds the middle, and only there are ranks taken.
    The mean of the two middle values counts when their number is even. ``by`` has no NULLs.
    """
    by = list(by)
    counted = values.where(F.col("value").isNotNull()).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("_n"))
    placed = counted.repartitionByRange(*by, "value").withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    group = Window.partitionBy(*by)
    earlier = F.sum("_in").over(group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = placed.groupBy(*by, "_slice").agg(F.sum("_n").alias("_in")).withColumns(
        {"_before": F.coalesce(earlier, F.lit(0)), "_total": F.sum("_in").over(group)}
    )
    low, high = F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)
    middle = slices.where((F.col("_before") <= high) & (F.col("_before") + F.col("_in") > low)).drop("_in")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_slice").orderBy("value"))
    ranked = placed.join(F.broadcast(middle), [*by, "_slice"]).withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_n") <= rank), F.col("value")))

    return ranked.groupBy(*by).agg(((at(low) + at(high)) / 2).alias("median"))


def _near_middle(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The ``columns`` as long values of which only those around each median keep their own value.

    Smaller and larger ones become infinite, which leaves the median as it is but lets nearly all
    values fold into two before any shuffle. The bounds lie twenty times the possible error of
    their ranks away from the middle.
    """
    bounds = rows.groupBy(*by).agg(*[F.percentile_approx(F.col(c).cast("double"), [0.48, 0.52], 1000).alias(c) for c in columns])
    bounds = _long_values(bounds, by, columns).withColumnRenamed("value", "_bounds")
    value = F.col("value").cast("double")
    folded = F.when(value < F.col("_bounds")[0], F.lit(float("-inf"))).when(value > F.col("_bounds")[1], F.lit(float("inf"))).otherwise(value)
    return _long_values(rows, by, columns).join(F.broadcast(bounds), [*by, "column"]).select(*by, "column", folded.alias("value"))


def impute_medians(
    train_rows: DataFrame,
    spec: DataFrame,
    by: Sequence[str] = ("segment", "variant"),
    method: str = "exact",
    rank_error: float = 0.001,
) -> DataFrame:
    """Median of each selected numeric column over the group's training rows.

    ``spec`` has the group keys and ``num_cols``. ``exact`` is the true median (the mean of
    the two middle values for an even count); ``approx`` returns a data value within
    ``rank_error`` in rank, with memory that does not grow with the group. NULL when all
    values are NULL.
    """
    by = list(by)
    wanted = spec.select(*by, F.explode("num_cols").alias("column"))
    if method == "exact":
        near = _near_middle(train_rows, by, NUMERIC).join(F.broadcast(wanted), by + ["column"], "left_semi")
        medians = exact_medians(near, by + ["column"])
    else:
        long = _long_values(train_rows, by, NUMERIC).join(F.broadcast(wanted), by + ["column"], "left_semi")
        agg = F.percentile_approx("value", 0.5, int(math.ceil(10 / rank_error)))
        medians = long.groupBy(*by, "column").agg(agg.cast("double").alias("median"))
    return wanted.join(medians, by + ["column"], "left")


def one_hot_categories(train_rows: DataFrame, spec: DataFrame, by: Sequence[str] = ("segment", "variant")) -> DataFrame:
    """Sorted distinct non-NULL values of each selected categorical column per group."""
    by = list(by)
    wanted = spec.select(*by, F.explode("cat_cols").alias("column"))
    long = _long_values(train_rows, by, CATEGORICAL).join(F.broadcast(wanted), by + ["column"], "left_semi")
    cats = long.groupBy(*by, "column").agg(F.sort_array(F.collect_set("value")).alias("categories"))
    return wanted.join(cats, by + ["column"], "left").select(
        *by, "column", F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    )


def model_inputs(spec: DataFrame, medians: DataFrame, categories: DataFrame, by: Sequence[str] = ("segment", "variant")) -> DataFrame:
    """One row per group: numeric columns kept (non-NULL median), their medians and the
    categorical vocabularies, in feature order."""
    by = list(by)
    med = medians.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "median"))).alias("medians")
    )
    cats = categories.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "categories"))).alias("_cats")
    )
    joined = spec.join(med, by, "left").join(cats, by, "left")
    medians_map = F.coalesce(F.col("medians"), F.create_map().cast("map<string,double>"))
    used = F.filter("num_cols", lambda c: F.element_at(medians_map, c).isNotNull())
    cat_specs = F.transform(
        "cat_cols",
        lambda c: F.struct(c.alias("column"), F.coalesce(F.element_at(F.col("_cats"), c), F.array().cast("array<string>")).alias("categories")),
    )
    return joined.select(
        *by,
        "num_cols",
        "cat_cols",
        used.alias("used_num"),
        medians_map.alias("medians"),
        cat_specs.alias("cat_specs"),
    )


def feature_vector() -> Column:
    """The feature array of a row joined to its group's ``model_inputs``: numeric values
    (NULL filled with the median) in order, then one 1.0/0.0 indicator per category."""
    num_map = F.create_map(*[x for c in NUMERIC for x in (F.lit(c), F.col(c).cast("double"))])
    cat_map = F.create_map(*[x for c in CATEGORICAL for x in (F.lit(c), F.col(c))])
    nums = F.transform("used_num", lambda c: F.coalesce(F.element_at(num_map, c), F.element_at(F.col("medians"), c)))
    inds = F.flatten(
        F.transform(
            "cat_specs",
            lambda s: F.transform(
                s["categories"],
                lambda v: F.when(F.element_at(cat_map, s["column"]) == v, F.lit(1.0)).otherwise(F.lit(0.0)),
            ),
        )
    )
    return F.concat(nums, inds)


def assemble_features(rows: DataFrame, inputs: DataFrame, by: Sequence[str] = ("segment", "variant")) -> DataFrame:
    """Rows with ``features`` (ARRAY<DOUBLE>). ``inputs`` has one row per group, so it is
    broadcast; rows of groups without inputs are dropped."""
    by = list(by)
    return rows.join(F.broadcast(inputs.select(*by, "used_num", "medians", "cat_specs")), by, "inner").withColumn(
        "features", feature_vector()
    ).drop("used_num", "medians", "cat_specs")


@dataclass(frozen=True)
class Recipe:
    """How the inputs of one model become its feature vector, as learnt with that model.

    ``numbers`` are the numeric inputs in order with the medians that fill their gaps,
    ``categories`` the categorical ones with their sorted values, one indicator each.
    """

    numbers: tuple[tuple[str, float], ...]
    categories: tuple[tuple[str, tuple[str, ...]], ...]

    @classmethod
    def of(cls, inputs: Row) -> Recipe:
        """From a row of :func:`model_inputs`."""
        return cls(
            tuple((c, inputs.medians[c]) for c in inputs.used_num),
            tuple((s["column"], tuple(s["categories"])) for s in inputs.cat_specs),
        )

    @classmethod
    def from_facts(cls, facts: dict) -> Recipe:
        return cls(tuple((c, m) for c, m in facts["numbers"]), tuple((c, tuple(v)) for c, v in facts["categories"]))

    def facts(self) -> dict:
        return {"numbers": self.numbers, "categories": self.categories}

    @property
    def sources(self) -> list[str]:
        """The input column behind every feature."""
        return [c for c, _ in self.numbers] + [c for c, values in self.categories for _ in values]

    @cached_property
    def features(self) -> Column:
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float(m))) for c, m in self.numbers]
        flags = [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for c, values in self.categories for v in values]
        return F.array(*numbers, *flags)


# -- models -------------------------------------------------------------------------------


class NothingToFit(ValueError):
    """A group without usable features or training rows: it gets no model."""


def features_per_split(n_features: int, fraction: float) -> int:
    """floor(fraction x features), at least one."""
    return max(1, int(math.floor(fraction * n_features + 1e-9)))


def fit_partitions(n_rows: int, settings: Settings = DEFAULT) -> int:
    """Partitions for a fit of ``n_rows`` rows: one per ``fit_rows_per_partition`` rows.

    Every tree level is a pass over the data, so a small group in many partitions pays task
    overhead on each pass, while a large group still spreads over the cluster.
    """
    return max(1, -(-int(n_rows) // settings.fit_rows_per_partition))


def _fit_rows(train: DataFrame, n_rows: int, settings: Settings) -> DataFrame:
    """Training rows in a layout that depends on the rows alone, so that fits are repeatable."""
    return (
        train.select("features", F.col("label").cast("double").alias("label"), "ticker", "month")
        .repartition(fit_partitions(n_rows, settings), "ticker", "month")
        .sortWithinPartitions("ticker", "month", "label", "features")
        .select("features", "label")
    )


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.select(array_to_vector("features").alias("_vec"), "label")


def fit_forest(train: DataFrame, n_features: int, settings: Settings = DEFAULT, min_leaf: int | None = None, n_rows: int = 0):
    """One random forest on rows with ``features`` and ``label``.

    MLlib starts sooner, but takes several times longer for each further row than
    :func:`tree_growing.grow`, which therefore grows the forests of large groups.
    """
    min_leaf = settings.min_leaf if min_leaf is None else min_leaf
    per_split = features_per_split(n_features, settings.feature_fraction)
    rows = _fit_rows(train, n_rows, settings)
    if n_rows > settings.small_fit_rows:
        growth = Growth(settings.num_trees, settings.max_depth, min_leaf, per_split, settings.seed)
        return forest_of(train.sparkSession, grow(rows, n_features, growth), n_features)
    forest = Forest(
        featuresCol="_vec",
        labelCol="label",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=str(per_split),
        subsamplingRate=1.0,
        bootstrap=True,
        seed=settings.seed,
    )
    return forest.fit(_vectors(rows))


def fit_boosted(train: DataFrame, n_features: int, settings: Settings = DEFAULT, min_leaf: int | None = None, n_rows: int = 0):
    """Regression trees fitted one after another, each to the error that those before it left."""
    boosted = BoostedTrees(
        featuresCol="_vec",
        labelCol="label",
        maxIter=settings.boosting_rounds,
        stepSize=settings.boosting_step,
        maxDepth=settings.boosting_depth,
        minInstancesPerNode=settings.min_leaf if min_leaf is None else min_leaf,
        seed=settings.seed,
    )
    return boosted.fit(_vectors(_fit_rows(train, n_rows, settings)))


def predict(model, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Rows with ``features`` scored by a ``model`` of this module into column ``out``."""
    return model.transform(rows.withColumn("_vec", array_to_vector("features"))).withColumnRenamed("prediction", out).drop("_vec")


# -- metrics ------------------------------------------------------------------------------


def regression_metrics(
    scored: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction", rounded: bool = True, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Per group: n, mae, r2 and mape (percent, over non-zero labels), and ``extra`` aggregates.

    r2 = 1 - mean(e^2) / var_pop(y); with constant labels it is 1 for a perfect fit, else 0;
    NULL under two rows. Rounded to 6, 4 and 2 places unless ``rounded`` is false.
    """
    y = F.col(label)
    e = y - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(y).alias("_var"),
        F.min(y).alias("_ymin"),
        F.max(y).alias("_ymax"),
        F.max(F.abs(e)).alias("_emax"),
        F.avg(F.when(y != 0, F.abs(e) / F.abs(y))).alias("_ape"),
        *[c.alias(name) for name, c in (extra or {}).items()],
    )
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("_ymin") == F.col("_ymax"), F.when(F.col("_emax") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("_mse") / F.col("_var"))
    )
    mae, mape = F.col("_mae"), F.col("_ape") * 100
    if rounded:
        mae, r2, mape = F.round(mae, 6), F.round(r2, 4), F.round(mape, 2)
    return agg.select(*by, "n", mae.alias("mae"), r2.alias("r2"), mape.alias("mape"), *(extra or {}))


def select_best(candidates: DataFrame, by: Sequence[str], name: str = "algorithm", position: str = "position") -> DataFrame:
    """Per group, the candidate with the highest r2 above -999 (earlier position wins ties;
    NULL or NaN never wins). Groups with no qualifying candidate give no row."""
    ok = candidates.where(F.col("r2").isNotNull() & ~F.isnan("r2") & (F.col("r2") > -999))
    best = F.max_by(F.struct(name, "r2"), F.struct(F.col("r2"), -F.col(position)))
    return ok.groupBy(*by).agg(best.alias("_b")).select(*by, F.col(f"_b.{name}").alias(f"best_{name}"), F.col("_b.r2").alias("r2"))
