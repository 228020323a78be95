"""Operators on small tables built here, including odd rows, against brute force."""

import datetime as dt
import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundcast.config import DEFAULT
from fundcast.functions.dates import to_month
from fundcast.functions.numbers import yield_units
from fundcast.operators import features as feat
from fundcast.operators import training as tr
from fundcast.operators.ordered import Shift, shift_within


def test_to_month_formats(spark):
    rows = [
        ("2021-03-31T21:00:00-03:00", dt.date(2021, 3, 1)),
        ("2021-03-31", dt.date(2021, 3, 1)),
        ("2021-03-31 00:00:00", dt.date(2021, 3, 1)),
        ("2021-03", dt.date(2021, 3, 1)),
        ("31/03/2021", dt.date(2021, 3, 1)),
        ("2021-02-30", None),
        ("32/01/2020", None),
        ("n/d", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want date")
    got = df.select(to_month("t").alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_yield_units_example(spark):
    df = spark.createDataFrame([(0.006821,)], "dy double")
    frac, pm, py = yield_units("dy")
    r = df.select(frac, pm, py).first()
    assert tuple(r) == (0.006821, 0.6821, 8.19)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("g", y, p) for y, p in [(0.0, 1.0), (1.0, 1.0), (2.0, 1.0), (5.0, 4.0)]], "g string, label double, prediction double")
    r = tr.regression_metrics(df, ["g"]).first()
    assert (r.mae, r.r2, r.mape) == (0.75, 0.7857, 23.33)


def test_regression_metrics_constant_labels(spark):
    df = spark.createDataFrame(
        [("perfect", 1.0, 1.0), ("perfect", 1.0, 1.0), ("off", 1.0, 1.0), ("off", 1.0, 2.0), ("one", 1.0, 3.0)],
        "g string, label double, prediction double",
    )
    got = {r.g: r.r2 for r in tr.regression_metrics(df, ["g"]).collect()}
    assert got == {"perfect": 1.0, "off": 0.0, "one": None}


def test_temporal_split_example(spark):
    rows = [("s", "full", dt.date(2020, m, 1)) for m in range(1, 9)]
    df = spark.createDataFrame(rows, "segment string, variant string, month date")
    r = feat.split_report(feat.temporal_split(df)).first()
    # h = 0.8 x 7 = 5.6, so the cut lies 0.6 of the way from June 1st to July 1st (30 days)
    assert r.cut_day == pytest.approx((dt.date(2020, 6, 1) - dt.date(1970, 1, 1)).days + 18.0)
    assert (r.train_rows, r.test_rows) == (6, 2)


def test_exact_median_even_count(spark):
    train = spark.createDataFrame([("s", "full", float(v)) for v in [1, 2, 3, 4]] + [("s", "full", None)], "segment string, variant string, dy_lag1 double")
    for c in ["dy_lag2", "dy_lag3", "pvp_lag1", "rate"]:
        train = train.withColumn(c, F.lit(None).cast("double"))
    spec = spark.createDataFrame([("s", "full", ["dy_lag1", "pvp_lag1"], [])], "segment string, variant string, num_cols array<string>, cat_cols array<string>")
    got = {r.column: r.median for r in tr.impute_medians(train, spec).collect()}
    assert got == {"dy_lag1": 2.5, "pvp_lag1": None}


def test_medians_need_only_the_values_near_the_middle(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([None, rnd.gauss(0, 1), 0.5])) for g in "ab" for _ in range(5001)]
    df = spark.createDataFrame(rows, "g string, x double")
    near = tr._near_middle(df, ["g"], ["x"])
    assert near.select("g", "value").distinct().count() < 0.1 * len(rows)
    want = {g: statistics.median(x for k, x in rows if k == g and x is not None) for g in "ab"}
    assert {r.g: r.median for r in tr.exact_medians(near, ["g", "column"]).collect()} == want


def test_expanding_folds_example(spark):
    rows = [("s", "full", f"T{i:03d}", dt.date(2020, 1, 1), i) for i in range(50)]
    pos = spark.createDataFrame(rows, "segment string, variant string, ticker string, month date, _pos long")
    got = sorted((r.fold, r.train_rows, r.test_rows, r.first_test_ticker, r.last_test_ticker) for r in feat.expanding_folds(pos).collect())
    assert got == [(i, 10 + 8 * i, 8, f"T{10 + 8 * i:03d}", f"T{17 + 8 * i:03d}") for i in range(5)]


def _brute_shifts(pdf: pd.DataFrame, keys, order, shifts):
    pdf = pdf.sort_values(keys + order, na_position="last", kind="mergesort").reset_index(drop=True)
    g = pdf.groupby(keys, dropna=False, sort=False)
    for s in shifts:
        pdf[s.out] = g[s.source].shift(s.offset)
    pdf["_pos"] = g.cumcount()
    return pdf


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_shift_within_matches_brute_force_on_skewed_groups(spark, parts):
    # Made-up panel: one hot key holds most rows and spans many partitions; NULL months and
    # repeated months occur.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        t = "HOT" if rnd.random() < 0.6 else f"F{rnd.randint(0, 40):02d}"
        m = None if rnd.random() < 0.02 else rnd.randint(0, 80)
        rows.append((t, m, round(rnd.random(), 6), i))
    pdf = pd.DataFrame(rows, columns=["ticker", "m", "dy", "uid"])
    df = spark.createDataFrame(pdf, "ticker string, m double, dy double, uid long")
    shifts = [Shift("lag1", "dy", 1), Shift("lag3", "dy", 3), Shift("lead1", "dy", -1)]
    out = shift_within(df, ["ticker"], ["m", "uid"], shifts, position="_pos", num_partitions=parts).toPandas()
    want = _brute_shifts(pdf, ["ticker"], ["m", "uid"], shifts)
    got = out.sort_values("uid").reset_index(drop=True)
    want = want.sort_values("uid").reset_index(drop=True)
    for c in ["lag1", "lag3", "lead1", "_pos"]:
        a = got[c].astype("float64").fillna(-1.0).tolist()
        b = want[c].astype("float64").fillna(-1.0).tolist()
        assert a == b, c


def test_shifted_whole_numbers_keep_all_digits(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([("A", 1, big), ("A", 2, None), ("A", 3, big + 1), ("B", 1, 7)], "t string, m int, n long")
    shifts = [Shift("before", "n", 1), Shift("after", "n", -1)]
    got = {(r.t, r.m): (r.before, r.after) for r in shift_within(df, ["t"], ["m"], shifts, num_partitions=2).collect()}
    assert got == {("A", 1): (None, None), ("A", 2): (big, big + 1), ("A", 3): (None, None), ("B", 1): (None, None)}
    assert shift_within(df.where("m > 3"), ["t"], ["m"], shifts, position="at").count() == 0


def test_latest_snapshot_takes_last_non_null_per_column(spark):
    rows = [
        ("A", dt.date(2020, m, 1), 0.01 * m, 0.1 * m if m != 8 else None, "Tijolo", "Logistico")
        for m in range(1, 9)
    ]
    df = spark.createDataFrame(rows, "ticker string, month date, dy double, pvp double, fund_type string, segment string").withColumn(
        "rate", F.lit(None).cast("double")
    )
    lags = feat.fund_lag_features(df)
    snap = feat.latest_snapshot(lags).first()
    # complete rows are months 4..7 (three lags and a next row); pvp_lag1 of month 7 is month 6's pvp
    assert snap.dy == pytest.approx(0.07)
    assert snap.dy_lag1 == pytest.approx(0.06)
    assert snap.pvp_lag1 == pytest.approx(0.6)
    assert snap.dy_lag3 == pytest.approx(0.04)


def test_select_features_fill_rule(spark):
    rows = [("s", "full", 1.0 if i < 4 else None, 1.0 if i < 3 else None, "Tijolo" if i % 2 else "Papel") for i in range(10)]
    df = spark.createDataFrame(rows, "segment string, variant string, pvp_lag1 double, rate double, fund_type string")
    r = feat.select_features(df, DEFAULT).first()
    assert r.num_cols == ["dy_lag1", "dy_lag2", "dy_lag3", "pvp_lag1"]
    assert r.cat_cols == ["fund_type"]
