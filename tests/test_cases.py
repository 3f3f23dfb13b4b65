"""Hand-worked cases built in the tests, including awkward rows.

The incident records below are made up for the tests.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from areacast.functions.rounding import clamp_forecast, half_even, rate_4dp
from areacast.operators import cleaning, evaluation, features, history, panel
from areacast.plans.jobs import incremental_run
from areacast.plans.lake import Lake
from areacast.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, INCIDENT_SCHEMA


def feed_row(seq, id_, when, ptype="THEFT", area="7", lat="41.5", batch="b", **extra):
    row = {c: None for c in BRONZE_COLUMNS}
    row.update(id=id_, case_number=f"C{id_}", date=when, primary_type=ptype,
               community_area=area, district="4", beat="0421", ward="12", year="2024",
               latitude=lat, longitude="-87.6", x_coordinate="1", y_coordinate="2",
               arrest=False, domestic=False, updated_on="2024-03-05T00:00:00.000",
               batch=batch, _seq=seq)
    row.update(extra)
    return tuple(row[c] for c in BRONZE_COLUMNS)


def feed(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


# -- cleaning ------------------------------------------------------------------

CLEANING_ROWS = [
    feed_row(0, "1", "2024-03-02T09:00:00.000"),
    feed_row(1, "2", "2024-03-02T08:00:00.000", area=None),
    feed_row(2, "2", "2024-03-01T23:00:00.000"),
    feed_row(3, "3", "2024-03-01T22:00:00.000", ptype="BATTERY", area="007", lat="abc"),
    feed_row(4, "4", "2024-03-01T21:00:00.000", ptype=None),
    feed_row(5, "5", "2024-03-01T20:00:00.000", area="12.0", lat="NaN"),
    feed_row(6, "6", "not a date"),
]


def test_cleaning_keeps_first_delivery_then_drops_incomplete(spark):
    out = {r["id"]: r for r in cleaning.clean_batch(feed(spark, CLEANING_ROWS)).collect()}
    assert sorted(out) == ["1", "3", "5"]
    assert out["3"]["community_area"] == 7 and out["3"]["latitude"] is None
    assert out["5"]["community_area"] == 12 and out["5"]["latitude"] is None
    assert out["1"]["date"] == datetime(2024, 3, 2, 9, 0)


def test_rejection_reasons(spark):
    reasons = {r["_seq"]: r["reason"] for r in
               cleaning.rejection_reasons(feed(spark, CLEANING_ROWS)).collect()}
    assert reasons == {0: None, 1: "missing_community_area", 2: "duplicate", 3: None,
                       4: "missing_primary_type",
                       5: None, 6: "missing_date"}


@pytest.mark.parametrize("drop", ["beat", "updated_on"])
def test_batch_without_required_column_fails(spark, drop):
    with pytest.raises(cleaning.BatchValidationError):
        cleaning.clean_batch(feed(spark, CLEANING_ROWS).drop(drop))


def test_fractional_code_fails_the_batch(spark):
    rows = CLEANING_ROWS + [feed_row(7, "7", "2024-03-01T20:00:00.000", ward="1.5")]
    with pytest.raises(Exception, match="non-integral ward"):
        cleaning.clean_batch(feed(spark, rows)).collect()


def test_timestamp_forms(spark):
    texts = ["2024-03-01T22:00:00.000", "2024-03-01T22:00:00", "2024-03-01 22:00:00",
             "2024-03-01 22:00:00.000", "2024-02-30T25:00:00.000", "03/02/2024 11:00:00 PM",
             "", None]
    rows = [feed_row(i, str(i), t) for i, t in enumerate(texts)]
    got = [r["date"] for r in cleaning.coerce_types(feed(spark, rows)).orderBy("_seq").collect()]
    ok = datetime(2024, 3, 1, 22, 0)
    assert got == [ok, ok, ok, None, None, None, None, None]


# -- rates and panel -----------------------------------------------------------

def incidents(spark, rows):
    """rows: (id, timestamp, area, arrest, domestic)"""
    full = [(i, None, ts, None, "THEFT", None, None, None, None, area, None, None, None, None,
             None, None, None, arrest, dom, None, None) for i, ts, area, arrest, dom in rows]
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def test_rates_round_half_up_from_exact_fraction(spark):
    day = datetime(2024, 3, 1, 12)
    rows = ([(f"a{i}", day, 1, i < 5, False) for i in range(11)]
            + [(f"b{i}", day, 2, i < 1, False) for i in range(32)]
            + [("c1", day, 3, True, None), ("c2", day, 3, None, None)])
    rates = {r["community_area"]: r["arrest_rate"]
             for r in panel.daily_rates(incidents(spark, rows)).collect()}
    assert rates == {1: 0.4545, 2: 0.0313, 3: 0.5}


def test_daily_row_without_incidents_gets_zero_rates(spark):
    daily = spark.createDataFrame([(date(2024, 3, 1), 9, 4)], "date date, community_area bigint, "
                                  "crime_count bigint")
    row = panel.panel_from_daily(daily, incidents(spark, [("x", datetime(2024, 3, 2), 9, True,
                                                           True)])).first()
    assert (row["crime_count"], row["arrest_rate"], row["domestic_rate"]) == (4, 0.0, 0.0)


# -- first write wins across two daily runs ------------------------------------

def test_first_write_wins_and_recompute(spark, tmp_path):
    rows = [feed_row(0, "1", "2024-03-02T01:00:00.000", batch="20240302"),
            feed_row(0, "2", "2024-03-02T12:00:00.000", batch="20240303"),
            feed_row(1, "3", "2024-03-02T18:00:00.000", batch="20240303"),
            feed_row(2, "4", "2024-03-03T02:00:00.000", batch="20240303")]
    landed = feed(spark, rows)
    results = {}
    for mode in ("insert", "recompute"):
        lake = Lake(str(tmp_path / mode))
        for _ in range(2):  # the replay of both runs must change nothing
            for batch in ("20240302", "20240303"):
                incremental_run(spark, lake, landed, batch, daily_mode=mode)
        assert lake.read_store(spark).count() == 4
        results[mode] = {(r["date"].day, r["crime_count"]) for r in lake.read_daily(spark).collect()}
    assert results["insert"] == {(2, 1), (3, 1)}
    assert results["recompute"] == {(2, 3), (3, 1)}


# -- training windows -----------------------------------------------------------

def test_training_windows_count_rows_not_days(spark):
    start = date(2024, 1, 1)
    rows = [(start + timedelta(days=2 * i), 1, i + 1, 0.0, 0.0) for i in range(32)]
    rows += [(start + timedelta(days=i), 2, 5, 0.0, 0.0) for i in range(30)]
    p = spark.createDataFrame(rows, "date date, community_area bigint, crime_count bigint, "
                              "arrest_rate double, domestic_rate double")
    got = [tuple(r) for r in features.training_features(p).orderBy("date").select(
        "crime_count", "lag_1", "lag_7", "lag_30", "rolling_avg_7", "rolling_avg_30").collect()]
    assert got == [(31, 30, 24, 1, 27.0, 15.5), (32, 31, 25, 2, 28.0, 16.5)]


# -- forecast features ------------------------------------------------------------

@pytest.mark.parametrize("n,expected", [
    (3, (3.0, 2.0, 2.0, 2.0, 2.0)),
    (10, (10.0, 4.0, 5.5, 7.0, 5.5)),
    (70, (70.0, 64.0, 41.0, 67.0, 55.5)),
])
def test_forecast_features_fall_back_to_the_mean(spark, n, expected):
    start = date(2024, 1, 1)
    rows = [(start + timedelta(days=i), 5, i + 1, 0.1, 0.2) for i in range(n)]
    p = spark.createDataFrame(rows, "date date, community_area bigint, crime_count bigint, "
                              "arrest_rate double, domestic_rate double")
    out = history.forecast_features(history.recent_history(p), 7).orderBy("step").collect()
    assert len(out) == 7
    assert {(r["lag_1"], r["lag_7"], r["lag_30"], r["rolling_avg_7"], r["rolling_avg_30"])
            for r in out} == {expected}
    assert out[0]["date"] == start + timedelta(days=n)


def test_no_forecast_rows_below_one_day(spark):
    p = spark.createDataFrame([(date(2024, 1, 1), 5, 3, 0.0, 0.0)],
                              "date date, community_area bigint, crime_count bigint, "
                              "arrest_rate double, domestic_rate double")
    assert history.forecast_features(p, 0).count() == 0


# -- calendar -------------------------------------------------------------------

def test_calendar_parts(spark):
    days = [("2024-02-29", 3, 9, 1, 0, 1), ("2024-03-01", 4, 9, 1, 0, 2),
            ("2024-11-30", 5, 48, 4, 1, 4), ("2024-12-30", 0, 1, 4, 0, 1),
            ("2027-01-03", 6, 53, 1, 1, 1)]
    df = spark.createDataFrame([(d,) for d, *_ in days], "d string").select(
        F.to_date("d").alias("date"))
    got = features.with_calendar(df).orderBy("date").select(
        "day_of_week", "week_of_year", "quarter", "is_weekend", "season").collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in days]


# -- split, folds, metrics, rounding -------------------------------------------------

def test_holdout_and_folds(spark):
    rows = [(date(2024, 1, 1) + timedelta(days=i), 1 + i // 4, i) for i in range(11)]
    df = spark.createDataFrame(rows, "date date, community_area bigint, v bigint")
    marked = evaluation.mark_holdout(df, ["community_area", "date"])
    test_rows = sorted(r["v"] for r in marked.where("is_test").collect())
    assert test_rows == [8, 9, 10]
    folds = evaluation.assign_folds(marked.where("not is_test"), ["community_area", "date"])
    sizes = sorted((r["fold"], r["n"]) for r in folds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n")).collect())
    assert sizes == [(0, 3), (1, 3), (2, 2)]
    assert [r["fold"] for r in folds.orderBy("v").collect()] == [0, 0, 0, 1, 1, 1, 2, 2]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 3.0)],
                               "crime_count bigint, prediction double")
    assert tuple(evaluation.regression_metrics(df).first()) == (0.5, 0.7071, 0.6)


@pytest.mark.parametrize("preds,r2", [([5.0, 5.0], 1.0), ([5.0, 6.0], 0.0)])
def test_r2_with_constant_labels(spark, preds, r2):
    df = spark.createDataFrame([(5, p) for p in preds], "crime_count bigint, prediction double")
    assert evaluation.regression_metrics(df).first()["r2"] == r2


def test_clamp_and_rounding(spark):
    df = spark.createDataFrame([(-0.3,), (2.125,), (3.456,), (0.125,), (0.375,), (2.675,)],
                               "raw double")
    got = [r[0] for r in df.select(clamp_forecast(F.col("raw"))).collect()]
    assert got == [0.0, 2.12, 3.46, 0.12, 0.38, 2.67]


def test_rate_formula_matches_exact_fractions(spark):
    from fractions import Fraction
    pairs = [(k, n) for n in range(1, 60) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = {(r["k"], r["n"]): r["r"] for r in
           df.select("k", "n", rate_4dp(F.col("k"), F.col("n")).alias("r")).collect()}
    for (k, n), r in got.items():
        exact = Fraction(k, n) * 10000
        want = int(exact + Fraction(1, 2)) / 10000
        assert r == want, (k, n)


def test_half_even_matches_python_round(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.uniform(-50, 50) for _ in range(2000)] + [k / 8 for k in range(-80, 80)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(half_even(F.col("v"), 2)).collect()]
    assert got == [round(v, 2) for v in values]
