"""Known answers for the reports on places, versions, missed records and drift.

The incidents are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from areacast.operators.distributions import feature_drift, quantile_cuts
from areacast.operators.evaluation import errors_by_area
from areacast.operators.panel import daily_counts
from areacast.operators.versions import version_history
from areacast.schemas import INCIDENT_SCHEMA
from test_cases import feed, feed_row

DAY = datetime(2024, 3, 1, 12)


def incidents(spark, rows):
    blank = dict.fromkeys(INCIDENT_SCHEMA.names)
    return spark.createDataFrame([tuple({**blank, **row}.values()) for row in rows], INCIDENT_SCHEMA)


def place(i, x, y, kind="THEFT", day=0):
    return dict(id=str(i), x_coordinate=x, y_coordinate=y, primary_type=kind, date=DAY + timedelta(days=day))


def test_versions_take_the_last_delivery(spark):
    store = incidents(spark, [dict(id="1", date=DAY, primary_type="THEFT", community_area=7, arrest=False)])
    landed = [feed_row(0, "1", "2024-03-01T12:00:00", batch="initial", updated_on=None, arrest=True),
              feed_row(5, "1", "2024-03-01T12:00:00", batch="20240601", updated_on="2024-06-01T00:00:00"),
              feed_row(6, "1", "2024-03-01T12:00:00", batch="20240601", updated_on="2024-06-01T00:00:00", arrest=True),
              feed_row(7, "1", "no date", batch="20240602", updated_on="2024-06-02T00:00:00")]
    once, twice = (version_history(store, feed(spark, rows)).orderBy("version").collect()
                   for rows in (landed, landed + landed))
    june = datetime(2024, 6, 1)
    assert [(r.version, r.valid_from, r.valid_to, r.is_current, r.arrest) for r in once] == [
        (1, None, june, False, True), (2, june, None, True, True)]
    assert once == twice


def test_quantiles_are_values_of_the_rows(spark):
    rows = spark.createDataFrame([(float(v),) for v in range(1, 21)] + [(None,)], "v double")
    assert quantile_cuts(rows, "v", [1, 19], 20).first()["cuts"] == [1.0, 19.0]


def test_drift_is_zero_for_equal_rows_and_null_without_rows(spark):
    rows = spark.createDataFrame([(v % 5, v / 7) for v in range(40)], "a long, b double")
    assert [round(r.psi, 12) for r in feature_drift(rows, rows, ["a", "b"]).collect()] == [0, 0]
    moved = feature_drift(rows, rows.withColumn("a", F.col("a") + 3), ["a"]).first()
    assert moved.psi > 0.25 and moved.recent_mean == moved.base_mean + 3
    for one, other in ((rows, rows.limit(0)), (rows.limit(0), rows), (rows.limit(0), rows.limit(0))):
        assert [r.psi for r in feature_drift(one, other, ["a", "b"]).collect()] == [None, None]


def test_errors_by_area(spark):
    forecasts = spark.createDataFrame(
        [(1, 2.0, 3), (1, 5.0, 3), (1, 1.0, None), (2, 1.0, None)],
        "community_area long, predicted_crimes double, actual_count long")
    known = spark.createDataFrame([(1, 2), (1, 4)], "community_area long, crime_count long")
    assert sorted(map(tuple, errors_by_area(forecasts, known).collect())) == [
        (1, 2, 1, 1.5, 0.5, 0.0), (2, 0, 1, None, None, None)]
