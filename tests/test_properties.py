"""Properties that must hold whatever the data's partitioning or batching."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from areacast.operators import features, history, loading, panel
from areacast.plans.jobs import recompute_touched_days
from areacast.plans.lake import Lake
from areacast.sources.tables import read_incidents

SCALE = "sf0.01"


def store(spark, data_root):
    return read_incidents(spark, os.path.join(data_root, SCALE))


def test_features_do_not_depend_on_partitioning(spark, data_root):
    s = store(spark, data_root)
    one = features.training_features(panel.panel_from_incidents(s.coalesce(1)))
    many = features.training_features(panel.panel_from_incidents(s.repartition(13, "id")))
    assert oracle.spark_rows(one) == oracle.spark_rows(many)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(n_batches=st.integers(min_value=1, max_value=4), salt=st.integers(0, 1000))
def test_recompute_counts_equal_the_store_for_any_batching(spark, data_root, tmp_path_factory,
                                                           n_batches, salt):
    s = store(spark, data_root).where(F.col("community_area") <= 20)
    lake = Lake(str(tmp_path_factory.mktemp("recompute")))
    part = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n_batches))
    for b in range(n_batches):
        rows = s.where(part == b)
        lake.append_store(loading.new_incidents(lake.read_store(spark), rows))
        recompute_touched_days(spark, lake, rows)
    want = panel.daily_counts(s)
    assert oracle.spark_rows(lake.read_daily(spark)) == oracle.spark_rows(want)


def test_step_one_forecast_matches_next_training_row(spark, data_root):
    p = panel.panel_from_incidents(store(spark, data_root))
    train = features.training_features(p)
    newest = Window.partitionBy("community_area").orderBy(F.col("date").desc())
    ranked = p.withColumn("_rn", F.row_number().over(newest))
    last_rows = ranked.where("_rn = 1").drop("_rn")
    before_last = ranked.where("_rn > 1").drop("_rn")
    step1 = history.forecast_features(history.recent_history(before_last), 1)
    expected = train.join(last_rows.select("date", "community_area"), ["date", "community_area"])
    cols = ["lag_1", "lag_7", "lag_30", "rolling_avg_7", "rolling_avg_30"]
    got = {r["community_area"]: tuple(float(r[c]) for c in cols) for r in step1.collect()}
    want = {r["community_area"]: tuple(float(r[c]) for c in cols) for r in expected.collect()}
    assert want and all(got[a] == pytest.approx(v, rel=1e-12) for a, v in want.items())
