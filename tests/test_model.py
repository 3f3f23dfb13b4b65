"""Model properties: the search picks one candidate, the fit beats the mean,
a saved model predicts exactly as before, forecasts cover every area."""

import os

import pytest
from pyspark.sql import functions as F

from areacast.operators import panel
from areacast.plans import model as m
from areacast.plans import modelling
from areacast.schemas import AREA, LABEL

SMALL = [
    dict(n_estimators=20, learning_rate=0.2, max_depth=4, subsample=1.0, colsample_bytree=1.0,
         min_child_weight=1),
    dict(n_estimators=10, learning_rate=0.1, max_depth=3, subsample=0.8, colsample_bytree=0.8,
         min_child_weight=3),
]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def run(spark, tables):
    features = modelling._features(spark, tables)
    return m.train_model(features, ("date", AREA), candidates=SMALL)


def test_grid_sample_is_distinct_and_seeded():
    a, b = m.sample_candidates(), m.sample_candidates()
    assert a == b and len(a) == 30
    assert len({tuple(sorted(c.items())) for c in a}) == 30
    for c in a:
        for key, value in c.items():
            assert value in m.SEARCH_GRID[key]


def test_search_chooses_exactly_one(spark, run):
    table = run.search.table(spark).collect()
    assert sum(r["chosen"] for r in table) == 1
    best = min(r["mean_cv_mae"] for r in table)
    assert [r for r in table if r["chosen"]][0]["mean_cv_mae"] == best
    assert all(r["mean_cv_mae"] >= 0 for r in table)


def test_holdout_beats_the_mean_label(spark, tables, run):
    features = modelling._features(spark, tables)
    train, _ = m.split_and_fold(features, ("date", AREA))
    mean_label = train.agg(F.avg(LABEL)).first()[0]
    h = run.holdout
    mae = h.agg(F.avg(F.abs(F.col("prediction") - F.col(LABEL)))).first()[0]
    base = h.agg(F.avg(F.abs(F.lit(mean_label) - F.col(LABEL)))).first()[0]
    assert mae < base


def test_saved_model_predicts_the_same(spark, tables, run, tmp_path):
    path = str(tmp_path / "model")
    modelling.save_model(spark, run.model, path)
    loaded = modelling.load_model(spark, path)
    rows = modelling._features(spark, tables)
    a = m.score(run.model, rows).select("date", AREA, F.col("prediction").alias("a"))
    b = m.score(loaded, rows).select("date", AREA, F.col("prediction").alias("b"))
    assert a.join(b, ["date", AREA]).where(F.col("a") != F.col("b")).count() == 0


def test_forecast_covers_every_area_and_is_never_negative(spark, tables, run):
    p = panel.panel_from_incidents(modelling._incidents(spark, tables))
    out = modelling.forecast(run.model, p, days=7)
    n_areas = p.select(AREA).distinct().count()
    assert out.count() == 7 * n_areas
    assert out.where(F.col("predicted_crimes") < 0).count() == 0
    assert out.groupBy(AREA).count().where("count != 7").count() == 0


def test_importances_are_normalised(spark, run):
    rows = run.importances.collect()
    assert len(rows) == 15
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-3
    assert [r["rank"] for r in rows] == list(range(1, 16))


def test_queries_load_the_saved_model(spark, tables):
    features = modelling._features(spark, tables)
    modelling.train_job(spark, tables)
    panel_rows = panel.panel_from_incidents(modelling._incidents(spark, tables))
    n_areas = panel_rows.select(AREA).distinct().count()
    assert modelling.forecast_job(spark, tables).count() == 7 * n_areas
    area = modelling.forecast_area(spark, tables, community_area=43, days=3).collect()
    assert len(area) == 3 and all(r[AREA] == 43 and r["predicted_crimes"] >= 0 for r in area)
    assert modelling.forecast_area(spark, tables, community_area=999).count() == 0
    assert modelling.feature_importance(spark, tables).count() == 15
    assert modelling.score_features(spark, tables).count() == features.count()
    rt = modelling.model_roundtrip(spark, tables)
    assert rt.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    metrics = modelling.model_metrics_report(spark, tables).first()
    assert metrics["mae"] >= 0 and metrics["rmse"] >= metrics["mae"]


def test_partitions_do_not_change_the_model(spark, tables):
    features = modelling._features(spark, tables)
    fits = [m.fit(features.repartition(n), SMALL[1]) for n in (1, 13)]
    assert fits[0] == fits[1]


def test_training_queries_return_their_rows(spark, tables):
    chosen = [r for r in modelling.tune_model(spark, tables).collect() if r["chosen"]]
    assert len(chosen) == 1
    n_test = modelling.fit_boosted_trees(spark, tables).count()
    assert modelling.train_chronological(spark, tables).count() == n_test
    backtest = modelling.forecast_backtest(spark, tables)
    assert backtest.count() == 7 * backtest.select(AREA).distinct().count()
