"""Training, scoring and forecasting queries.

Fitted models and search results live below the shared work root
(``<root>/models/``). Queries that need "the trained model" load the one the
training query saved and train it first if there is none. A model search is
the expensive step, so its result table is kept under a content fingerprint
of the rows it was run on: running the same search on the same rows again
reads the table instead of refitting every candidate.
"""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from areacast.functions.rounding import clamp_forecast
from areacast.operators import features as feat
from areacast.operators import history, panel
from areacast.operators.boosting import TREE_SCHEMA
from areacast.operators.distributions import quantile_cuts
from areacast.operators.evaluation import errors_by_area, regression_metrics
from areacast.plans import model as m
from areacast.plans.panel_reports import CHRONOLOGICAL_ORDER, HOLDOUT_ORDER
from areacast.schemas import AREA, LABEL
from areacast.session import shared_work_root
from areacast.sources.tables import read_incidents

TRAINED = "count_model"
CHRONOLOGICAL = "count_model_chronological"
BACKTEST_CUT = "2024-04-23"


def models_root(spark: SparkSession) -> str:
    return f"{shared_work_root(spark)}/models"


def model_path(spark: SparkSession, name: str) -> str:
    return f"{models_root(spark)}/{name}"


def save_model(spark: SparkSession, model: list[Row], path: str) -> None:
    """Save a model's trees, replacing any model at ``path``."""
    spark.createDataFrame(model, TREE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> list[Row] | None:
    """The model saved at ``path``, or None if there is none."""
    try:
        return sorted(spark.read.schema(TREE_SCHEMA).parquet(path).collect())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_incidents(spark, tables_dir, "raw_crimes")


def _features(spark: SparkSession, tables_dir: str, rate_lag: int = 0,
              cut: date | None = None) -> DataFrame:
    incidents = _incidents(spark, tables_dir)
    if cut is not None:
        incidents = incidents.where(F.col("date") < F.lit(datetime.combine(
            cut + timedelta(days=1), datetime.min.time())).cast("timestamp_ntz"))
    return feat.training_features(panel.panel_from_incidents(incidents), rate_lag=rate_lag)


def cached_search(spark: SparkSession, train_with_folds: DataFrame,
                  candidates: list[dict] | None = None) -> m.SearchResult:
    """The search over ``candidates`` on these rows, read from the search
    table if the same rows were searched before, else run and saved."""
    cands = candidates if candidates is not None else m.sample_candidates()
    key = f"{m.fingerprint(train_with_folds)}-{candidates_key(cands)}"
    path = f"{models_root(spark)}/searches/{key}"
    try:
        rows = spark.read.parquet(path).orderBy("candidate").collect()
        if len(rows) == len(cands):
            return m.SearchResult(cands, [r["mean_cv_mae"] for r in rows])
    except AnalysisException:
        pass
    result = m.search(train_with_folds, cands)
    result.table(spark).coalesce(1).write.mode("overwrite").parquet(path)
    return result


def candidates_key(candidates: list[dict]) -> str:
    return hashlib.sha1(json.dumps(candidates, sort_keys=True).encode()).hexdigest()[:12]


def trained_path(spark: SparkSession, name: str, features: DataFrame,
                 candidates: list[dict] | None = None) -> str:
    """Where the model ``name`` chosen from these candidates on exactly these
    feature rows is saved."""
    chosen_from = candidates_key(candidates or m.sample_candidates())
    return f"{model_path(spark, name)}/{m.fingerprint(features)}-{chosen_from}"


def _train(spark: SparkSession, features: DataFrame, order_cols: list[str],
           name: str, candidates: list[dict] | None = None) -> m.TrainingRun:
    train, _ = m.split_and_fold(features, order_cols)
    result = cached_search(spark, train, candidates)
    run = m.train_model(features, order_cols, candidates=result.candidates, cached_search=result)
    path = trained_path(spark, name, features, candidates)
    save_model(spark, run.model, path)
    reports = f"{path}-report"
    run.metrics.coalesce(1).write.mode("overwrite").parquet(f"{reports}/metrics")
    run.importances.coalesce(1).write.mode("overwrite").parquet(f"{reports}/importances")
    result.table(spark).coalesce(1).write.mode("overwrite").parquet(f"{reports}/search")
    return run


def trained_model(spark: SparkSession, tables_dir: str) -> list[Row]:
    """The count model saved for these tables, trained first if there is none."""
    features = _features(spark, tables_dir)
    model = load_model(spark, trained_path(spark, TRAINED, features))
    if model is None:
        model = _train(spark, features, HOLDOUT_ORDER, TRAINED).model
    return model


def train_and_save(spark: SparkSession, features: DataFrame) -> m.TrainingRun:
    """Search, fit and save the count model for these feature rows, with its reports."""
    return _train(spark, features, HOLDOUT_ORDER, TRAINED)


# -- queries -----------------------------------------------------------------

def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The random search: 30 grid candidates, 3 ordered folds, mean CV MAE."""
    train, _ = m.split_and_fold(_features(spark, tables_dir), HOLDOUT_ORDER)
    return cached_search(spark, train).table(spark)


def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training run; returns the holdout rows with their predictions.
    Saves the model and its metrics and importance reports."""
    run = _train(spark, _features(spark, tables_dir), HOLDOUT_ORDER, TRAINED)
    return run.holdout


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit with default settings on the training rows; holdout predictions."""
    train, test = m.split_and_fold(_features(spark, tables_dir), HOLDOUT_ORDER)
    model = m.fit(train.drop("fold"), m.DEFAULT_PARAMS)
    return m.score(model, test).select("date", AREA, LABEL, "prediction")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised importance of each feature in the saved model, ranked."""
    return m.importance_table(spark, trained_model(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a model just trained, before and after a save and load."""
    rows = _features(spark, tables_dir)
    model = _train(spark, rows, HOLDOUT_ORDER, TRAINED).model
    loaded = load_model(spark, trained_path(spark, TRAINED, rows))
    before = m.score(model, rows).withColumnRenamed("prediction", "prediction_before")
    return m.score(loaded, before).select(
        "date", AREA, "prediction_before", F.col("prediction").alias("prediction_after"))


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded predictions of the saved model for every training row."""
    model = trained_model(spark, tables_dir)
    return m.score(model, _features(spark, tables_dir)).select("date", AREA, LABEL, "prediction")


def model_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and R squared of the saved model."""
    model = trained_model(spark, tables_dir)
    _, test = m.split_and_fold(_features(spark, tables_dir), HOLDOUT_ORDER)
    return regression_metrics(m.score(model, test))


def raw_forecast(model: list[Row], panel_rows: DataFrame, days: int = history.FORECAST_DAYS) -> DataFrame:
    """The unrounded ``prediction`` for ``days`` days after each area's last
    panel day, all areas in one job."""
    rows = history.forecast_features(history.recent_history(panel_rows), days)
    return m.score(model, rows).select("date", AREA, "prediction")


def forecast(model: list[Row], panel_rows: DataFrame, days: int = history.FORECAST_DAYS,
             areas: list[int] | None = None) -> DataFrame:
    """The forecast of the given or all areas, rounded to 2 places (ties to
    even) and floored at 0."""
    if areas is not None:
        panel_rows = panel_rows.where(F.col(AREA).isin(areas))
    return raw_forecast(model, panel_rows, days).select(
        "date", AREA, clamp_forecast(F.col("prediction")).alias("predicted_crimes"))


def forecast_job(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The next ``days`` days' forecast for every area."""
    model = trained_model(spark, tables_dir)
    return forecast(model, panel.panel_from_incidents(_incidents(spark, tables_dir)), days)


def forecast_area(spark: SparkSession, tables_dir: str, community_area: int = 43,
                  days: int = 7) -> DataFrame:
    """The forecast of one area for ``days`` days."""
    model = trained_model(spark, tables_dir)
    return forecast(model, panel.panel_from_incidents(_incidents(spark, tables_dir)), days,
                    areas=[community_area])


def train_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training without both leaks: time-ordered holdout and folds, and the
    previous row's rates. Returns holdout predictions; saves its own model."""
    features = _features(spark, tables_dir, rate_lag=1)
    return _train(spark, features, CHRONOLOGICAL_ORDER, CHRONOLOGICAL).holdout


def forecast_backtest(spark: SparkSession, tables_dir: str, cut: str = BACKTEST_CUT) -> DataFrame:
    """Train on days up to ``cut``, forecast 7 days per area, and attach the
    actual count of each forecast day (NULL when it had no incident)."""
    cut_day = date.fromisoformat(cut)
    features = _features(spark, tables_dir, cut=cut_day)
    run = _train(spark, features, HOLDOUT_ORDER, f"backtest-{cut}")
    incidents = _incidents(spark, tables_dir)
    upto = incidents.where(F.col("date").cast("date") <= F.lit(cut_day))
    predicted = forecast(run.model, panel.panel_from_incidents(upto))
    actual = panel.daily_counts(incidents).withColumnRenamed("crime_count", "actual_count")
    return predicted.join(actual, ["date", AREA], "left").select(
        "date", AREA, "predicted_crimes", "actual_count")


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast with a 90% interval: the 5% and 95% quantiles of the saved
    model's errors on the holdout, pooled over areas, around each prediction."""
    model = trained_model(spark, tables_dir)
    _, test = m.split_and_fold(_features(spark, tables_dir), HOLDOUT_ORDER)
    errors = m.score(model, test).select((F.col(LABEL) - F.col("prediction")).alias("error"))
    low, high = quantile_cuts(errors, "error", [1, 19], 20).first()["cuts"]
    predicted = F.col("prediction")
    return raw_forecast(model, panel.panel_from_incidents(_incidents(spark, tables_dir))).select(
        "date", AREA, clamp_forecast(predicted).alias("predicted_crimes"),
        clamp_forecast(predicted + F.lit(low)).alias("lower"),
        clamp_forecast(predicted + F.lit(high)).alias("upper"))


def forecast_error_by_area(spark: SparkSession, tables_dir: str, cut: str = BACKTEST_CUT) -> DataFrame:
    """Per area, the backtest's error beside that of predicting the area's mean
    count up to the cut; shows where the model is weak."""
    known = panel.panel_from_incidents(_incidents(spark, tables_dir)).where(F.col("date") <= F.lit(cut).cast("date"))
    return errors_by_area(forecast_backtest(spark, tables_dir, cut), known)
