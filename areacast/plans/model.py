"""The count model: a boosted-tree regressor over the 15 panel features.

One squared-error model serves every area. Training splits the feature table
with an unshuffled holdout, tunes the model by a seeded random search over a
fixed grid with contiguous folds, refits the chosen candidate on all training
rows, scores the holdout, reports importances and saves the fitted pipeline.

The learner is ``areacast.operators.boosting``: the feature table has a row
per area and day, so each task fits one candidate on all of it.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areacast.operators import boosting
from areacast.operators.evaluation import assign_folds, mark_holdout, regression_metrics
from areacast.schemas import AREA, FEATURES, LABEL

SEED = 42
N_CANDIDATES = 30
N_FOLDS = 3

# The hyper-parameter grid the count model is tuned over (3,840 points), in
# parameter order.
SEARCH_GRID = {
    "n_estimators": [100, 200, 300, 500],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "max_depth": [3, 4, 5, 6, 8],
    "subsample": [0.6, 0.7, 0.8, 1.0],
    "colsample_bytree": [0.6, 0.7, 0.8, 1.0],
    "min_child_weight": [1, 3, 5],
}

# Default settings of a single boosted-tree fit without a search.
DEFAULT_PARAMS = {
    "n_estimators": 100, "learning_rate": 0.3, "max_depth": 6, "subsample": 1.0,
    "colsample_bytree": 1.0, "min_child_weight": 1,
}

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("candidate", T.IntegerType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("mean_cv_mae", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


def sample_candidates(grid: dict = SEARCH_GRID, n: int = N_CANDIDATES,
                      seed: int = SEED) -> list[dict]:
    """``n`` distinct grid points drawn with a fixed seed, in draw order."""
    names = list(grid)
    points = list(itertools.product(*(grid[k] for k in names)))
    picks = random.Random(seed).sample(range(len(points)), min(n, len(points)))
    return [dict(zip(names, points[i])) for i in picks]


#: Order in which rows reach the learner, so that partitions don't matter.
ROW_ORDER = [AREA, "date"]


def fit(train: DataFrame, params: dict = DEFAULT_PARAMS, seed: int = SEED) -> list[Row]:
    """The trees fitted on ``train`` (feature columns plus the label)."""
    return boosting.fit_table(train, FEATURES, LABEL, ROW_ORDER, params, seed)


def score(model: list[Row], rows: DataFrame) -> DataFrame:
    """``rows`` with the model's unrounded ``prediction``."""
    return boosting.with_prediction(model, rows, FEATURES)


@dataclass
class SearchResult:
    candidates: list[dict]
    mean_mae: list[float]

    @property
    def best(self) -> int:
        low = min(self.mean_mae)
        return self.mean_mae.index(low)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, int(c["n_estimators"]), float(c["learning_rate"]), int(c["max_depth"]),
                 float(c["subsample"]), float(c["colsample_bytree"]), int(c["min_child_weight"]),
                 float(m), i == self.best)
                for i, (c, m) in enumerate(zip(self.candidates, self.mean_mae))]
        return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def search(train_with_folds: DataFrame, candidates: list[dict], seed: int = SEED) -> SearchResult:
    """Mean validation MAE of each candidate over the ``fold`` column's folds:
    each (candidate, fold) pair is fitted on the other folds and scored on its
    own, all pairs in parallel."""
    return SearchResult(candidates, boosting.cross_validated(
        train_with_folds, FEATURES, LABEL, ROW_ORDER, candidates, seed))


def fingerprint(df: DataFrame) -> str:
    """A content digest of a table (row count plus an order-independent sum of
    row hashes), used to recognise a training table seen before."""
    cols = sorted(df.columns)
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    n, total = df.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{n}:{total}:{','.join(cols)}".encode()).hexdigest()[:16]


@dataclass
class TrainingRun:
    model: list[Row]
    search: SearchResult | None
    holdout: DataFrame
    metrics: DataFrame
    importances: DataFrame


def feature_importances(model: list[Row], places: int = 4) -> list[tuple[str, float]]:
    """Normalised importance per feature, highest first (ties by name)."""
    raw = [0.0] * len(FEATURES)
    for tree in model:
        for feature, gain in zip(tree.feature, tree.gain):
            raw[feature] += gain
    total = sum(raw)
    shares = [(name, (v / total) if total > 0 else 0.0) for name, v in zip(FEATURES, raw)]
    return sorted(((n, round(v, places)) for n, v in shares), key=lambda t: (-t[1], t[0]))


def importance_table(spark: SparkSession, model: list[Row]) -> DataFrame:
    ranked = feature_importances(model)
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def split_and_fold(features: DataFrame, order_cols) -> tuple[DataFrame, DataFrame]:
    """Training rows with their ``fold`` and the holdout rows."""
    marked = mark_holdout(features, order_cols).cache()
    train = assign_folds(marked.where(~F.col("is_test")).drop("is_test"), order_cols, N_FOLDS)
    test = marked.where(F.col("is_test")).drop("is_test")
    return train, test


def train_model(features: DataFrame, order_cols: tuple[str, ...] = (AREA, "date"),
                candidates: list[dict] | None = None, seed: int = SEED,
                cached_search: SearchResult | None = None) -> TrainingRun:
    """Split, search, refit the chosen candidate on all training rows, score
    the holdout. The holdout never influences the model."""
    spark = features.sparkSession
    train, test = split_and_fold(features, order_cols)
    train = train.cache()
    cands = candidates if candidates is not None else sample_candidates(seed=seed)
    result = cached_search or search(train, cands, seed)
    best = result.candidates[result.best]
    model = fit(train.drop("fold"), best, seed)
    holdout = score(model, test).select("date", AREA, LABEL, "prediction")
    metrics = regression_metrics(holdout)
    return TrainingRun(model, result, holdout, metrics, importance_table(spark, model))

