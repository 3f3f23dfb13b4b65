"""Boosted regression trees, with many settings fitted side by side.

The table they learn from has one row per area and day, so it stays small
however many incidents there are, while a search fits it dozens of times.
Spark therefore deals out the fits, not the rows: each task grows the trees of
one setting on NumPy histograms. A fitted model is a table of trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Values of a feature that trees tell apart, by quantile.
BINS = 64
#: Added to each leaf's row count, so that leaves of few rows stay near zero.
SHRINKAGE = 1.0
TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, gain array<double>, leaf array<double>"


def _cuts(values: np.ndarray) -> np.ndarray:
    """At most BINS - 1 values between which the feature is cut."""
    distinct = np.unique(np.quantile(values, np.linspace(0, 1, BINS), method="nearest"))
    return (distinct[:-1] + distinct[1:]) / 2


def grow_trees(x: np.ndarray, y: np.ndarray, params: dict, seed: int) -> list[tuple]:
    """Rows of TREE_SCHEMA; the first tree is a single leaf, the mean of ``y``.

    A tree is a full binary tree by level. A node that isn't worth a split has
    an infinite threshold, which sends all its rows to the left.
    """
    rng, (n, width), depth = np.random.default_rng(seed), x.shape, params["max_depth"]
    cuts = [_cuts(column) for column in x.T]
    codes = np.column_stack([np.searchsorted(own, column) for own, column in zip(cuts, x.T)])
    rows, fitted = np.arange(n), np.full(n, y.mean())
    trees = [(0, [], [], [], [float(y.mean())])]
    for number in range(1, params["n_estimators"] + 1):
        used = rng.random(n) < params["subsample"] if params["subsample"] < 1 else np.ones(n, bool)
        columns = np.sort(rng.choice(width, max(1, round(width * params["colsample_bytree"])), replace=False))
        residual, node = (y - fitted)[used], np.zeros(n, np.int64)
        cells = codes[np.ix_(used, columns)] + BINS * np.arange(len(columns))
        feature, threshold, gain = [], [], []
        for level in range(depth):
            shape = (2**level, len(columns), BINS)
            at = (cells + node[used, None] * (BINS * len(columns))).ravel()
            count = np.bincount(at, minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)
            total = np.bincount(at, np.repeat(residual, len(columns)), np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_count, all_total = count[:, :, -1:], total[:, :, -1:]
            better = (total**2 / (count + SHRINKAGE) + (all_total - total)**2 / (all_count - count + SHRINKAGE)
                      - all_total**2 / (all_count + SHRINKAGE))
            better[np.minimum(count, all_count - count) < params["min_child_weight"]] = 0
            better = better.reshape(2**level, -1)
            best = better.argmax(axis=1)
            worth = better[np.arange(2**level), best]
            split, place = columns[best // BINS], np.where(worth > 1e-9, best % BINS, BINS)
            feature += split.tolist()
            threshold += [float(cuts[f][c]) if c < BINS else np.inf for f, c in zip(split, place)]
            gain += np.where(worth > 1e-9, worth, 0.0).tolist()
            node = 2 * node + (codes[rows, split[node]] > place[node])
        leaf = params["learning_rate"] * np.bincount(node[used], residual, 2**depth) / (
            np.bincount(node[used], minlength=2**depth) + SHRINKAGE)
        fitted += leaf[node]
        trees.append((number, feature, threshold, gain, leaf.tolist()))
    return trees


def predict(trees: Sequence[tuple], x: np.ndarray) -> np.ndarray:
    """The sum of the leaves that each row reaches."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for _, feature, threshold, _, leaf in trees:
        node, first = np.zeros(len(x), np.int64), 0
        feature, threshold = np.array(feature, np.int64), np.array(threshold)
        while first < len(feature):
            right = x[rows, feature[first + node]] > threshold[first + node]
            first, node = 2 * first + 1, 2 * node + right
        total += np.array(leaf)[node]
    return total


def cross_validated(rows: DataFrame, features: list[str], label: str, order: list[str],
                    candidates: list[dict], seed: int) -> list[float]:
    """Mean absolute error of each candidate over the folds in column ``fold``.

    Every pair of candidate and fold is a group of its own, fitted in a task of
    its own on the other folds and scored on its fold.
    """
    folds = [row.fold for row in rows.select("fold").distinct().collect()]
    pairs = F.array(*[F.struct(F.lit(c).alias("candidate"), F.lit(k).alias("held"))
                      for c in range(len(candidates)) for k in folds])

    def scored(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order)
        x, y = group[features].to_numpy(float), group[label].to_numpy(float)
        held = (group["fold"] == key[1]).to_numpy()
        error = np.abs(predict(grow_trees(x[~held], y[~held], candidates[key[0]], seed), x[held]) - y[held]).mean()
        return pd.DataFrame({"candidate": [key[0]], "error": [error]})

    errors = (rows.select(*dict.fromkeys([*order, *features, label, "fold"]), F.explode(pairs).alias("pair"))
              .select("*", "pair.*").drop("pair")
              .repartition(max(1, len(candidates) * len(folds)), "candidate", "held")
              .groupBy("candidate", "held").applyInPandas(scored, "candidate int, error double")
              .groupBy("candidate").agg(F.sort_array(F.collect_list("error")).alias("errors")).collect())
    return [sum(row.errors) / len(row.errors) for row in sorted(errors)]


def fit_table(rows: DataFrame, features: list[str], label: str, order: list[str], params: dict,
              seed: int) -> list[Row]:
    """The trees of one setting fitted on all rows, in the same order whatever the partitions."""
    def grown(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order)
        trees = grow_trees(group[features].to_numpy(float), group[label].to_numpy(float), params, seed)
        return pd.DataFrame(trees, columns=["tree", "feature", "threshold", "gain", "leaf"])

    columns = dict.fromkeys([*order, *features, label])
    return sorted(rows.select(*columns).groupBy().applyInPandas(grown, TREE_SCHEMA).collect())


def with_prediction(trees: list[Row], rows: DataFrame, features: list[str]) -> DataFrame:
    """The rows with the model's unrounded ``prediction``."""
    plain = [tuple(tree) for tree in trees]

    @F.pandas_udf("double")
    def predicted(x: pd.DataFrame) -> pd.Series:
        return pd.Series(predict(plain, x.to_numpy(float)))

    return rows.withColumn("prediction", predicted(F.struct(*features)))
