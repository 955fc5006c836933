"""Why the winner model forecasts what it does: each feature's share in every fixture's log-odds.

A feature's contribution is its Shapley value: how much knowing it moves the
log-odds, averaged over every order in which the features may become known. Where
a tree asks for an unknown feature, both branches count, weighted by the training
rows that went each way.

A leaf is then reached with a weight that is a product over the features on its
path. So the values are exact leaf by leaf, from a small polynomial in the number
of known features, instead of from every subset of features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import factorial, inf

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.history import FEATURES
from crease.plans import winner_model

# Tasks get this module's functions by value, so that workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (value, {feature: (low, high, share)}): the feature's value must lie in (low, high], as that share of training rows did.
Leaf = tuple[float, dict[int, tuple[float, float, float]]]


def tree_leaves(nodes: dict[int, dict], weight: float) -> list[Leaf]:
    """The leaves of one saved tree, their values times `weight`."""
    leaves, open_nodes = [], [(0, {})]
    while open_nodes:
        number, path = open_nodes.pop()
        node = nodes[number]
        if node["leftChild"] < 0:
            leaves.append((node["prediction"] * weight, path))
            continue
        feature, at = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (-inf, inf, 1.0))
        rows = node["impurityStats"][0]
        for child, bounds in ((node["leftChild"], (low, min(high, at))), (node["rightChild"], (max(low, at), high))):
            open_nodes.append((child, path | {feature: (*bounds, share * nodes[child]["impurityStats"][0] / rows)}))
    return leaves


def contributions(x: np.ndarray, leaves: list[Leaf]) -> tuple[np.ndarray, float]:
    """(contributions of each feature for each row of `x`, value with no feature known)."""
    out, base = np.zeros(x.shape), 0.0
    for value, path in leaves:
        base += value * float(np.prod([share for _, _, share in path.values()]))
        fits = {f: ((x[:, f] > low) & (x[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
        orders = [factorial(k) * factorial(len(path) - 1 - k) / factorial(len(path)) for k in range(len(path))]
        for feature, (_, _, share) in path.items():
            # terms[k]: the other features' weights, summed over all ways to know k of them.
            terms = [np.ones(len(x))]
            for other, (_, _, other_share) in path.items():
                if other != feature:
                    terms = [a * other_share + b * fits[other] for a, b in zip([*terms, 0.0], [0.0, *terms])]
            out[:, feature] += value * (fits[feature] - share) * sum(w * t for w, t in zip(orders, terms))
    return out, base


def saved_leaves(spark: SparkSession, path: str) -> list[Leaf]:
    """All leaves of the committed winner model at `path`; a few thousand."""
    stage = f"{winner_model.saved_fit(spark, path)}/model/stages/1_*"
    weights = {r["tree"]: r["weight"] for r in spark.read.parquet(f"{stage}/treesMetadata").toDF("tree", "metadata", "weight").collect()}
    trees: dict[int, dict] = {number: {} for number in weights}
    for row in spark.read.parquet(f"{stage}/data").select("treeID", "nodeData").collect():
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"].asDict(recursive=True)
    # The model's log-odds are twice the weighted sum of its trees.
    return [leaf for number in sorted(trees) for leaf in tree_leaves(trees[number], 2 * weights[number])]


def explain_fixture_forecasts(spark: SparkSession, fixtures: DataFrame, path: str) -> DataFrame:
    """(fixture_id, feature, value, contribution, base_log_odds, team1_win_pct) for every fixture and feature.

    The base and a fixture's contributions add up to the log-odds of its forecast.
    """
    leaves = saved_leaves(spark, path)
    features = winner_model.scoring_features(fixtures, *winner_model.saved_lookups(spark, path))
    scored = winner_model.load_model(spark, path).transform(features)
    rows = scored.select("fixture_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("x"), (vector_to_array("probability")[1] * 100).alias("pct"))
    names = list(FEATURES)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(names))
            shares, base = contributions(x, leaves)
            each = lambda column: column.take(pa.array(np.repeat(np.arange(len(x)), len(names))))
            yield pa.RecordBatch.from_arrays(
                [each(batch.column(0)), pa.array(names * len(x), pa.string()), pa.array(x.ravel()), pa.array(shares.ravel()), pa.array(np.full(x.size, base)), each(batch.column(2))],
                ["fixture_id", "feature", "value", "contribution", "base_log_odds", "team1_win_pct"],
            )

    return rows.mapInArrow(explain, "fixture_id long, feature string, value double, contribution double, base_log_odds double, team1_win_pct double")
