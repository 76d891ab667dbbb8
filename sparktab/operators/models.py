"""Classifier presets from the parameter grid, as Spark ML estimators.

A grid row's ``params`` struct sets only its non-null fields; the rest stay
at the library's defaults. Every tree-based model gets a fixed seed so a
refit on the same data gives the same model.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame, functions as F

SEED = 42

FAMILIES = {
    "logistic_regression": LogisticRegression,
    "decision_tree": DecisionTreeClassifier,
    "random_forest": RandomForestClassifier,
    "gbt_classifier": GBTClassifier,
}

# Grid field -> estimator param name, per family.
PARAM_NAMES = {
    "logistic_regression": {"max_iter": "maxIter", "reg_param": "regParam", "elastic_net_param": "elasticNetParam",
                            "tol": "tol", "threshold": "threshold", "aggregation_depth": "aggregationDepth"},
    "decision_tree": {"max_depth": "maxDepth", "max_bins": "maxBins",
                      "min_instances_per_node": "minInstancesPerNode", "impurity": "impurity"},
    "random_forest": {"max_depth": "maxDepth", "max_bins": "maxBins", "min_instances_per_node": "minInstancesPerNode",
                      "impurity": "impurity", "num_trees": "numTrees",
                      "feature_subset_strategy": "featureSubsetStrategy", "subsampling_rate": "subsamplingRate"},
    "gbt_classifier": {"max_iter": "maxIter", "max_depth": "maxDepth", "max_bins": "maxBins"},
}


def new_estimator(family: str, features_col: str = "features_vec", label_col: str = "label", seed: int = SEED):
    est = FAMILIES[family](featuresCol=features_col, labelCol=label_col)
    if est.hasParam("seed") and family != "logistic_regression":
        est.setSeed(seed)
    return est


def param_map(est, family: str, params: dict) -> dict:
    """Estimator param map for the non-null fields of one grid row's params."""
    out = {}
    for field, name in PARAM_NAMES[family].items():
        v = params.get(field)
        if v is not None:
            out[est.getParam(name)] = v
    return out


def grid_rows(grid: DataFrame, family: str, purpose: str) -> list[tuple[int, dict]]:
    """(setting_id, params dict) of one family and purpose, by setting_id."""
    rows = (grid.where((F.col("model") == family) & (F.col("purpose") == purpose))
            .orderBy("setting_id").collect())
    return [(r["setting_id"], r["params"].asDict()) for r in rows]


def preset(grid: DataFrame, family: str, purpose: str, **kwargs):
    """(setting_id, configured estimator) for the single preset row of a family and purpose."""
    rows = grid_rows(grid, family, purpose)
    if len(rows) != 1:
        raise ValueError(f"expected one {purpose} setting for {family}, found {len(rows)}")
    sid, params = rows[0]
    est = new_estimator(family, **kwargs)
    return sid, est.copy(param_map(est, family, params))
