"""Builders for small synthetic test inputs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sigsift.runtime import create_small_df

NAN, INF = float("nan"), float("inf")
SYNTHETIC_FEATURES = ("strong", "weak", "twin", "gappy", "noise", "flat")

# Hyperparameters that keep training fast in tests.
FAST_PARAMS = {"n_trees": 4, "max_depth": 2, "learning_rate": 0.5}
FAST_PARAMS_BY_LEARNER = {
    "random_forest": {"n_trees": 5, "max_depth": 3},
    "decision_tree": {"max_depth": 3},
    **dict.fromkeys(
        ["boosted_depthwise", "boosted_stochastic", "boosted_leafwise"], FAST_PARAMS
    ),
}


def make_dataframe(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from lists or arrays. None becomes null; NaN is preserved."""
    return spark.createDataFrame(pa.table(columns))


def make_synthetic_columns(n_events: int, seed: int = 0) -> dict:
    """Generate event columns with informative, redundant, informatively missing, noise and constant features."""
    rng = np.random.default_rng(seed)
    event_type = rng.choice([0, 1, 2, 3, 4, 9], n_events)
    is_signal = event_type < 2
    strong = rng.normal(size=n_events) + 1.8 * is_signal
    columns = {
        "strong": strong,
        "weak": np.round(rng.normal(size=n_events) + 0.7 * is_signal, 1),
        "twin": strong + 0.3 * rng.normal(size=n_events),
        "gappy": np.where(
            rng.random(n_events) < 0.1 + 0.4 * is_signal, NAN, rng.random(n_events)
        ),
        "noise": rng.random(n_events),
        "flat": np.full(n_events, 1.5),
    }
    for name, values in columns.items():
        columns[name] = [None, NAN, INF, -INF, *values[4:].tolist()]
    return {
        "event_id": 3_000_000_000 + 7 * np.arange(n_events),
        **columns,
        "event_type": event_type.astype(np.int32),
    }


def make_synthetic_events(
    spark: SparkSession, n_events: int = 600, seed: int = 0
) -> DataFrame:
    return make_dataframe(spark, **make_synthetic_columns(n_events, seed))


def make_model_tables(
    spark: SparkSession, learner: str, trees: list, base_margin: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Build the catalog and node tables for a single model named ``model``.

    A tree is a leaf (value, cover) or a split (feature, threshold, missing_left, left, right).
    """
    rows = []

    def add_node(tree_no, node_no, node):
        if len(node) == 2:
            rows.append((1, tree_no, node_no, -1, -1, "", 0.0, False, *node, 0.0))
        else:
            # Number children in reverse order, since model readers must not rely on the usual numbering.
            left_no = 3 * node_no + 3
            right_no = 3 * node_no + 1
            cover = add_node(tree_no, left_no, node[3]) + add_node(
                tree_no, right_no, node[4]
            )
            rows.append(
                (1, tree_no, node_no, left_no, right_no, *node[:3], 0.0, cover, 1.0)
            )
        return rows[-1][-2]

    for tree_no, tree in enumerate(trees, 1):
        add_node(tree_no, 0, tree)
    catalog_schema = "model_id long, model_name string, learner string, base_margin double, params string"
    node_schema = (
        "model_id long, tree_no int, node_no int, left_no int, right_no int, feature string, threshold double, "
        "missing_left boolean, leaf_value double, cover double, gain double"
    )
    return create_small_df(
        spark, [(1, "model", learner, base_margin, None)], catalog_schema
    ), create_small_df(spark, rows, node_schema)


def goes_left(value: float | None, threshold: float, missing_left: bool) -> bool:
    return (
        missing_left if value is None or not np.isfinite(value) else value <= threshold
    )


def leaf_value(tree: tuple, event: dict) -> float:
    while len(tree) > 2:
        tree = tree[3] if goes_left(event[tree[0]], *tree[1:3]) else tree[4]
    return tree[0]


def make_random_tree(
    rng: np.random.Generator, features: list[str], depth: int
) -> tuple:
    """Generate an unbalanced tree that often repeats a feature along a path, with thresholds that values can equal."""
    if depth == 0 or rng.random() < 0.1:
        return float(rng.integers(-64, 64) / 64), float(rng.integers(1, 50))
    split = (
        str(rng.choice(features)),
        float(rng.integers(-2, 3) / 2),
        bool(rng.integers(2)),
    )
    return (
        *split,
        make_random_tree(rng, features, depth - 1),
        make_random_tree(rng, features, depth - 1),
    )
