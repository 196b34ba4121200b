"""Model persistence: ``saved_models`` has one row per model and ``tree_nodes`` has one row per node.

Newly trained models use the same two tables as archived models, so every operator works on both.
"""

import json
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    shiftleft,
    when,
)

from sigsift.functions.arrays import column_values
from sigsift.operators.ordered import exclusive_cumsum
from sigsift.runtime import (
    collect_bounded,
    map_batches,
    resolve_output_dir,
    create_small_df,
    write_tables,
)
from sigsift.schema import FEATURES
from sigsift.sources import files
from sigsift.trees import nodes as node_tables
from sigsift.trees.model import ModelChunk, TreeModel
from sigsift.trees.nodes import (
    NODE,
    sort_breadth_first,
    filter_leaves,
    concat_nodes,
    exclusive_cumsum_by_tree,
)

MAX_MODELS = 10_000

_CATALOG_SCHEMA = "model_id bigint, model_name string, learner string, base_margin double, params string, features array<string>"
_NODES_SCHEMA = (
    "model_id bigint, tree_no int, node_no int, left_no int, right_no int, feature string, threshold double, "
    "missing_left boolean, leaf_value double, cover double, gain double"
)


def _build_node_lookup(
    rows: pa.Table, features: Sequence[str]
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that looks up stored nodes by zero-based tree index and node number.

    A split node is returned as an open (unexpanded) leaf with its two child node numbers packed into ``key``.
    """
    nodes = np.zeros(len(rows), NODE)
    nodes["tree"], nodes["left"] = (
        np.unique(column_values(rows, "tree_no"), return_inverse=True)[1],
        -1,
    )
    children = np.column_stack(
        [column_values(rows, "left_no"), column_values(rows, "right_no")]
    ).astype(np.int32)
    nodes["key"], nodes["open"] = children.view(np.uint64).ravel(), children[:, 0] != -1
    nodes["feature"] = (
        pc.index_in(rows["feature"], pa.array(features, pa.string()))
        .fill_null(0)
        .to_numpy()
    )
    nodes["value"] = column_values(rows, "leaf_value")
    for name in ("threshold", "missing_left", "cover", "gain"):
        nodes[name] = column_values(rows, name)
    keys = (nodes["tree"].astype(np.int64) << 32) + column_values(rows, "node_no")
    sort_order = keys.argsort()
    visited = np.zeros(len(keys), bool)

    def lookup_nodes(tree_indices, node_numbers):
        lookup_keys = (tree_indices.astype(np.int64) << 32) + node_numbers
        positions = keys.searchsorted(lookup_keys, sorter=sort_order)
        if (
            (positions == len(keys)).any()
            or (keys[sort_order[positions]] != lookup_keys).any()
            or visited[positions].any()
        ):
            raise ValueError("The stored nodes do not form whole trees")
        visited[positions] = True
        return nodes.take(sort_order[positions])

    return lookup_nodes


def _link_children(
    nodes: np.ndarray, lookup_nodes: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Look up the children of all open leaves, append them to the node table and link them to their parents."""
    parents = np.flatnonzero(nodes["open"])
    children = lookup_nodes(
        nodes["tree"][parents].repeat(2), nodes["key"][parents].view(np.int32)
    )
    children["depth"] = nodes["depth"][parents].repeat(2) + 1
    nodes["left"][parents], nodes["open"][parents] = (
        len(nodes) + 2 * np.arange(len(parents)),
        False,
    )
    return concat_nodes([nodes, children])


def _rows_to_node_table(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Convert the stored rows of complete trees, in any order and numbering, to a node table."""
    lookup_nodes = _build_node_lookup(rows, features)
    nodes = lookup_nodes(np.arange(len(pc.unique(rows["tree_no"]))), 0)
    while nodes["open"].any():
        nodes = _link_children(nodes, lookup_nodes)
    return nodes


def nodes_to_rows(
    nodes: np.ndarray,
    node_numbers: np.ndarray,
    features: Sequence[str],
    tree_offset: int = 0,
) -> pa.Table:
    """Convert nodes and their numbers to ``tree_nodes`` rows, using '', 0 or false for fields that do not apply."""
    is_split = nodes["left"] >= 0
    left_no, right_no = (
        np.where(is_split, node_numbers[nodes["left"] + side], -1) for side in (0, 1)
    )
    return pa.table(
        {
            "model_id": np.ones(len(nodes), np.int64),
            "tree_no": nodes["tree"] + np.int32(tree_offset + 1),
            "node_no": pa.array(node_numbers, pa.int32()),
            "left_no": pa.array(left_no, pa.int32()),
            "right_no": pa.array(right_no, pa.int32()),
            "feature": pa.array([*features, ""]).take(
                np.where(is_split, nodes["feature"], len(features))
            ),
            "threshold": np.where(is_split, nodes["threshold"], 0.0),
            "missing_left": is_split & nodes["missing_left"],
            "leaf_value": np.where(is_split, 0.0, nodes["value"]),
            "cover": nodes["cover"].copy(),
            "gain": np.where(is_split, nodes["gain"], 0.0),
        }
    )


def write_node_rows(spark: SparkSession, rdds: Iterable[RDD]) -> DataFrame:
    """Write RDDs of ``nodes_to_rows`` tables from the executors to the shared folder, one RDD at a time."""

    def deserialize_batches(batches):
        for batch in batches:
            for payload in batch["rows"].to_pylist():
                yield from pickle.loads(payload).to_batches()

    paths = []
    for rdd in rdds:
        paths.append(resolve_output_dir(spark))
        serialized_df = spark.createDataFrame(
            rdd.map(lambda rows: (pickle.dumps(rows),)), "rows binary"
        )
        map_batches(serialized_df, deserialize_batches, _NODES_SCHEMA).write.parquet(
            paths[-1]
        )
        rdd.cleanShuffleDependencies()
    return spark.read.schema(_NODES_SCHEMA).parquet(*paths)


class LazyModelParts:
    """The chunks of one model, each loaded on demand from its stored nodes."""

    def __init__(self, stored: DataFrame, features: Sequence[str]):
        self.stored, self._features = stored, features
        half_max_nodes = node_tables.MAX_NODES // 2
        node_offset = exclusive_cumsum(
            "count", Window.partitionBy("model_id").orderBy("tree_no")
        )
        spans_df = (
            stored.groupBy("model_id", "tree_no")
            .count()
            .withColumns(
                {
                    "part": floor(node_offset / half_max_nodes),
                    "alone": col("count") > half_max_nodes,
                }
            )
            .groupBy("part", "alone")
            .agg(F.min("tree_no"), F.max("tree_no"), count("*"), F.sum("count"))
        )
        self._spans = sorted(span[2:] for span in spans_df.collect())

    def __iter__(self) -> Iterator[ModelChunk]:
        tree_offset = 0
        for first_tree, last_tree, n_trees, n_nodes in self._spans:
            span_df = self.stored.filter(col("tree_no").between(first_tree, last_tree))
            if n_nodes <= node_tables.MAX_NODES:
                yield ModelChunk(
                    _rows_to_node_table(span_df.toArrow(), self._features), tree_offset
                )
            else:
                yield from (
                    ModelChunk(nodes, tree_offset) for nodes in self._pieces(span_df)
                )
            tree_offset += n_trees

    def _pieces(self, tree_df: DataFrame) -> Iterator[np.ndarray]:
        """Load one tree level by level, splitting its open leaves across chunks when it would exceed ``MAX_NODES``."""

        def fetch_nodes(tree_indices, node_numbers):
            keys_df = tree_df.sparkSession.createDataFrame(
                pa.table({"node_no": node_numbers})
            )
            return _build_node_lookup(
                tree_df.join(keys_df, "node_no", "left_semi").toArrow(), self._features
            )(tree_indices, node_numbers)

        pending = [fetch_nodes(*np.zeros((2, 1), np.int32))]
        while pending:
            nodes = _link_children(pending.pop(), fetch_nodes)
            open_leaves = np.flatnonzero(nodes["open"])
            if not len(open_leaves):
                yield nodes
            elif len(nodes) + 2 * len(open_leaves) <= node_tables.MAX_NODES:
                pending.append(nodes)
            else:
                if (
                    is_loaded_leaf := (nodes["left"] < 0)
                    & ~nodes["open"]
                    & (nodes["value"] != 0)
                ).any():
                    yield filter_leaves(nodes, is_loaded_leaf)
                halves = filter(len, np.array_split(open_leaves, 2))
                pending += [
                    filter_leaves(nodes, np.isin(np.arange(len(nodes)), half))
                    for half in halves
                ]


def _parse_params(params_json: str | None) -> dict:
    """Parse stored parameters. They are informational only, so invalid ones yield an empty dict instead of an error."""
    try:
        return dict(json.loads(params_json))
    except (TypeError, ValueError):
        return {}


def read_models(
    saved_models: DataFrame, tree_nodes: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, TreeModel]:
    """Return the models in ``saved_models`` by name. ``features`` is the default for models with no feature list."""
    catalog = collect_bounded(saved_models, MAX_MODELS, "saved models")
    nodes_df = tree_nodes.filter(
        col("model_id").isin([entry.model_id for entry in catalog])
    )
    model_stats = nodes_df.groupBy("model_id").agg(
        count("*").alias("n_nodes"),
        count_if(col("node_no") == 0).alias("n_trees"),
        collect_set(when(col("left_no") != -1, col("feature"))).alias("used"),
    )
    model_stats = {stats.model_id: stats for stats in model_stats.collect()}
    collected_nodes = (
        nodes_df.toArrow()
        if sum(stats.n_nodes for stats in model_stats.values()) <= node_tables.MAX_NODES
        else None
    )

    models = {}
    for entry in sorted(catalog, key=lambda entry: entry.model_id):
        if entry.model_id not in model_stats:
            raise ValueError(f"The model {entry.model_name!r} has no trees")
        stats = model_stats[entry.model_id]
        declared_features = entry.asDict().get("features") or features
        feature_names = (
            *declared_features,
            *sorted(set(stats.used) - set(declared_features)),
        )
        if collected_nodes is None:
            chunks = LazyModelParts(
                nodes_df.filter(col("model_id") == entry.model_id), feature_names
            )
        else:
            chunks = [
                ModelChunk(
                    _rows_to_node_table(
                        collected_nodes.filter(pc.field("model_id") == entry.model_id),
                        feature_names,
                    )
                )
            ]
        params = _parse_params(entry.params)
        models[entry.model_name] = TreeModel(
            entry.learner,
            feature_names,
            stats.n_trees,
            chunks,
            entry.base_margin,
            params,
        )
    return models


def read_model(saved_models: DataFrame, tree_nodes: DataFrame, name: str) -> TreeModel:
    models = read_models(saved_models.filter(col("model_name") == name), tree_nodes)
    if name not in models:
        raise ValueError(f"There is no saved model named {name!r}")
    return models[name]


def model_to_tables(
    spark: SparkSession, model: TreeModel, name: str
) -> dict[str, DataFrame]:
    """Convert a model to its ``saved_models`` and ``tree_nodes`` tables."""
    entry = (
        1,
        name,
        model.learner,
        model.base_margin,
        json.dumps(dict(model.params)),
        list(model.features),
    )
    if isinstance(model.parts, LazyModelParts):
        nodes_df = model.parts.stored.withColumn("model_id", lit(1).cast("long"))
    else:
        nodes = sort_breadth_first(model.nodes)
        nodes_df = spark.createDataFrame(
            nodes_to_rows(
                nodes, exclusive_cumsum_by_tree(nodes["tree"]), model.features
            )
        )
    node_id = shiftleft(col("tree_no").cast("long"), 32) + col("node_no")
    return {
        "saved_models": create_small_df(spark, [entry], _CATALOG_SCHEMA),
        "tree_nodes": nodes_df.withColumn("node_id", node_id),
    }


def get_model_dir(models_dir: str, name: str) -> str:
    if (
        not name
        or name[0] in "._"
        or any(character in name for character in "/\\:*?[]{}")
    ):
        raise ValueError(f"{name!r} cannot name a model's folder")
    return f"{models_dir.rstrip('/')}/{name}"


def save_model(
    spark: SparkSession, model: TreeModel, models_dir: str, name: str
) -> str:
    """Publish a model, superseding any previous version with the same name, and return its path."""
    with files.publishing(spark, get_model_dir(models_dir, name)) as version_path:
        write_tables(spark, version_path, model_to_tables(spark, model, name))
    return version_path


def load_model(spark: SparkSession, models_dir: str, name: str) -> TreeModel:
    """Load the latest published version of a model using only its saved files."""
    version_path = files.require_latest_version(spark, get_model_dir(models_dir, name))
    saved_models = spark.read.schema(_CATALOG_SCHEMA).parquet(
        f"{version_path}/saved_models"
    )
    (model,) = read_models(
        saved_models,
        spark.read.schema(_NODES_SCHEMA).parquet(f"{version_path}/tree_nodes"),
    ).values()
    return model
