"""Compare each query that has reference SQL against DuckDB, on the supplied tables and on a corrupted, skewed copy."""

import inspect
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sigsift.cli import discover_queries
from sigsift.schema import FEATURES
from tests.builders import INF, NAN
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name, sql in SQL_BY_QUERY.items() if sql]

# Table name -> (deduplication key columns, nullable columns to corrupt).
CORRUPTION_SPECS = {
    "collisions": (["event_id"], [*FEATURES, "event_type", "sample_name"]),
    "collision_feed": (None, [*FEATURES, "event_type", "sample_name", "produced_at"]),
    "event_scores": (
        ["event_id", "model_name"],
        ["fold", "event_type", "score", "scored_at"],
    ),
    "trial_rounds": (["trial_id", "fold", "round_no"], ["valid_auc"]),
    "training_runs": (["run_id"], ["num_features", "training_time", "accuracy", "auc"]),
    "feature_weights": (["study_id", "scorer", "feature"], ["weight"]),
    "feature_sets": (["set_id"], ["features", "selection_time"]),
}


def replace_column(table, name, values):
    return table.set_column(table.schema.get_field_index(name), name, values)


def corrupt_and_skew(table, key_cols, nullable_cols, rng):
    """Inject nulls and non-finite values and, for keyed tables, duplicate one row until it is a third of all rows."""
    if key_cols:
        table = table.filter(
            ~table.select(key_cols).to_pandas().duplicated().to_numpy()
        )
    for name in nullable_cols:
        for bad_value in (
            [None, NAN, INF, -INF] if table[name].type == pa.float64() else [None] * 4
        ):
            mask = rng.random(len(table)) < 0.02
            table = replace_column(
                table,
                name,
                pc.if_else(mask, pa.scalar(bad_value, table[name].type), table[name]),
            )
    row_indices = np.arange(len(table))
    return table.take(
        rng.permutation([*row_indices, *([5] * (len(table) // 2) if key_cols else [])])
    )


@pytest.fixture(scope="module")
def rough_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(1)
    for name in (
        *CORRUPTION_SPECS,
        "collision_lines",
        "saved_models",
        "tree_nodes",
        "search_trials",
    ):
        table = pq.read_table(Path(tiny_dir, f"{name}.parquet"))
        table = corrupt_and_skew(table, *CORRUPTION_SPECS.get(name, (None, [])), rng)
        if name == "collisions":
            table = replace_column(table, "mom_07", pa.nulls(len(table), pa.float64()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("tables", ["tiny_dir", "rough_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_BY_QUERY[name], data_dir)
