"""Mix data sources to target weights, using full epochs plus a weighted sample for the final partial epoch.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponentially distributed key divided by its
quality, and each source's documents are selected in key order until its budget is exhausted. Only the cutoff key, where
the cumulative size crosses the budget, is needed. It is found by aggregating sizes over successively finer key buckets,
which avoids sorting a source in a single task and shuffling the text column.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    nanvl,
    sequence,
    spark_partition_id,
    split,
    struct,
    try_mod,
    when,
    xxhash64,
)

from sigsift.functions.columns import is_finite
from sigsift.llm.texts import (
    column,
    flat_bytes,
    hash_to_unit_interval,
    text_metrics_struct,
    unique_column_name,
)
from sigsift.operators.ordered import exclusive_cumsum
from sigsift.runtime import broadcast_if_small, create_small_df, stored

MIN_QUALITY = 1e-9
# Buckets per doubling of the key in the first two search passes. About 4 in a million documents remain after them.
RANGES_PER_OCTAVE = (16, 65_536)


def _compute_size_and_quality(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flat_bytes(texts)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    after_space = np.append(True, is_space)
    after_space[offsets] = True
    is_plain = (
        is_space | (content >= 0x80) | ((content >= ord("a")) & (content <= ord("z")))
    )
    n_words, n_special = (
        np.diff(np.flatnonzero(mask).searchsorted(offsets))
        for mask in (after_space[:-1] & ~is_space, ~is_plain)
    )
    return n_words, 1 - n_special / np.maximum(np.diff(offsets), 1)


def size_and_quality(spark: SparkSession, text: str = "text") -> Column:
    """Return a struct of ``size``, the word count split on ASCII whitespace (0 for null), and a heuristic ``quality``.

    Quality is the fraction of bytes that are not ASCII uppercase letters, digits or symbols. It is a fallback for when
    no classifier score is available.
    """
    return text_metrics_struct(
        spark, text, _compute_size_and_quality, "size long, quality double"
    )


def _with_group_row_number(sorted_df: DataFrame, group: Column, name: str) -> DataFrame:
    """Number each group's rows from 0 without moving them to one task. Groups must be contiguous in each partition."""
    run_col, offset_col = (
        unique_column_name(sorted_df, base_name) for base_name in ("_run", "_shift")
    )
    run_key = struct(group.alias("group"), spark_partition_id().alias("part"))
    indexed_df = stored(
        sorted_df.withColumns({run_col: run_key, name: monotonically_increasing_id()})
    )
    run_stats = indexed_df.groupBy(run_col).agg(
        count("*").alias("rows"), F.min(name).alias("first")
    )
    preceding_rows = exclusive_cumsum(
        "rows", Window.partitionBy(col(run_col)["group"]).orderBy(col(run_col)["part"])
    )
    offsets = run_stats.select(
        run_col, (preceding_rows - col("first")).alias(offset_col)
    )
    return (
        indexed_df.join(offsets, run_col)
        .withColumn(name, col(name) + col(offset_col))
        .drop(run_col, offset_col)
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight`` rows, assigning ``cycle`` round-robin in code point order with nulls last."""
    sorted_sources = (
        docs.select(column(source).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    weight = array(*(lit(float(value)) for value in cycle))[col("place") % len(cycle)]
    return _with_group_row_number(sorted_sources, lit(0), "place").select(
        "source", weight.alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, capping targets and redistributing the excess until none exceeds its cap."""
    cap = col("source_size") * float(max_epochs)
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * size_per_weight > cap
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * float(budget)
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("unspent"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_capped <= n_capped or not totals.weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * size_per_weight)
            )
        size_per_weight = totals.unspent / totals.weight
        n_capped = totals.n_capped


def _find_cutoff_buckets(keyed_df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff bucket (``cell``), with its ``size``, ``rows`` and the remaining budget (``room``)."""
    bucket_exprs = [
        *(
            floor(col("key") * resolution).cast("double")
            for resolution in RANGES_PER_OCTAVE
        ),
        col("key"),
    ]
    cutoffs = budgets
    in_cutoff_bucket = lit(True)
    aggs = (F.sum("size").alias("size"), count("*").alias("rows"))
    for bucket in bucket_exprs:
        candidates = keyed_df.join(
            broadcast_if_small(cutoffs.drop("size", "rows")), "group"
        ).filter(in_cutoff_bucket)
        bucket_sizes = candidates.groupBy("group", "room", bucket.alias("cell")).agg(
            *aggs
        )
        remaining = col("room") - exclusive_cumsum(
            "size", Window.partitionBy("group").orderBy("cell")
        )
        cutoffs = stored(
            bucket_sizes.withColumn("room", remaining).filter(
                "room >= 0 AND room < size"
            )
        )
        in_cutoff_bucket = bucket == col("cell")
    return cutoffs


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(source.cast("string").alias("source"))


def _with_mixture_plan(
    docs: DataFrame,
    weights: Mapping | DataFrame,
    size: Column | str = "size",
    quality: Column | str | None = None,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
    doc_id: str = "doc_id",
    source: str = "source",
) -> tuple[DataFrame, str]:
    """Add a struct with the source's plan and the document's allocation. Return the DataFrame and the column name."""
    if not isinstance(weights, DataFrame):
        weight_rows = ((name, float(weight)) for name, weight in weights.items())
        weights = create_small_df(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
    size, quality = (
        column(value) if isinstance(value, str) else value for value in (size, quality)
    )
    size = greatest(size.cast("long"), lit(0))
    quality = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    exponential = -log(hash_to_unit_interval(xxhash64(lit(seed), column(doc_id), size)))
    key = log2(
        exponential / least(greatest(quality, lit(MIN_QUALITY)), lit(1 / MIN_QUALITY))
    )
    group = _null_safe_source_key(column(source))

    keyed_df = stored(
        docs.select(group.alias("group"), size.alias("size"), key.alias("key"))
    )
    valid_weights = weights.filter(is_finite("weight")).filter("weight > 0")
    combined_df = keyed_df.unionByName(
        valid_weights.select(
            _null_safe_source_key(col("source")).alias("group"), "weight"
        ),
        True,
    )
    sources = combined_df.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )
    sources = _with_targets(stored(sources.fillna(0)), budget, max_epochs)
    sources = sources.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    budgets = sources.selectExpr(
        "`group`", "target - epochs * source_size AS room"
    ).filter("room > 0")

    plan_col, tie_rank_col = (
        unique_column_name(docs, base_name) for base_name in ("_plan", "_place")
    )
    plans = stored(
        sources.join(_find_cutoff_buckets(keyed_df, budgets), "group", "left")
    ).select(struct("*").alias(plan_col))
    plan = col(plan_col)
    planned_df = docs.join(
        broadcast_if_small(plans), group == plan["group"]
    ).withColumn(tie_rank_col, lit(0))
    if not plans.filter(plan["rows"] > 1).isEmpty():
        # Duplicate rows share a sampling key, so break ties at the cutoff by row number.
        is_tied = (plan["rows"] > 1) & key.eqNullSafe(plan["cell"])
        ranked_ties = _with_group_row_number(
            planned_df.filter(is_tied).sortWithinPartitions(group), group, tie_rank_col
        )
        planned_df = planned_df.filter(~is_tied).unionByName(ranked_ties)
    remaining = plan["room"] - col(tie_rank_col) * size
    partial_size = when(key < plan["cell"], size).when(
        key == plan["cell"], least(F.round(remaining).cast("long"), size)
    )
    is_sampled = when(2 * remaining >= size, key <= plan["cell"]).otherwise(
        key < plan["cell"]
    )
    taken = plan["epochs"] * size + greatest(partial_size, lit(0))
    copies = plan["epochs"] + coalesce(is_sampled.cast("long"), lit(0))
    doc_plan = (
        plan.withField("size", size)
        .withField("taken", taken)
        .withField("copies", copies)
    )
    return planned_df.withColumn(plan_col, doc_plan).drop(tie_rank_col), plan_col


def plan_mixture(docs: DataFrame, weights: Mapping | DataFrame, **options) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source, and the document's ``taken`` and ``copies``.

    ``weights`` maps sources to weights, or is a DataFrame of ``source`` and ``weight``. The options are:

    - ``size`` and ``quality``: column names or expressions. Default to the ``size`` column and uniform quality.
    - ``budget``: the size of the mixture as a multiple of the total input size, 1 by default.
    - ``max_epochs``: the cap on each target as a multiple of its source's size, 3 by default. The excess is
      redistributed to the other sources by weight.
    - ``seed``, and the column names ``doc_id`` and ``source``.

    ``taken`` is the amount of the document in the mixture, in size units and including repeats. The document at a
    source's cutoff contributes only the remaining budget, so every source meets its target to the nearest unit.
    ``copies`` rounds that partial copy up or down. Sampling keys are hashes of the seed, ID and size, so results are
    deterministic regardless of partitioning. Rows with the same source, ID, size and quality are interchangeable: the
    mixture includes as many as fit in the budget.

    Null is treated as its own source, and a source without a positive weight contributes nothing. A null or negative
    size counts as 0, and a null, NaN or non-positive quality as ``MIN_QUALITY``. All rows are preserved regardless of
    ID, and empty input gives empty output. Existing columns with the output names are overwritten; all others pass
    through unchanged.
    """
    planned_df, plan_col = _with_mixture_plan(docs, weights, **options)
    output_cols = {
        name: col(plan_col)[name]
        for name in ("source_size", "target", "taken", "copies")
    }
    return planned_df.withColumns(output_cols).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Mapping | DataFrame,
    truncate_col: str | None = None,
    **options,
) -> DataFrame:
    """Build the mixture by emitting each row's ``copies`` from ``plan_mixture`` consecutively, with the input columns.

    If sizes are word counts of a text column, pass its name as ``truncate_col`` to get exactly ``taken`` words: each
    source's final partial copy is then truncated after the word that fills its budget.
    """
    planned_df, plan_col = _with_mixture_plan(docs, weights, **options)
    copy_col = unique_column_name(planned_df, "_copy")
    plan = col(plan_col)
    remainder = (
        coalesce(try_mod(plan["taken"], plan["size"]), lit(0))
        if truncate_col
        else lit(0)
    )
    copies = when(remainder > 0, ceil(plan["taken"] / plan["size"])).otherwise(
        plan["copies"]
    )
    mixed_df = planned_df.withColumn(
        copy_col, explode(when(copies > 0, sequence(lit(1), copies)))
    )
    if truncate_col:
        words = split(column(truncate_col), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
        truncated = when(
            (remainder > 0) & (col(copy_col) == copies),
            array_join(F.slice(words, 1, remainder.cast("int")), ""),
        )
        mixed_df = mixed_df.withColumn(
            truncate_col, truncated.otherwise(column(truncate_col))
        )
    return mixed_df.drop(plan_col, copy_col)


def copy_index(*columns: str) -> Column:
    """Number consecutive rows with equal ``columns`` from 0, such as the copies in a mixture, without a shuffle."""

    @arrow_udf("long")
    def index_within_run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_index = 0, -1
        for keys in (batch.to_numpy() for batch in batches):
            positions = np.arange(len(keys))
            run_start = np.where(
                keys != np.append(last_key, keys[:-1]), positions, -1 - last_index
            )
            indices = positions - np.maximum.accumulate(run_start)
            last_key, last_index = keys[-1], indices[-1]
            yield pa.array(indices)

    return index_within_run(xxhash64(*map(column, columns)))
