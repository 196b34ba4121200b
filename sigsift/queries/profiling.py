"""Queries that profile the event table. All rows are included, without deduplication."""

from pyspark.sql import DataFrame, SparkSession

from sigsift.operators.correlation import (
    correlations,
    restrict_matrix,
    strong_pairs,
    surviving_features,
)
from sigsift.operators.density import compute_density_histograms
from sigsift.operators.moments import find_skewed
from sigsift.operators.profile import count_classes, build_data_quality_report
from sigsift.operators.quantiles import feature_quantiles
from sigsift.queries.fragments import (
    CORRELATIONS_SQL,
    FEATURE_ARRAY_SQL,
    FEATURE_NAMES_SQL,
    unpivot_finite_features_sql,
    moments,
)
from sigsift.queries.inputs import collisions
from sigsift.runtime import materialize


def data_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column, duplicate rows, and value counts for the non-numeric columns."""
    return build_data_quality_report(collisions(spark, data_dir))


DATA_CHECK_REPORT_SQL = f"""
SELECT 'missing' AS check_name, column_name, '' AS value_text, count(*) FILTER (missing) AS n
FROM (
    SELECT unnest({FEATURE_NAMES_SQL} || ['event_id', 'event_type', 'sample_name', 'remark']) AS column_name,
        unnest(
            [x IS NULL OR isnan(x) FOR x IN {FEATURE_ARRAY_SQL}]
            || [event_id IS NULL, event_type IS NULL, sample_name IS NULL, remark IS NULL]
        ) AS missing
    FROM collisions
) GROUP BY column_name
UNION ALL
SELECT 'duplicates', '', '', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM collisions)) FROM collisions
UNION ALL
SELECT 'value_count', name, value, count(*)
FROM (UNPIVOT (SELECT sample_name, remark FROM collisions) ON sample_name, remark) GROUP BY name, value
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event type, with signal and background totals."""
    return count_classes(collisions(spark, data_dir))


CLASS_COUNTS_SQL = """
SELECT event_type::VARCHAR AS category, count(*) AS n FROM collisions WHERE event_type IS NOT NULL GROUP BY 1
UNION ALL SELECT 'signal', count(*) FROM collisions WHERE event_type IN (0, 1)
UNION ALL SELECT 'background', count(*) FROM collisions WHERE event_type IN (2, 3, 4, 5)
"""


def density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram per feature and event type, with bins shared across event types."""
    return compute_density_histograms(collisions(spark, data_dir))


DENSITY_BY_TYPE_SQL = f"""
WITH cells AS (
    SELECT * FROM ({unpivot_finite_features_sql("collisions")}) WHERE event_type IS NOT NULL
), spreads AS (
    SELECT feature, count(*) AS m, min(x) AS low, max(x) AS high, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM cells GROUP BY feature
), axes AS (
    SELECT feature, if(low = high, low - 0.5, low) AS range_min, if(low = high, 1, high - low) AS span,
        if(low = high, 1, greatest(ceil(log2(m)) + 1, ceil(span * cbrt(m) / (2 * nullif(iqr, 0))))) AS bins
    FROM spreads
)
SELECT feature, event_type, least(floor((x - range_min) / span * bins), bins - 1)::BIGINT AS bin_no, range_min,
    span / bins AS bin_width, count(*) AS n,
    n / (sum(count(*)) OVER (PARTITION BY feature, event_type) * bin_width) AS density
FROM cells JOIN axes USING (feature) GROUP BY feature, event_type, bin_no, range_min, span, bins
"""


def pruned_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms for the features retained after correlation pruning at a threshold of 0.9."""
    events = collisions(spark, data_dir)
    return compute_density_histograms(events, surviving_features(correlations(events)))


PRUNED_DENSITY_BY_TYPE_SQL = f"""
SELECT * FROM ({DENSITY_BY_TYPE_SQL})
WHERE feature NOT IN (SELECT feature_b FROM ({CORRELATIONS_SQL}) WHERE no_a < no_b AND abs(r) > 0.9)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for every ordered pair of features, over the rows where both are finite."""
    return correlations(collisions(spark, data_dir)).select(
        "feature_a", "feature_b", "n", "r"
    )


CORRELATION_MATRIX_SQL = f"SELECT feature_a, feature_b, n, r FROM ({CORRELATIONS_SQL})"


def pruned_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the features retained after correlation pruning at a threshold of 0.9."""
    matrix = materialize(correlations(collisions(spark, data_dir)))
    return restrict_matrix(matrix, surviving_features(matrix)).select(
        "feature_a", "feature_b", "n", "r"
    )


PRUNED_CORRELATION_MATRIX_SQL = f"""
WITH matrix AS MATERIALIZED ({CORRELATIONS_SQL}),
dropped AS (SELECT feature_b FROM matrix WHERE no_a < no_b AND abs(r) > 0.9)
SELECT feature_a, feature_b, n, r FROM matrix WHERE feature_a NOT IN (FROM dropped) AND feature_b NOT IN (FROM dropped)
"""


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated feature pairs in both orders, ranked by descending signed correlation."""
    return strong_pairs(correlations(collisions(spark, data_dir)))


CORRELATED_PAIRS_SQL = f"""
SELECT feature_a, feature_b, r, row_number() OVER (ORDER BY round(r, 9) DESC, no_a, no_b)::INT AS pair_rank
FROM ({CORRELATIONS_SQL}) WHERE no_a <> no_b AND abs(r) > 0.9
"""


def skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features skewed enough to need a transform, ranked by descending absolute skewness."""
    return find_skewed(collisions(spark, data_dir))


SKEWED_FEATURES_SQL = f"""
SELECT feature, n, skew, row_number() OVER (ORDER BY round(abs(skew), 9) DESC, feature_no)::INT AS skew_rank
FROM ({moments(unpivot_finite_features_sql("collisions"))}) WHERE abs(skew) > 1
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1,000 approximate quantiles per feature, with an exact minimum and maximum."""
    return feature_quantiles(collisions(spark, data_dir))
