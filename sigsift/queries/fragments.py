"""DuckDB SQL fragments shared by the queries' SQL statements."""

from sigsift.schema import FEATURES

FEATURE_ARRAY_SQL = f"[{', '.join(FEATURES)}]"
FEATURE_NAMES_SQL = str(list(FEATURES))
IS_SIGNAL_SQL = "CASE WHEN event_type IN (0, 1) THEN 1 ELSE 0 END"

FEATURE_LIST_SQL = f"SELECT unnest({FEATURE_NAMES_SQL}) AS feature, unnest(range(1, {len(FEATURES) + 1})) AS feature_no"

COUNTS_AND_RATES_SQL = """
    count(*) AS n,
    count(*) FILTER (is_signal = 1 AND score > 0.5) AS tp,
    count(*) FILTER (is_signal = 0 AND score > 0.5) AS fp,
    count(*) FILTER (is_signal = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (is_signal = 0 AND score <= 0.5) AS tn,
    (tp + tn) / n AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS signal_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS signal_recall,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

# Aggregate expression for the rank-sum (Mann-Whitney) AUC. Requires a mid_rank column computed within each group.
AUC_SQL = """
    (sum(mid_rank * is_signal) - sum(is_signal) * (sum(is_signal) + 1) / 2)
    / nullif(sum(is_signal) * sum(1 - is_signal), 0)
"""


def mid_rank_sql(relation: str, partition_by: str) -> str:
    """Build a subquery that ranks rows by score within each partition, assigning ties their average rank."""
    return f"""(
        SELECT *,
            rank() OVER (PARTITION BY {partition_by} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2
            AS mid_rank
        FROM {relation}
    )"""


def roc_points_sql(relation: str) -> str:
    """Build a query for the ROC curve per model_name. Input rows must have is_signal and a finite score."""
    return f"""
        WITH corners AS (
            SELECT *, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
                sum(pos) OVER model AS n_signal, sum(neg) OVER model AS n_background
            FROM (SELECT model_name, score, sum(is_signal) AS pos, sum(1 - is_signal) AS neg FROM {relation} GROUP BY ALL)
            WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
            QUALIFY row_number() OVER down = 1 OR lead(pos) OVER down IS DISTINCT FROM pos OR lead(neg) OVER down <> neg
        ), points AS (
            SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no, score,
                tp, fp, n_signal, n_background
            FROM corners
            UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0, n_signal, n_background FROM corners
        )
        SELECT model_name, point_no, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
            tp / nullif(n_signal, 0) AS tpr, fp / nullif(n_background, 0) AS fpr
        FROM points
    """


def unpivot_finite_features_sql(table: str) -> str:
    """Build a query that unpivots an event table to one (event_type, feature, x) row per finite feature value."""
    return f"""
        SELECT * FROM (SELECT event_type, unnest({FEATURE_NAMES_SQL}) AS feature, unnest({FEATURE_ARRAY_SQL}) AS x FROM {table})
        WHERE isfinite(x)
    """


def moments(unpivoted_sql: str) -> str:
    """Build a query for the population moments of x per feature."""
    return f"""
        SELECT feature, feature_no, count(x) AS n, min(x) AS min_value,
            CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean_value,
            CASE WHEN min(x) = max(x) THEN 0 ELSE avg(d * d) END AS feature_variance,
            CASE WHEN min(x) < max(x) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skew
        FROM ({FEATURE_LIST_SQL})
        LEFT JOIN (SELECT feature, x, x - avg(x) OVER (PARTITION BY feature) AS d FROM ({unpivoted_sql})) USING (feature)
        GROUP BY feature, feature_no
    """


CORRELATIONS_SQL = f"""
    WITH cells AS (
        SELECT * FROM (
            SELECT row_no, unnest({FEATURE_NAMES_SQL}) AS feature, unnest({FEATURE_ARRAY_SQL}) AS x
            FROM (SELECT row_number() OVER () AS row_no, * FROM collisions)
        ) WHERE isfinite(x)
    ), pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
            CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
        FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
    )
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.feature_no AS no_a, b.feature_no AS no_b,
        coalesce(n, 0) AS n, r
    FROM ({FEATURE_LIST_SQL}) a JOIN ({FEATURE_LIST_SQL}) b ON true
    LEFT JOIN pairs ON pairs.feature_a = a.feature AND pairs.feature_b = b.feature
"""

# Traverses every tree for each row of `events`, returning row_id, model_id, tree_no and leaf_value.
REACHED_LEAVES_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT *, list_position({FEATURE_NAMES_SQL}, feature) AS feature_no
        FROM tree_nodes SEMI JOIN models USING (model_id)
    ), cells AS (
        SELECT row_id, unnest(range(1, {len(FEATURES) + 1})) AS feature_no, unnest({FEATURE_ARRAY_SQL}) AS x FROM events
    ), walk AS (
        SELECT row_id, model_id, tree_no, node_no FROM events JOIN nodes ON node_no = 0
        UNION ALL
        SELECT row_id, model_id, tree_no,
            CASE WHEN (CASE WHEN isfinite(x) THEN x <= threshold ELSE missing_left END) THEN left_no ELSE right_no END
        FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN cells USING (row_id, feature_no)
        WHERE left_no <> -1
    )
    SELECT row_id, model_id, tree_no, leaf_value
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE left_no = -1
"""

# Scores each row of `events` with each model in `models`. The enclosing query must define both relations.
MODEL_SCORES_SQL = f"""
    SELECT row_id, model_name,
        CASE WHEN learner LIKE 'boosted%' THEN 1 / (1 + exp(-(base_margin + sum(leaf_value))))
            ELSE avg(leaf_value) END AS score
    FROM ({REACHED_LEAVES_SQL}) JOIN models USING (model_id) GROUP BY row_id, model_name, learner, base_margin
"""

# Splits the non-blank lines of the CSV exports into fields and attaches each file's header names.
CSV_LINES_SQL = r"""
    WITH cleaned AS (
        SELECT file_name, line_no, trim(rtrim(replace(line_text, chr(65279), ''), chr(13)), ' ' || chr(9)) AS content
        FROM collision_lines
    ), cut AS (
        SELECT *, (length(content) - length(replace(content, '"', ''))) % 2 = 0 AS closed,
            [
                CASE WHEN piece LIKE '"%"' THEN trim(replace(piece[2:-2], '""', '"'), ' ' || chr(9)) ELSE piece END
                FOR piece IN [
                    trim(part, ' ' || chr(9)) FOR part IN regexp_extract_all(content || ',', '((?:[^,"]|"[^"]*")*),', 1)
                ]
            ] AS fields
        FROM cleaned
    )
    SELECT line.*, header.fields AS names
    FROM cut line JOIN cut header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.content <> '' OR line.line_no = 1
"""
CSV_NULL_VALUES = "('', 'NA', 'N/A', '#N/A', 'NaN', 'nan', 'null', 'NULL')"
CSV_INTEGER_PATTERN = "'[+-]?[0-9]+'"
CSV_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf'"

# Parses each line of CSV_LINES_SQL into an event, with an accepted flag and the rejection reason, if any.
CSV_EVENTS_SQL = f"""
    SELECT file_name, line_no, header_ok, try_cast(id_text AS BIGINT) AS event_id,
        [CASE WHEN t NOT IN {CSV_NULL_VALUES} THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS feature_values,
        try_cast(type_text AS INT) AS event_type,
        CASE WHEN NOT header_ok THEN if(line_no = 1, 'bad_header', 'rejected_file')
            WHEN line_no = 1 THEN NULL
            WHEN NOT closed THEN 'open_quote'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN NOT regexp_full_match(id_text, {CSV_INTEGER_PATTERN}) OR event_id IS NULL THEN 'bad_index'
            WHEN type_text NOT IN {CSV_NULL_VALUES}
                AND (NOT regexp_full_match(type_text, {CSV_INTEGER_PATTERN}) OR event_type IS NULL) THEN 'bad_type'
            WHEN len([t FOR t IN texts IF t NOT IN {CSV_NULL_VALUES} AND NOT regexp_full_match(t, {CSV_NUMBER_PATTERN})]) > 0
                THEN 'bad_feature'
        END AS reason,
        line_no > 1 AND reason IS NULL AS accepted
    FROM (
        SELECT *, list_has_all(names, ['index', 'type']) AS header_ok,
            fields[list_position(names, 'index')] AS id_text, fields[list_position(names, 'type')] AS type_text,
            [fields[list_position(names, f)] FOR f IN {FEATURE_NAMES_SQL}] AS texts
        FROM ({CSV_LINES_SQL})
    )
"""
