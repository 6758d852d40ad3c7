"""Shared DuckDB CTEs and SQL fragments for the common input tables.

The SQL favours clarity over performance and is intended for small tables only. Because the columns
retained after cleaning depend on the data, tables are unpivoted to one row per cell. As a result,
nothing is reported for the columns of an empty table.
"""

from tractwise.domain import COUNT_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from tractwise.functions.cells import MISSING_TOKENS

MEASURE_LIST = ", ".join(MEASURE_COLUMNS)
FLAG_MEANS = ", ".join(f"avg({flag}) AS {flag}" for flag in FLAG_COLUMNS)
COUNT_TOTALS = ", ".join(
    f"coalesce(sum({count}), 0)::BIGINT AS {count}" for count in COUNT_COLUMNS
)

# Predicates on a string column named `cell`.
IS_MISSING = f"(cell IS NULL OR cell IN {MISSING_TOKENS})"
IS_INTEGER = "(regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS BIGINT) IS NOT NULL)"
IS_NUMERIC = (
    r"regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)

# Aggregate expressions over the `label` and `prediction` columns.
CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
ALL_METRICS = f"""count(*) AS n, {CONFUSION_COUNTS},
    (tp + tn) / n AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def column_metadata_sql(table: str) -> str:
    """Build a subquery listing the name, type and ordinal position of each column in ``table``."""
    return f"""(SELECT column_name, column_type, (row_number() OVER ())::INTEGER AS column_no
        FROM (DESCRIBE {table}))"""


def unpivot_sql(table: str, key: str) -> str:
    """Build a subquery that unpivots to ``row_key``, ``column_name`` and a string ``cell``."""
    return f"""(SELECT * FROM (SELECT {key} AS row_key, COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key)))))"""


def grouped_metrics_sql(scores_table: str, group_by: str) -> str:
    """Build a subquery of all metrics per group, deriving AUC from the positives' midranks."""
    return f"""(SELECT {group_by}, {ALL_METRICS},
        count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
        (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS mid_rank
        FROM {scores_table})
    GROUP BY {group_by})"""


def state_rollup_sql(tracts_table: str) -> str:
    """Build a subquery that aggregates tracts by state, including the row count ``n_rows``."""
    return f"""(SELECT state, count(*) AS n_rows, {COUNT_TOTALS}, {FLAG_MEANS}
        FROM {tracts_table} WHERE state IS NOT NULL GROUP BY state)"""


PROFILE_CTES = f"""
profile_states AS (SELECT geo_id, name FROM education_profile WHERE geo_id <> 'Geography'),
profile_cells AS (
    SELECT geo_id, name, column_name, cell
    FROM {unpivot_sql("education_profile", "geo_id")} JOIN profile_states ON row_key = geo_id
    WHERE column_name NOT IN ('geo_id', 'name')),
profile_verdicts AS (
    SELECT column_name, column_no,
        count(*) FILTER ({IS_MISSING}) AS n_missing,
        count(*) FILTER (cell = '(X)') AS n_marked,
        n_missing + n_marked = 0 AS kept,
        CASE WHEN NOT kept THEN NULL
            WHEN bool_and({IS_INTEGER}) THEN 'bigint'
            WHEN bool_and({IS_NUMERIC}) THEN 'double'
            ELSE 'string' END AS data_type
    FROM profile_cells JOIN {column_metadata_sql("education_profile")} USING (column_name)
    GROUP BY column_name, column_no)"""

LABEL_CTE = """
labelled_rates AS (
    SELECT name, if(isnan(obesity), NULL, obesity) AS obesity,
        coalesce(obesity >= 30 AND NOT isnan(obesity), false)::INTEGER AS obese
    FROM obesity_rates)"""

MERGED_CTES = f"""{PROFILE_CTES}, {LABEL_CTE},
rate_cells AS (
    SELECT row_key AS name, column_name, column_type, column_no, cell,
        cell IS NULL OR (column_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE))) AS missing
    FROM {unpivot_sql("obesity_rates", "name")} JOIN {column_metadata_sql("obesity_rates")} USING (column_name)
    WHERE column_name <> 'name'),
rate_verdicts AS (
    SELECT column_name, column_no, column_name = 'obesity' OR NOT bool_or(missing) AS kept
    FROM rate_cells GROUP BY column_name, column_no),
surviving_columns AS (
    SELECT column_name, [1, column_no] AS place FROM profile_verdicts WHERE kept
    UNION ALL SELECT column_name, [2, column_no] FROM rate_verdicts WHERE kept),
merged AS (
    SELECT name, {MEASURE_LIST}, geo_id, obesity, obese
    FROM profile_states JOIN labelled_rates USING (name)
    JOIN {state_rollup_sql("food_access")} ON state = name),
unpruned_numbers AS (
    SELECT name, feature, place, value, kept, obese AS label
    FROM (
        SELECT name, feature, [0, list_position({list(MEASURE_COLUMNS)}, feature)] AS place, value,
            true AS kept
        FROM merged UNPIVOT (value FOR feature IN ({MEASURE_LIST}))
        UNION ALL
        SELECT name, column_name, [1, column_no], try_cast(cell AS DOUBLE), kept
        FROM profile_cells JOIN profile_verdicts USING (column_name)
        WHERE data_type IN ('bigint', 'double')
        UNION ALL
        SELECT name, column_name, [2, column_no], try_cast(cell AS DOUBLE), kept
        FROM rate_cells JOIN rate_verdicts USING (column_name, column_no)
        WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
    ) JOIN merged USING (name)),
merged_numbers AS (SELECT * FROM unpruned_numbers WHERE kept),
feature_numbers AS (
    SELECT * FROM merged_numbers WHERE feature <> 'obesity'
    QUALIFY bool_and(coalesce(isfinite(value), false)) OVER (PARTITION BY feature)),
holdout AS (
    SELECT name, obese AS label,
        if(row_number() OVER (ORDER BY md5('42:' || name), name) <= ceil(count(*) OVER () / 5),
            'test', 'train') AS split
    FROM merged)"""

# Window expressions for the zero-based row index per class and the z-score per feature.
ROW_INDEX_IN_CLASS = """(
    row_number() OVER (PARTITION BY label ORDER BY md5('fold:42:' || name), name) - 1)"""
Z_SCORE = """if(min(value) OVER (PARTITION BY feature) = max(value) OVER (PARTITION BY feature), 0,
    (value - avg(value) OVER (PARTITION BY feature))
        / stddev_pop(value) OVER (PARTITION BY feature))"""

REVISED_CTES = f"""
winners AS (
    SELECT * FROM tract_revisions
    QUALIFY row_number() OVER (
        PARTITION BY censustract ORDER BY revised_at DESC, revision_id DESC) = 1),
revised_tracts AS (
    SELECT censustract, revision_id, state, county, {MEASURE_LIST} FROM winners WHERE NOT withdrawn
    UNION ALL
    SELECT censustract, NULL, state, county, {MEASURE_LIST}
    FROM food_access ANTI JOIN winners USING (censustract))"""
