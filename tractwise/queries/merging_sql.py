"""DuckDB reference SQL for the queries in ``merging``."""

from tractwise.domain import INCOMPLETE_COUNT_COLUMNS, MEASURE_COLUMNS
from tractwise.queries.inputs_sql import (
    ROW_INDEX_IN_CLASS,
    COUNT_TOTALS,
    FLAG_MEANS,
    IS_MISSING,
    MEASURE_LIST,
    MERGED_CTES,
    REVISED_CTES,
    Z_SCORE,
    state_rollup_sql,
)

GROUP_SUMMARY = f"SELECT * EXCLUDE (n_rows) FROM {state_rollup_sql('food_access')}"

GROUP_SUM = f"""
SELECT state, count(*) AS n_rows, {COUNT_TOTALS},
    {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in INCOMPLETE_COUNT_COLUMNS)}
FROM food_access GROUP BY state"""

GROUP_FLAG_SHARE = f"""
SELECT state, county, count(*) AS n_rows, {FLAG_MEANS} FROM food_access GROUP BY state, county"""

RENAME_COLUMNS = f"SELECT state AS name, {MEASURE_LIST} FROM ({GROUP_SUMMARY})"

INNER_JOIN = """
SELECT censustract, x.state AS state_x, x.county AS county_x, x.pop2010 AS pop2010_x,
    x.ohu2010 AS ohu2010_x, x.urban AS urban_x, edition, revision_id, withdrawn,
    y.state AS state_y, y.county AS county_y, y.pop2010 AS pop2010_y, y.ohu2010 AS ohu2010_y,
    y.urban AS urban_y
FROM food_access x JOIN tract_revisions y USING (censustract)"""

PREPARE_MERGED_TABLE = f"""
WITH {MERGED_CTES}
SELECT *, (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY place), '')
    FROM surviving_columns WHERE column_name <> 'obesity') AS other_columns
FROM merged"""

REFRESH_MERGED_TABLE = f"""
WITH {MERGED_CTES}, {REVISED_CTES},
touched_states AS (
    SELECT state FROM food_access SEMI JOIN winners USING (censustract)
    UNION SELECT state FROM winners WHERE NOT withdrawn AND state IS NOT NULL)
SELECT name, name IN (SELECT state FROM touched_states) AS touched, {MEASURE_LIST}, obese
FROM profile_states JOIN labelled_rates USING (name)
JOIN {state_rollup_sql("revised_tracts")} ON state = name"""

PREVIEW = f"""
WITH {MERGED_CTES}
SELECT (row_number() OVER (ORDER BY name))::INTEGER AS row_no,
    name, pop2010, ohu2010, obesity, obese,
    'name,{",".join(MEASURE_COLUMNS)},geo_id,'
        || (SELECT string_agg(column_name, ',' ORDER BY place) FROM surviving_columns)
        || ',obese' AS column_names
FROM merged
QUALIFY row_no <= 5"""

JOIN_LOSS_REPORT = f"""
WITH {MERGED_CTES}
SELECT name, n_rows IS NOT NULL AS in_tracts, geo_id IS NOT NULL AS in_profile,
    obese IS NOT NULL AS in_rates, coalesce(n_rows, 0) AS n_rows, coalesce(pop2010, 0) AS pop2010
FROM (SELECT state AS name, n_rows, pop2010 FROM {state_rollup_sql("food_access")})
FULL JOIN profile_states USING (name)
FULL JOIN labelled_rates USING (name)
WHERE name NOT IN (SELECT name FROM merged)"""

PRUNING_ORDER_REPORT = f"""
WITH {MERGED_CTES},
cells AS (
    SELECT 'education_profile' AS source, name, column_name, {IS_MISSING} OR cell = '(X)' AS bad
    FROM profile_cells
    UNION ALL
    SELECT 'obesity_rates', name, column_name, missing
    FROM rate_cells WHERE column_name <> 'obesity')
SELECT source, column_name, count(*) FILTER (bad) AS n_bad,
    count(obese) FILTER (bad) AS n_bad_joined,
    CASE WHEN n_bad = 0 THEN 'kept' WHEN n_bad_joined > 0 THEN 'lost' ELSE 'recoverable' END
        AS verdict
FROM cells LEFT JOIN merged USING (name)
GROUP BY source, column_name"""

FEATURE_TABLE = f"""
WITH {MERGED_CTES}
SELECT name, feature, (dense_rank() OVER (ORDER BY place))::INTEGER AS feature_no, value, label
FROM feature_numbers"""

STANDARD_SCALE = (
    f"WITH {MERGED_CTES} SELECT name, feature, {Z_SCORE} AS z FROM feature_numbers"
)

HOLDOUT_SPLIT = f"WITH {MERGED_CTES} SELECT * FROM holdout"

STRATIFIED_FOLDS = f"""
WITH {MERGED_CTES}
SELECT name, label,
    ({ROW_INDEX_IN_CLASS} % 5)::INTEGER AS fold5, ({ROW_INDEX_IN_CLASS} % 3)::INTEGER AS fold3
FROM holdout"""
