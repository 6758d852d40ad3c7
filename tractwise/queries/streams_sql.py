"""DuckDB reference SQL for ``streams``, as equivalent batch queries over the full input."""

from tractwise.queries.correlations_sql import TRACT_TARGET_CORR
from tractwise.queries.inputs_sql import (
    ALL_METRICS,
    MEASURE_LIST,
    MERGED_CTES,
    PROFILE_CTES,
    REVISED_CTES,
    state_rollup_sql,
)

STREAM_STATE_ROLLUP = f"SELECT * FROM {state_rollup_sql('food_access')}"

STREAM_REVISED_ROLLUP = (
    f"WITH {REVISED_CTES} SELECT * FROM {state_rollup_sql('revised_tracts')}"
)

STREAM_MERGE_SOURCES = f"""
WITH {MERGED_CTES} SELECT name, geo_id, pop2010, ohu2010, obesity, obese FROM merged"""

STREAM_COLUMN_PRUNING = (
    f"WITH {PROFILE_CTES} SELECT * EXCLUDE (column_no) FROM profile_verdicts"
)

STREAM_TARGET_CORR = f"SELECT feature, n, r FROM ({TRACT_TARGET_CORR})"

STREAM_DAILY_METRICS = f"""
SELECT model, scored_at::DATE AS score_date, {ALL_METRICS}
FROM (SELECT DISTINCT score_id, model, scored_at, label, prediction FROM model_scores)
WHERE label IN (0, 1) AND prediction IN (0, 1)
GROUP BY model, score_date"""

STREAM_KNN_SCORING = f"""
WITH {MERGED_CTES},
state_values AS (
    SELECT state AS name, feature, value
    FROM {state_rollup_sql("food_access")} UNPIVOT (value FOR feature IN ({MEASURE_LIST}))
    UNION ALL SELECT name, column_name, try_cast(cell AS DOUBLE) FROM profile_cells),
vectors AS MATERIALIZED (
    SELECT name, list(value ORDER BY feature) AS features
    FROM state_values
    WHERE feature IN (SELECT feature FROM feature_numbers)
        AND name IN (SELECT state FROM food_access) AND name IN (SELECT name FROM profile_states)
    GROUP BY name),
nearest_five AS (
    SELECT q.name, t.name AS neighbour, obese, row_number() OVER (
        PARTITION BY q.name ORDER BY list_distance(q.features, t.features), t.name) AS rank
    FROM (SELECT * FROM vectors ANTI JOIN obesity_rates USING (name)) q
    JOIN (SELECT * FROM vectors JOIN labelled_rates USING (name)) t ON q.name <> t.name
    QUALIFY rank <= 5)
SELECT name, arg_min(neighbour, rank) AS nearest, avg(obese) AS probability,
    (probability > 0.5)::INTEGER AS prediction
FROM nearest_five
GROUP BY name"""
