"""DuckDB reference SQL for the queries in ``neighbours``, using exact brute-force search."""

from tractwise.queries.inputs_sql import (
    ALL_METRICS,
    ROW_INDEX_IN_CLASS,
    MERGED_CTES,
    Z_SCORE,
    grouped_metrics_sql,
)

_REPORTED_METRICS = 'accuracy, "precision", recall, auc'


def _votes(neighbours_table: str) -> str:
    return f"""(
    SELECT name, label, fold, k, weights,
        CASE WHEN weights = 'uniform' THEN avg(vote)
            WHEN min(distance) = 0 THEN round(avg(vote) FILTER (distance = 0), 12)
            ELSE round(sum(vote / distance) / sum(1 / distance), 12) END AS probability,
        (probability > 0.5)::INTEGER AS prediction
    FROM {neighbours_table} JOIN grid ON rank <= k
    GROUP BY name, label, fold, k, weights)"""


def _nearest(examples_table: str, join_condition: str) -> str:
    return f"""(
    SELECT q.name, q.label, q.fold, t.name AS neighbour, t.label AS vote,
        list_distance(q.features, t.features) AS distance,
        (row_number() OVER (PARTITION BY q.name ORDER BY distance, t.name))::INTEGER AS rank
    FROM {examples_table} q JOIN {examples_table} t ON {join_condition}
    QUALIFY rank <= 20)"""


def _study_ctes(
    features_table: str = "feature_numbers",
    value: str = "value",
    tuned_on: str = "true",
) -> str:
    """Build CTEs for all 40 candidates' holdout and out-of-fold predictions and rankings."""
    fold_score_exprs = ", ".join(
        f"max(score) FILTER (fold = {i}) AS fold_{i}" for i in range(5)
    )
    return f"""{MERGED_CTES},
usable_numbers AS (
    SELECT * FROM {features_table}
    QUALIFY bool_and(coalesce(isfinite(value), false)) OVER (PARTITION BY feature)),
folds AS (SELECT name, ({ROW_INDEX_IN_CLASS} % 5)::INTEGER AS fold FROM holdout WHERE {tuned_on}),
examples AS MATERIALIZED (
    SELECT name, label, split, fold, list(x ORDER BY place) AS features
    FROM (SELECT name, place, {value} AS x FROM usable_numbers)
    JOIN holdout USING (name) LEFT JOIN folds USING (name)
    GROUP BY name, label, split, fold),
grid AS (SELECT range::INTEGER AS k, unnest(['uniform', 'distance']) AS weights FROM range(1, 21)),
test_neighbours AS {_nearest("examples", "q.split = 'test' AND t.split = 'train'")},
fold_neighbours AS {_nearest("examples", "q.fold <> t.fold")},
test_votes AS {_votes("test_neighbours")},
fold_votes AS {_votes("fold_neighbours")},
fold_metrics AS (SELECT k, weights, fold, {ALL_METRICS} FROM fold_votes GROUP BY k, weights, fold),
ranking AS (
    SELECT objective, k, weights, {fold_score_exprs}, avg(score) AS mean_score,
        (row_number() OVER (
            PARTITION BY objective ORDER BY round(mean_score, 12) DESC, k, weights = 'distance'
        ))::INTEGER AS rank
    FROM fold_metrics UNPIVOT (score FOR objective IN (f1, accuracy))
    GROUP BY objective, k, weights),
best_by_f1 AS (SELECT k, weights FROM ranking WHERE objective = 'f1' AND rank = 1),
best_by_accuracy AS (SELECT k, weights FROM ranking WHERE objective = 'accuracy' AND rank = 1),
cv_f1 AS (SELECT k, weights, mean_score AS cv_f1 FROM ranking WHERE objective = 'f1'),
test_metrics AS {grouped_metrics_sql("test_votes", "k, weights")},
tuned_votes AS (SELECT * FROM fold_votes JOIN best_by_accuracy USING (k, weights)),
tuned_overall AS (
    SELECT k, weights, sum(n)::BIGINT AS n, avg(accuracy) AS accuracy,
        avg("precision") AS "precision", avg(recall) AS recall,
        (SELECT auc FROM {grouped_metrics_sql("tuned_votes", "k")}) AS auc
    FROM fold_metrics JOIN best_by_accuracy USING (k, weights)
    GROUP BY k, weights)"""


def _classification_sql(ctes: str, weights: str) -> str:
    return f"""WITH {ctes}
SELECT name, label, probability, prediction FROM test_votes WHERE k = 5 AND weights = '{weights}'"""


def _stage_metrics_sql(features_table: str) -> str:
    return f"""WITH {_study_ctes(features_table)}
SELECT stage, k, weights, (SELECT max(len(features)) FROM examples)::INTEGER AS n_features, n,
    {_REPORTED_METRICS}
FROM (
    SELECT 'baseline_test' AS stage, * FROM test_metrics WHERE k = 5 AND weights = 'uniform'
    UNION ALL BY NAME SELECT 'tuned_cv' AS stage, * FROM tuned_overall
    UNION ALL BY NAME
    SELECT 'tuned_test' AS stage, * FROM test_metrics JOIN best_by_accuracy USING (k, weights))"""


def _leakage_metrics_sql(with_obesity: bool, scaled: bool) -> str:
    features_table = "merged_numbers" if with_obesity else "feature_numbers"
    return f"""(WITH {_study_ctes(features_table, Z_SCORE if scaled else "value")}
SELECT {with_obesity} AS with_obesity, {scaled} AS scaled,
    (SELECT max(len(features)) FROM examples)::INTEGER AS n_features, tp, fp, fn, tn, {_REPORTED_METRICS}
FROM test_metrics WHERE k = 5 AND weights = 'uniform')"""


_BASELINE_CTES = _study_ctes()

KNN_JOIN = f"""
WITH {_BASELINE_CTES} SELECT name, rank, neighbour, distance FROM test_neighbours WHERE rank <= 5"""

KNN_CLASSIFY = _classification_sql(_BASELINE_CTES, "uniform")

KNN_WEIGHTED = _classification_sql(_BASELINE_CTES, "distance")

KNN_SCALED_CLASSIFY = _classification_sql(_study_ctes(value=Z_SCORE), "uniform")

KNN_PROBABILITY = f"""
WITH {_BASELINE_CTES} SELECT name, weights, label, probability FROM test_votes WHERE k = 5"""

KNN_GRID_F1 = f"WITH {_BASELINE_CTES} SELECT * EXCLUDE (objective) FROM ranking WHERE objective = 'f1'"

KNN_GRID_ACCURACY = f"""
WITH {_BASELINE_CTES} SELECT * EXCLUDE (objective) FROM ranking WHERE objective = 'accuracy'"""

BEST_CANDIDATE = f"""
WITH {_BASELINE_CTES}
SELECT own.objective, k, weights, own.mean_score,
    (count(*) OVER (PARTITION BY own.objective, round(own.mean_score, 12)))::INTEGER AS n_tied,
    other.mean_score AS other_score
FROM ranking own JOIN ranking other USING (k, weights)
WHERE own.objective <> other.objective
QUALIFY own.rank = 1"""

CV_PREDICT = f"""
WITH {_BASELINE_CTES} SELECT name, fold, label, k, weights, probability, prediction FROM tuned_votes"""

CV_SCORES = f"""
WITH {_BASELINE_CTES}
SELECT 'fold_' || fold AS scope, n, {_REPORTED_METRICS} FROM {grouped_metrics_sql("tuned_votes", "fold")}
UNION ALL SELECT 'overall', n, {_REPORTED_METRICS} FROM tuned_overall"""

REFIT_TUNED = f"""
WITH {_study_ctes(tuned_on="split = 'train'")}
SELECT name, label, k, weights, cv_f1, probability, prediction
FROM test_votes JOIN best_by_f1 USING (k, weights) JOIN cv_f1 USING (k, weights)"""

LEAKAGE_COMPARISON = " UNION ALL ".join(
    _leakage_metrics_sql(with_obesity, scaled)
    for with_obesity in (False, True)
    for scaled in (False, True)
)

KNN_TUNING_STUDY = f"""
WITH {_BASELINE_CTES}
SELECT model, k, weights, cv_f1, tp, fp, fn, tn, {_REPORTED_METRICS}
FROM (SELECT 'knn_tuned' AS model, * FROM best_by_f1 UNION ALL SELECT 'knn_baseline', 5, 'uniform')
JOIN cv_f1 USING (k, weights) JOIN test_metrics USING (k, weights)"""

KNN_RETEST_STUDY = _stage_metrics_sql("merged_numbers")

STANDALONE_KNN_STUDY = _stage_metrics_sql("unpruned_numbers")

RESUME_STUDY = f"""
WITH {_BASELINE_CTES}
SELECT 'rollup' AS stage, 1 AS stage_no, 1 AS run_no, count(DISTINCT state) AS n_rows,
    NULL::BIGINT AS n_positive
FROM food_access
UNION ALL SELECT 'merged', 2, 1, count(*), count(*) FILTER (obese = 1) FROM merged
UNION ALL SELECT 'split', 3, 2, count(*), count(*) FILTER (split = 'test' AND label = 1)
    FROM holdout
UNION ALL SELECT 'search', 4, 2, count(*), NULL FROM cv_f1
UNION ALL SELECT 'scores', 5, 2, count(*), count(*) FILTER (prediction = 1)
FROM test_votes JOIN best_by_f1 USING (k, weights)"""
