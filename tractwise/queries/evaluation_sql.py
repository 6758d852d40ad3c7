"""DuckDB reference SQL for the ``evaluation`` queries that have exact results."""

from tractwise.queries.inputs_sql import ALL_METRICS, grouped_metrics_sql

_SCORE_TABLES = f"""
scoped AS (
    SELECT *, coalesce('fold_' || fold, 'holdout') AS scope
    FROM model_scores WHERE label IN (0, 1)),
predicted AS (SELECT * FROM scoped WHERE prediction IN (0, 1)),
scored AS (SELECT * FROM scoped WHERE isfinite(probability)),
model_metrics AS (SELECT model, {ALL_METRICS} FROM predicted GROUP BY model),
curve AS (
    SELECT DISTINCT model, probability AS threshold,
        count(*) FILTER (label = 1) OVER at_least AS tp,
        count(*) FILTER (label = 0) OVER at_least AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model) - tp AS fn,
        count(*) FILTER (label = 0) OVER (PARTITION BY model) - fp AS tn
    FROM scored
    WINDOW at_least AS (PARTITION BY model ORDER BY probability DESC))"""

BINARY_METRICS = f"""
WITH {_SCORE_TABLES} SELECT model, scope, {ALL_METRICS} FROM predicted GROUP BY model, scope"""

ACCURACY = f"WITH {_SCORE_TABLES} SELECT model, n, tp, tn, accuracy FROM model_metrics"

PRECISION = f'WITH {_SCORE_TABLES} SELECT model, tp, fp, "precision" FROM model_metrics'

RECALL = f"WITH {_SCORE_TABLES} SELECT model, tp, fn, recall FROM model_metrics"

F1 = f"WITH {_SCORE_TABLES} SELECT model, tp, fp, fn, f1 FROM model_metrics"

ROC_AUC = f"""
WITH {_SCORE_TABLES}
SELECT model, scope, n_positive, n_negative, auc FROM {grouped_metrics_sql("scored", "model, scope")}"""

ROC_CURVE = f"""
WITH {_SCORE_TABLES}
SELECT model, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM curve"""

BEST_F1_THRESHOLD = f"""
WITH {_SCORE_TABLES}
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM curve
QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(f1, 12) DESC, threshold DESC) = 1"""

CV_POOLED_AUC = f"""
WITH {_SCORE_TABLES},
in_folds AS (SELECT * FROM scored WHERE fold IS NOT NULL)
SELECT model, pooled.n, pooled.auc AS pooled_auc, count(single.auc)::INTEGER AS n_folds,
    avg(single.auc) AS mean_fold_auc
FROM {grouped_metrics_sql("in_folds", "model")} pooled
JOIN {grouped_metrics_sql("in_folds", "model, fold")} single USING (model)
GROUP BY model, pooled.n, pooled.auc"""

MODEL_REPORT = f"""
WITH {_SCORE_TABLES},
in_holdout AS (SELECT * FROM scored WHERE fold IS NULL AND prediction IN (0, 1))
SELECT model, n, round(accuracy, 4) AS accuracy, round("precision", 4) AS "precision",
    round(recall, 4) AS recall, round(auc, 4) AS auc
FROM {grouped_metrics_sql("in_holdout", "model")}"""

PAIRED_MODEL_COMPARISON = """
WITH latest AS (
    SELECT model, case_id, label, probability, label = prediction AS hit FROM model_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND isfinite(probability)
    QUALIFY row_number() OVER (PARTITION BY model, case_id ORDER BY score_id DESC) = 1
), shared AS (
    SELECT a.model AS model_a, b.model AS model_b, case_id, label,
        a.hit AS hit_a, b.hit AS hit_b, a.probability AS pa, b.probability AS pb
    FROM latest a JOIN latest b USING (case_id, label) WHERE a.model < b.model
), placed AS (
    SELECT x.model_a, x.model_b, x.case_id, x.label, x.hit_a, x.hit_b,
        avg(0.5::DOUBLE + (x.label - 0.5::DOUBLE) * sign(x.pa - y.pa)) AS a,
        avg(0.5::DOUBLE + (x.label - 0.5::DOUBLE) * sign(x.pb - y.pb)) AS b
    FROM shared x LEFT JOIN shared y
        ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.label = 1 - y.label
    GROUP BY ALL
)
SELECT model_a, model_b, count(*) AS n,
    count(*) FILTER (hit_a AND NOT hit_b) AS only_a,
    count(*) FILTER (hit_b AND NOT hit_a) AS only_b,
    avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1) / count(*) FILTER (label = 1)
        + var_samp(a - b) FILTER (label = 0) / count(*) FILTER (label = 0)) AS se
FROM placed GROUP BY model_a, model_b
"""
