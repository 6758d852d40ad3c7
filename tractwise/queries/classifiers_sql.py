"""DuckDB reference SQL for the ``classifiers`` queries that can be expressed in SQL."""

from tractwise.queries.inputs_sql import MERGED_CTES

RBF_GAMMA = f"""
WITH {MERGED_CTES},
training_cells AS (
    SELECT count(DISTINCT name) AS n_train, count(DISTINCT feature)::INTEGER AS n_features,
        var_pop(value) AS variance
    FROM feature_numbers JOIN holdout USING (name)
    WHERE split = 'train')
SELECT 'scale' AS rule, *, if(variance = 0, 1, 1 / (n_features * variance)) AS gamma
FROM training_cells
UNION ALL SELECT 'auto', *, 1 / n_features FROM training_cells"""
