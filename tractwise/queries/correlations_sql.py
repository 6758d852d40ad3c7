"""DuckDB reference SQL for the ``correlations`` queries."""

from tractwise.queries.inputs_sql import LABEL_CTE, MERGED_CTES

# Count and Pearson correlation of (x, y) pairs. Non-finite values must already be null.
_PEARSON_SQL = """count(x + y) AS n,
    if(min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
        AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL), corr(x, y), NULL) AS r"""
_SIGNED_RANK = (
    "(row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature))::INT AS rank"
)

_STATE_VALUES = f"""{MERGED_CTES},
finite_values AS (
    SELECT name AS row_key, feature, if(isfinite(value), value, NULL) AS x, label AS y
    FROM merged_numbers
    UNION ALL SELECT name, 'obese', obese, obese FROM merged)"""

_TRACT_VALUES = f"""{LABEL_CTE},
finite_values AS MATERIALIZED (
    SELECT row_key, feature, if(isfinite(value), value, NULL) AS x, obese AS y
    FROM (
        SELECT row_number() OVER () AS row_key, state,
            COLUMNS(* EXCLUDE (censustract, state, county, countycode, reviewed, remarks))::DOUBLE
        FROM food_access
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_key, state))))
    LEFT JOIN labelled_rates ON state = name)"""

_ALL_PAIRS = f"""
SELECT feature_a, feature_b, {_PEARSON_SQL}
FROM (SELECT row_key, feature AS feature_a, x FROM finite_values)
JOIN (SELECT row_key, feature AS feature_b, x AS y FROM finite_values) USING (row_key)
GROUP BY feature_a, feature_b"""

_LABEL_CORRELATIONS = (
    f"SELECT feature, {_PEARSON_SQL} FROM finite_values GROUP BY feature"
)

CORR_MATRIX = f"WITH {_STATE_VALUES} {_ALL_PAIRS}"

TARGET_CORR = f"WITH {_STATE_VALUES} {_LABEL_CORRELATIONS}"

RANK_CORRELATIONS = f"SELECT feature, {_SIGNED_RANK}, r FROM ({TARGET_CORR})"

TOP_CORRELATED = f"SELECT rank, feature, r FROM ({RANK_CORRELATIONS}) WHERE rank <= 10"

CORRELATION_STUDY = f"SELECT *, rank <= 5 AS in_top_five FROM ({TOP_CORRELATED})"

STRONGEST_PREDICTORS = f"""
WITH {_STATE_VALUES}
SELECT (row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature))::INTEGER AS rank, feature, r
FROM ({_LABEL_CORRELATIONS})
WHERE r IS NOT NULL AND feature IN (SELECT feature FROM feature_numbers)
QUALIFY rank <= 10"""

TRACT_CORR_MATRIX = f"WITH {_TRACT_VALUES} {_ALL_PAIRS}"

TRACT_TARGET_CORR = f"""WITH {_TRACT_VALUES}
SELECT feature, {_SIGNED_RANK}, n, r FROM ({_LABEL_CORRELATIONS})"""
