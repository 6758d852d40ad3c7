"""DuckDB reference SQL for the ``cleaning`` queries."""

from tractwise.domain import FLAG_COLUMNS
from tractwise.queries.inputs_sql import (
    LABEL_CTE,
    MEASURE_LIST,
    PROFILE_CTES,
    REVISED_CTES,
    unpivot_sql,
    column_metadata_sql,
)

CLEAN_PROFILE = f"""
WITH {PROFILE_CTES}
SELECT geo_id, name, column_name, data_type,
    if(data_type = 'string', NULL, try_cast(cell AS DOUBLE)) AS number_value,
    if(data_type = 'string', cell, NULL) AS text_value
FROM profile_cells JOIN profile_verdicts USING (column_name)
WHERE kept"""

DROP_NULL_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, column_name, column_no,
        count(*) FILTER (
            cell IS NULL OR (column_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE)))
        ) AS n_missing,
        n_missing = 0 AS kept
    FROM {unpivot_sql(table, "0")} JOIN {column_metadata_sql(table)} USING (column_name)
    GROUP BY column_name, column_no""" for table in ("food_access", "obesity_rates"))

DROP_SENTINEL_COLUMNS = f"""
SELECT column_name, column_no, count(*) FILTER (cell = '(X)') AS n_marked, n_marked = 0 AS kept
FROM {unpivot_sql("education_profile", "0")} JOIN {column_metadata_sql("education_profile")} USING (column_name)
GROUP BY column_name, column_no"""

# Detect NaN by casting to text: DuckDB evaluates isnan from Parquet statistics, which omit NaN.
DROP_COLUMNS = """
SELECT * EXCLUDE (county) REPLACE (
    if(pctgqtrs::VARCHAR LIKE '%nan', NULL, pctgqtrs) AS pctgqtrs,
    if(povertyrate::VARCHAR LIKE '%nan', NULL, povertyrate) AS povertyrate)
FROM food_access"""

SELECT_NUMERIC = (
    f"SELECT * EXCLUDE (state, countycode, reviewed, remarks) FROM ({DROP_COLUMNS})"
)

DROP_ROWS_AT = """
SELECT geo_id, name, row_number() OVER (ORDER BY geo_id) - 1 AS old_position,
    old_position - 1 AS new_position
FROM education_profile
QUALIFY old_position > 0"""

THRESHOLD_LABEL = f"WITH {LABEL_CTE} SELECT * FROM labelled_rates"

LABEL_ENCODE = """
SELECT censustract, state, dense_rank() OVER (ORDER BY state) - 1 AS state_code FROM food_access"""

VALIDATE_TRACTS = f"""
WITH checked AS (
    SELECT 'food_access' AS source, censustract AS row_key, state, {MEASURE_LIST} FROM food_access
    UNION ALL
    SELECT 'tract_revisions', revision_id, state, {MEASURE_LIST}
    FROM tract_revisions WHERE NOT withdrawn),
verdicts AS (
    SELECT source,
        coalesce(trim(state, ' '), '') = '' AS no_state,
        NOT coalesce(pop2010 >= 0 AND ohu2010 >= 0, false) AS bad_count,
        NOT coalesce({" AND ".join(f"{flag} IN (0, 1)" for flag in FLAG_COLUMNS)}, false) AS bad_flag,
        count(*) OVER (PARTITION BY source, row_key) > 1 AS repeated_key
    FROM checked)
SELECT source, rule, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
FROM verdicts UNPIVOT (failed FOR rule IN (no_state, bad_count, bad_flag, repeated_key))
GROUP BY source, rule"""

UPSERT_TRACT_REVISIONS = f"WITH {REVISED_CTES} SELECT * FROM revised_tracts"
