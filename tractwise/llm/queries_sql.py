"""Brute-force DuckDB SQL versions of the corpus queries, used as references in tests."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', w[n], w[n + 1]) FOR n IN range(1, greatest(len(w), 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, md5(text) AS page, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS number
        FROM documents
    )
), judged AS (
    SELECT doc_id, line, number, content != '' AND pages >= 5 AND pages / total > 0.01 AS dropped
    FROM (
        SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages,
            count(DISTINCT page) OVER (PARTITION BY source) AS total
        FROM lines
    )
)
SELECT doc_id, source,
    if(count(line) > 0,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''), NULL) AS text,
    count(line) AS n_lines, count(line) FILTER (dropped) AS n_dropped_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source
"""
