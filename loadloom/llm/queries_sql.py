"""Brute-force reference implementations of the corpus queries in plain DuckDB SQL."""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), boilerplate AS (
    SELECT source, content, true AS goes
    FROM trimmed JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
    WHERE content <> ''
    GROUP BY source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 100 * count(DISTINCT doc_id) > 2 * pages
), rebuilt AS (
    SELECT doc_id, count(goes) AS dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS rest
    FROM trimmed LEFT JOIN boilerplate USING (source, content) GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, length(rest) AS n_chars, coalesce(dropped, 0)::INTEGER AS lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
