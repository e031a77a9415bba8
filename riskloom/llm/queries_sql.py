"""DuckDB queries for the corpus reports that can be expressed in SQL. Tables are referenced by name."""

LICENSE_FAMILY_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), places AS (
    SELECT doc_id, place, CASE
        WHEN phrase ^@ 'gnu general public license ' THEN 'gpl' WHEN phrase ^@ 'apache license ' THEN 'apache'
        WHEN phrase ^@ 'cc by ' THEN 'cc-by' WHEN phrase ^@ 'mit license ' THEN 'mit' END AS family
    FROM ahead WHERE family IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""
