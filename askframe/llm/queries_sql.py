"""DuckDB reference queries for the training-data jobs that can be expressed in SQL."""

BOILERPLATE_REMOVAL_SQL = r"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, source, text FROM documents),
lines AS (
    SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered)
),
keyed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM lines),
widespread AS (
    SELECT trimmed, true AS goes FROM keyed WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT [source]) >= 10
),
cleaned AS (
    SELECT row_no, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
        count(goes) AS n_removed_lines
    FROM keyed LEFT JOIN widespread USING (trimmed) GROUP BY row_no
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM numbered LEFT JOIN cleaned USING (row_no)
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached(doc_id, partner) AS (
    FROM links UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, least(doc_id, smallest) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM (SELECT DISTINCT doc_id FROM worded)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(partner) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
