"""DuckDB SQL equivalents of the queries in `askframe.queries.indexing`."""

from askframe.queries.common_sql import (
    AFTER_FEED_CTES,
    CHANGE_PRECEDENCE,
    IS_VALID_VECTOR,
    hashed_vectors,
    unique_chunks,
)

_SNAPSHOTS_CTES = f"""{AFTER_FEED_CTES}, earlier AS ({unique_chunks("doc_chunks")}), later AS ({unique_chunks("after_feed")})"""

# The chunk_id at each (path, chunk_pos) as of each version, or null if the chunk was deleted.
_STATES_CTES = f"""{AFTER_FEED_CTES},
versions AS (SELECT commit_version AS version FROM chunk_feed UNION SELECT 0),
states AS (
    SELECT version, path, chunk_pos, if(change_type = 'delete', NULL, chunk_id) AS chunk_id
    FROM versions JOIN every_change ON commit_version <= version
    QUALIFY row_number() OVER (
        PARTITION BY version, path, chunk_pos ORDER BY from_feed DESC, commit_version DESC, {CHANGE_PRECEDENCE} DESC) = 1
)"""

EMBED_TEXT_SQL = f"""
WITH items AS (
    SELECT 'chunk' AS kind, chunk_id AS item_id, chunked_text AS text FROM ({unique_chunks("doc_chunks")})
    UNION ALL SELECT 'question', question_id::VARCHAR, question FROM questions
)
{hashed_vectors("items", "kind, item_id", "text")}
"""

BUILD_INDEX_SQL = f"""
WITH entries AS ({unique_chunks("doc_chunks")})
SELECT chunk_id, path, chunked_text, embedding, norm, 'hashed-words-256' AS model_id
FROM entries JOIN ({hashed_vectors("entries", "chunk_id", "chunked_text")}) USING (chunk_id)
"""

SYNC_INDEX_SQL = f"""
WITH {_SNAPSHOTS_CTES},
entries AS (
    SELECT chunk_id, later.path, coalesce(earlier.chunked_text, later.chunked_text) AS text,
           if(earlier.path IS NULL, 'embedded', 'kept') AS origin
    FROM later LEFT JOIN earlier USING (chunk_id)
)
SELECT chunk_id, path, embedding, origin
FROM entries JOIN ({hashed_vectors("entries", "chunk_id", "text")}) USING (chunk_id)
"""

APPLY_CHUNK_FEED_SQL = f"WITH {AFTER_FEED_CTES} SELECT * FROM after_feed"

CHUNK_CHANGES_SQL = f"""
WITH {_SNAPSHOTS_CTES}
SELECT chunk_id,
       CASE WHEN earlier.path IS NULL THEN 'insert' WHEN later.path IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       earlier.path AS old_path, later.path AS new_path
FROM earlier FULL JOIN later USING (chunk_id) WHERE earlier.path IS DISTINCT FROM later.path
"""

CHUNK_LIFETIMES_SQL = f"""
WITH {_STATES_CTES},
turns AS (
    SELECT * FROM states
    QUALIFY chunk_id IS DISTINCT FROM lag(chunk_id) OVER (PARTITION BY path, chunk_pos ORDER BY version)
)
SELECT path, chunk_pos, version AS from_version,
       (SELECT min(b.version) FROM turns b
        WHERE b.path = a.path AND b.chunk_pos = a.chunk_pos AND b.version > a.version)
           AS to_version,
       chunk_id
FROM turns a WHERE chunk_id IS NOT NULL
"""

INDEX_CHURN_BY_COMMIT_SQL = f"""
WITH {_STATES_CTES},
held AS (
    SELECT version, coalesce(list_distinct(list(chunk_id)), []) AS ids
    FROM versions LEFT JOIN states USING (version) GROUP BY version
),
paired AS (
    SELECT version AS commit_version, ids, coalesce(lag(ids) OVER (ORDER BY version), []) AS ids_before FROM held
)
SELECT commit_version, feed_rows, len(ids) - len(list_intersect(ids, ids_before)) AS ids_added,
       len(ids_before) - len(list_intersect(ids, ids_before)) AS ids_removed, len(ids) AS index_size
FROM paired
JOIN (SELECT commit_version, count(*) AS feed_rows FROM (SELECT DISTINCT * FROM chunk_feed) GROUP BY ALL)
    USING (commit_version)
"""

INDEX_AUDIT_SQL = f"""
SELECT chunk_id,
       CASE WHEN v.path IS NULL THEN 'missing'
            WHEN c.paths IS NULL THEN 'orphan'
            WHEN model_id IS DISTINCT FROM 'enc-2' THEN 'wrong_model'
            WHEN NOT {IS_VALID_VECTOR} THEN 'broken_vector'
            WHEN NOT list_contains(c.paths, v.path) THEN 'wrong_path' END AS problem,
       v.path AS indexed_path, list_min(c.paths) AS table_path
FROM (SELECT chunk_id, list(path) AS paths FROM doc_chunks GROUP BY chunk_id) c
FULL JOIN chunk_vectors v USING (chunk_id)
WHERE problem IS NOT NULL
"""
