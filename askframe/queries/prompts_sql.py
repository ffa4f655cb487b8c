"""DuckDB SQL equivalents of the queries in `askframe.queries.prompts`, except token counting, which DuckDB lacks."""

from askframe.queries.common_sql import CONTEXT, PROMPT, unique_chunks

LOGGED_HITS_SQL = f"""
WITH latest AS (
    SELECT * FROM model_replies SEMI JOIN questions USING (question_id)
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY requested_at DESC, reply_id DESC) = 1
),
listed AS (
    SELECT question_id, chunk_id, min(place) AS place
    FROM (SELECT question_id, unnest(context_ids) AS chunk_id, generate_subscripts(context_ids, 1) AS place FROM latest)
    GROUP BY ALL
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY place)::INT AS rank,
       chunk_id, path, chunked_text
FROM listed JOIN ({unique_chunks("doc_chunks")}) USING (chunk_id)
"""

ASSEMBLE_CONTEXT_SQL = f"""
SELECT question_id, question, count(rank)::INT AS hits, coalesce({CONTEXT}, '') AS context
FROM questions LEFT JOIN ({LOGGED_HITS_SQL}) USING (question_id) GROUP BY question_id, question
"""

RENDER_PROMPTS_SQL = (
    f"SELECT question_id, {PROMPT} AS prompt FROM ({ASSEMBLE_CONTEXT_SQL})"
)

EXPAND_NEIGHBOUR_CHUNKS_SQL = f"""
WITH firsts AS (FROM doc_chunks QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY path, chunk_pos) = 1)
SELECT question_id, near.path, near.chunk_pos, near.chunk_id, min(rank) AS best_rank,
       bool_or(near.chunk_pos = firsts.chunk_pos) AS is_hit
FROM ({LOGGED_HITS_SQL}) hits
JOIN firsts ON firsts.chunk_id = hits.chunk_id
JOIN doc_chunks near ON near.path = firsts.path AND abs(near.chunk_pos - firsts.chunk_pos) <= 1
GROUP BY ALL
"""
