"""DuckDB SQL equivalents of the queries in `askframe.queries.replies`."""

from askframe.queries.common_sql import (
    AFTER_FEED_CTES,
    CITATION,
    PARSED_CALLS_CTES,
    unique_chunks,
    words,
)

PARSE_MODEL_REPLIES_SQL = f"""
WITH {PARSED_CALLS_CTES} SELECT reply_id, question_id, status, answer, truncated, prompt_tokens, completion_tokens FROM calls
"""

UPSERT_ANSWERS_SQL = f"""
WITH {PARSED_CALLS_CTES}
SELECT question_id, reply_id, requested_at, status, answer FROM deciding_calls
"""

EXTRACT_CITATIONS_SQL = f"""
WITH {PARSED_CALLS_CTES}
SELECT reply_id, citation, question_id, coalesce(list_contains(context_ids, citation), false) AS supported
FROM calls
LEFT JOIN (SELECT DISTINCT reply_id, unnest(regexp_extract_all(answer, {CITATION}, 1)) AS citation FROM calls)
    USING (reply_id)
WHERE status = 'SUCCESS'
"""

ANSWER_GROUNDING_SQL = f"""
WITH {PARSED_CALLS_CTES},
lines AS (
    SELECT reply_id, context_ids, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT *, string_split(answer, chr(10)) AS parts FROM calls)
),
cited AS (
    SELECT reply_id, line_no, count(*) AS chunks, flatten(list({words("chunked_text")})) AS evidence
    FROM (SELECT DISTINCT reply_id, line_no, context_ids, unnest(regexp_extract_all(line, {CITATION}, 1)) AS chunk_id
          FROM lines)
    JOIN ({unique_chunks("doc_chunks")}) USING (chunk_id)
    WHERE list_contains(context_ids, chunk_id) GROUP BY reply_id, line_no
),
claims AS (SELECT *, list_distinct({words(f"regexp_replace(line, {CITATION}, ' ', 'g')")}) AS claim FROM lines)
SELECT reply_id, line_no, len(claim)::INT AS words, coalesce(chunks, 0)::INT AS cited_chunks,
       len(list_intersect(claim, coalesce(evidence, [])))::INT AS words_found
FROM claims LEFT JOIN cited USING (reply_id, line_no) WHERE len(claim) > 0
"""

CITED_DOCUMENTS_SQL = f"""
SELECT path, count(*) AS citations, count(DISTINCT chunk_id) AS cited_chunks,
       count(DISTINCT question_id) AS citing_questions, max(requested_at) AS last_cited_at
FROM ({EXTRACT_CITATIONS_SQL})
JOIN (SELECT DISTINCT reply_id, requested_at FROM model_replies) USING (reply_id)
JOIN ({unique_chunks("doc_chunks")}) ON chunk_id = citation
WHERE supported GROUP BY path
"""

STALE_ANSWERS_SQL = f"""
WITH {PARSED_CALLS_CTES}, {AFTER_FEED_CTES}, lost AS (SELECT chunk_id FROM doc_chunks EXCEPT SELECT chunk_id FROM after_feed)
SELECT question_id, reply_id, count(*)::INT AS lost_chunks,
       bool_or(contains(answer, '[' || chunk_id || ']')) AS cites_lost
FROM deciding_calls JOIN lost ON list_contains(context_ids, chunk_id)
WHERE status = 'SUCCESS' GROUP BY question_id, reply_id
"""

MODEL_USAGE_DAILY_SQL = f"""
WITH {PARSED_CALLS_CTES}
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, model_name, count(*) AS calls,
       count(*) FILTER (status <> 'SUCCESS') AS failed_calls, count(*) FILTER (truncated) AS truncated_calls,
       count(DISTINCT question_id) FILTER (status = 'SUCCESS') AS answered_questions,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens
FROM calls GROUP BY ALL
"""
