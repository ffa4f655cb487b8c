"""DuckDB SQL equivalents of the final tables in `askframe.queries.streams`, except PDF parsing, which DuckDB lacks."""

from askframe.queries.answers_sql import ANSWER_QUESTIONS_SQL

STREAM_ANSWER_QUESTIONS_SQL = f"""
SELECT question_id, asked_at, answer, sources, status FROM ({ANSWER_QUESTIONS_SQL}) JOIN questions USING (question_id)
"""

STREAM_MODEL_HEALTH_SQL = """
SELECT model_name, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status IS NULL) AS timed_out,
       count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM model_replies) GROUP BY ALL
"""

STREAM_OVERDUE_QUESTIONS_SQL = """
SELECT q.question_id, asked_at, count(DISTINCT reply_id) AS failed_calls
FROM questions q
LEFT JOIN model_replies r
    ON r.question_id = q.question_id AND epoch_us(requested_at) - epoch_us(asked_at) BETWEEN 0 AND 600000000
GROUP BY q.question_id, asked_at HAVING count(*) FILTER (http_status = 200) = 0
"""
