"""DuckDB reference queries for `askframe.queries.answers`."""

from askframe.queries.answers import QUESTION_LIST, SINGLE_QUESTION
from askframe.queries.common_sql import (
    AFTER_FEED_CTES,
    CONTEXT,
    PARSED_CALLS_CTES,
    PROMPT,
    VALID_VECTORS_CTES,
    WHITE_SPACE,
    character_chunks,
    hashed_cosines,
    hashed_hits,
    quoted_answers,
    top,
    unique_chunks,
    words,
)


def _build_answer_ctes(questions_sql: str, chunks_table: str = "doc_chunks") -> str:
    """Build the `hits` and `answered` CTEs from a query that returns `question_id, question`."""
    return f"""
    posed AS ({questions_sql}), entries AS ({unique_chunks(chunks_table)}), hits AS ({hashed_hits("posed", "entries")}),
    answered AS ({quoted_answers("posed", "hits")})"""


def _build_extraction_sql(chunks_table: str) -> str:
    scores_sql = hashed_cosines("fields", "own", "path, chunk_id")
    return f"""
    WITH fields AS (SELECT field_name AS question_id, question FROM extraction_fields),
    own AS (SELECT path, chunk_id, min(chunked_text) AS chunked_text FROM {chunks_table} GROUP BY ALL),
    posed AS (SELECT DISTINCT path, question_id, question FROM own, fields),
    hits AS (FROM ({top(scores_sql, 4, "path, question_id")}) JOIN own USING (path, chunk_id))
    SELECT path, question_id AS field_name, answer, sources, status
    FROM ({quoted_answers("posed", "hits", "path, question_id")})"""


def _sentence_field_sql(field: str) -> str:
    return f"any_value(sentence) FILTER (field_name = '{field}')"


def _numeric_field_sql(field: str) -> str:
    digits = f"regexp_extract({_sentence_field_sql(field)}, '[0-9]+')"
    return f"if(length({digits}) <= 18, TRY_CAST({digits} AS BIGINT), NULL) AS {field}"


ANSWER_QUESTIONS_SQL = f"WITH {_build_answer_ctes('SELECT question_id, question FROM questions')} SELECT * FROM answered"

ANSWER_ONE_QUESTION_SQL = f"""
WITH {_build_answer_ctes(f"SELECT 0 AS question_id, '{SINGLE_QUESTION}' AS question")}
SELECT question, if(context IS NULL, NULL, {PROMPT}) AS prompt, answer, sources, status
FROM answered, (SELECT {CONTEXT} AS context FROM hits)
"""

_QUESTION_LIST_SQL = f"SELECT unnest(range({len(QUESTION_LIST)})) AS question_id, unnest({list(QUESTION_LIST)}) AS question"

ANSWER_QUESTION_LIST_SQL = (
    f"WITH {_build_answer_ctes(_QUESTION_LIST_SQL)} SELECT * FROM answered"
)

ANSWER_FROM_TEXT_TABLE_SQL = f"""
WITH text_chunks AS ({character_chunks("SELECT doc_id::VARCHAR AS path, text FROM documents")}),
{_build_answer_ctes("SELECT item_id AS question_id, text AS question FROM benchmark", "text_chunks")}
SELECT * FROM answered
"""

ANSWER_REPEATED_QUESTIONS_ONCE_SQL = f"""
SELECT question_id, min(question_id) OVER same AS answered_as, count(*) OVER same AS group_size, answer, status
FROM ({ANSWER_QUESTIONS_SQL})
WINDOW same AS (PARTITION BY coalesce({words("question")}, []))
"""

REUSE_SIMILAR_ANSWERS_SQL = f"""
WITH {VALID_VECTORS_CTES}, {PARSED_CALLS_CTES},
known AS (FROM asked JOIN questions USING (question_id)),
pairs AS (
    SELECT DISTINCT q.question_id, d.question_id AS donor_id, list_cosine_similarity(q.vector, d.vector) AS score
    FROM known q, known d JOIN calls c ON c.question_id = d.question_id
    WHERE q.question_id <> d.question_id AND c.status = 'SUCCESS' AND c.received_at < q.asked_at
      AND round(score, 6) >= 0.95
)
SELECT question_id, donor_id, score FROM ({top("FROM pairs", 1, order="round(score, 6) DESC, donor_id")})
"""

RESUME_ANSWERS_SQL = f"""
WITH {PARSED_CALLS_CTES}
SELECT question_id, coalesce(kept.answer, fresh.answer) AS answer, coalesce(kept.status, fresh.status) AS status,
       if(kept.status IS NULL, 'new', 'stored') AS origin
FROM ({ANSWER_QUESTIONS_SQL}) fresh LEFT JOIN (FROM deciding_calls WHERE status = 'SUCCESS') kept USING (question_id)
"""

REFRESH_ANSWERS_SQL = f"""
WITH {AFTER_FEED_CTES}
SELECT later.*, later.sources <> earlier.sources AS reworked
FROM (WITH {_build_answer_ctes("SELECT question_id, question FROM questions", "after_feed")} FROM answered) later
JOIN ({ANSWER_QUESTIONS_SQL}) earlier USING (question_id)
"""

GENERATE_REPLIES_SQL = f"""
SELECT question_id, if(len(pieces) > 0, array_to_string(pieces[1:200], ' '), NULL) AS reply,
       if(len(pieces) > 0, 'SUCCESS', 'ERROR') AS status
FROM (
    SELECT *, list_filter(regexp_split_to_array(question, '{WHITE_SPACE}+'), lambda p: p <> '') AS pieces FROM questions
)
"""

EXTRACT_PER_DOCUMENT_SQL = _build_extraction_sql("doc_chunks")

EXTRACTION_TABLE_SQL = rf"""
WITH stated AS (
    SELECT path, field_name, regexp_replace(answer, ' \[[^\[\]]*\]$', '') AS sentence
    FROM ({EXTRACT_PER_DOCUMENT_SQL}) JOIN extraction_fields USING (field_name)
    WHERE len(list_intersect({words("sentence")}, {words("question")})) >= 3
)
SELECT path,
       TRY_CAST(regexp_extract({_sentence_field_sql("effective_date")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)
           AS effective_date,
       {_sentence_field_sql("accountable_owner")} AS accountable_owner,
       {_numeric_field_sql("notice_days")}, {_numeric_field_sql("retention_years")}, {_numeric_field_sql("spending_limit")},
       {_sentence_field_sql("governing_law")} AS governing_law
FROM (SELECT DISTINCT path FROM doc_chunks) LEFT JOIN stated USING (path) GROUP BY path
"""

REFRESH_EXTRACTIONS_SQL = f"""
WITH {AFTER_FEED_CTES}
SELECT path, field_name, answer, status, later.ids IS DISTINCT FROM earlier.ids AS reworked
FROM ({_build_extraction_sql("after_feed")})
JOIN (SELECT path, list_sort(list(DISTINCT chunk_id)) AS ids FROM after_feed GROUP BY path) later USING (path)
LEFT JOIN (SELECT path, list_sort(list(DISTINCT chunk_id)) AS ids FROM doc_chunks GROUP BY path) earlier USING (path)
"""
