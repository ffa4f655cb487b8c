"""DuckDB SQL fragments shared by the `_sql` modules.

These reference queries define expected results for tests on small tables and favor clarity over performance.
They use all-pairs comparisons that the Spark jobs avoid, and are never run by those jobs.
"""

from __future__ import annotations

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
CITATION = r"'\[([^\[\]]+)\]'"
FOLDER = "CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END"
IS_HIDDEN_PATH = "regexp_matches(path, '(^|/)[_.]')"

IS_VALID_VECTOR = """coalesce(
    len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0, false)"""

VALID_VECTORS_CTES = f"""
asked AS (
    SELECT question_id, embedding::DOUBLE[] AS vector FROM question_vectors WHERE model_id = 'enc-2' AND {IS_VALID_VECTOR}
),
offered AS (
    SELECT chunk_id, embedding::DOUBLE[] AS vector FROM chunk_vectors WHERE model_id = 'enc-2' AND {IS_VALID_VECTOR}
)"""

STORED_COSINES = """
SELECT question_id, chunk_id, list_cosine_similarity(a.vector, o.vector) AS score FROM asked a, offered o"""

CHANGE_PRECEDENCE = (
    "list_position(['delete', 'insert', 'update_postimage'], change_type)"
)

AFTER_FEED_CTES = f"""
every_change AS (
    SELECT path, chunk_pos, chunked_text, chunk_id, commit_version, change_type, 1 AS from_feed
    FROM chunk_feed WHERE {CHANGE_PRECEDENCE} > 0
    UNION ALL SELECT path, chunk_pos, chunked_text, chunk_id, 0, 'insert', 0 FROM doc_chunks
),
after_feed AS (
    SELECT path, chunk_pos, chunked_text, chunk_id, commit_version FROM every_change
    QUALIFY change_type <> 'delete' AND row_number() OVER (
        PARTITION BY path, chunk_pos ORDER BY from_feed DESC, commit_version DESC, {CHANGE_PRECEDENCE} DESC) = 1
)"""

PARSED_TEXTS = """
SELECT path, parsing.doc_parsed_contents['parsed_content'] AS text FROM staged_docs
WHERE parsing.parser_status = 'SUCCESS'"""

FILES_AFTER_EVENTS_CTES = """
last_events AS (
    SELECT * FROM file_events WHERE event_type IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1
),
files_after_events AS (
    SELECT path, modification_time, content, 'stored' AS origin FROM raw_files ANTI JOIN last_events USING (path)
    UNION ALL
    SELECT path, event_time, content, CASE WHEN path IN (SELECT path FROM raw_files) THEN 'updated' ELSE 'inserted' END
    FROM last_events WHERE event_type = 'put'
)"""

PARSED_CALLS_CTES = """
bodies AS (SELECT DISTINCT *, CASE WHEN json_valid(response) THEN response END AS body FROM model_replies),
statuses AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'HTTP_ERROR'
                   WHEN json_type(body, '$.choices[0].message.content') = 'VARCHAR' THEN 'SUCCESS'
                   ELSE 'BAD_REPLY' END AS status
    FROM bodies
),
calls AS (
    SELECT *,
        CASE WHEN status = 'SUCCESS' THEN json_extract_string(body, '$.choices[0].message.content') END AS answer,
        status = 'SUCCESS' AND json_extract_string(body, '$.choices[0].finish_reason') IS NOT DISTINCT FROM 'length'
            AS truncated,
        CASE WHEN json_type(body, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(body, '$.usage.prompt_tokens') AS BIGINT) END AS prompt_tokens,
        CASE WHEN json_type(body, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(body, '$.usage.completion_tokens') AS BIGINT) END AS completion_tokens
    FROM statuses
),
deciding_calls AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY status = 'SUCCESS' DESC, requested_at DESC, reply_id DESC) = 1
)"""


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def unique_chunks(chunks_table: str) -> str:
    return f"SELECT chunk_id, min(path) AS path, min(chunked_text) AS chunked_text FROM {chunks_table} GROUP BY chunk_id"


def top(
    scores_sql: str,
    k: int,
    key: str = "question_id",
    order: str = "round(score, 6) DESC, chunk_id",
) -> str:
    """Build SQL for the top k rows per key, with their `rank`, from a query that has a `score` column."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order})::INT AS rank
    FROM ({scores_sql}) QUALIFY rank <= {k}"""


def hashed_vectors(table: str, key: str, text: str) -> str:
    """Build SQL that returns `<key>, embedding, norm` using the offline embedder's feature hashing."""
    return f"""
    SELECT {key}, embedding, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
    FROM (
        SELECT {key}, list(coalesce(total, 0)::FLOAT ORDER BY slot) AS embedding
        FROM (SELECT {key}, unnest(range(256)) AS slot FROM {table})
        LEFT JOIN (
            SELECT {key}, ('0x' || digest[1:8])::BIGINT % 256 AS slot, sum(if(digest[9] < '8', 1, -1)) AS total
            FROM (SELECT {key}, md5(unnest({words(text)})) AS digest FROM {table}) GROUP BY ALL
        ) USING ({key}, slot)
        GROUP BY {key}
    )"""


def hashed_cosines(
    questions_table: str, entries_table: str, entry_key: str = "chunk_id"
) -> str:
    """Build SQL that returns `question_id, <entry_key>, score` for all question-entry pairs with nonzero vectors."""
    return f"""
    SELECT question_id, {entry_key},
           list_dot_product(q.embedding::DOUBLE[], e.embedding::DOUBLE[]) / (q.norm * e.norm) AS score
    FROM ({hashed_vectors(questions_table, "question_id", "question")}) q,
         ({hashed_vectors(entries_table, entry_key, "chunked_text")}) e
    WHERE q.norm > 0 AND e.norm > 0"""


def hashed_hits(questions_table: str, entries_table: str) -> str:
    """Build SQL for the top four index entries per question, including the entry columns."""
    return f"SELECT * FROM ({top(hashed_cosines(questions_table, entries_table), 4)}) JOIN {entries_table} USING (chunk_id)"


def quoted_answers(
    questions_table: str, hits_table: str, key: str = "question_id"
) -> str:
    """Build SQL that adds `answer, sources, status` to each question, extracting answers from the hits' `chunked_text`."""
    return rf"""
    SELECT {questions_table}.*, answer, coalesce(sources, []) AS sources,
           if(sources IS NULL, 'NO_CONTEXT', 'SUCCESS') AS status
    FROM {questions_table}
    LEFT JOIN (SELECT {key}, list(chunk_id ORDER BY rank) AS sources FROM {hits_table} GROUP BY {key}) USING ({key})
    LEFT JOIN (
        SELECT {key}, {strip_whitespace("part")} || ' [' || chunk_id || ']' AS answer
        FROM (
            SELECT {key}, question, rank, chunk_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
            FROM (SELECT *, regexp_split_to_array(chunked_text, '[.!?\n]') AS parts FROM {hits_table})
            JOIN {questions_table} USING ({key})
        )
        WHERE {strip_whitespace("part")} <> ''
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY len(list_intersect({words("part")}, {words("question")})) DESC, rank, place) = 1
    ) USING ({key})"""


CONTEXT = "string_agg('[' || chunk_id || '] (' || path || ') ' || chunked_text, chr(10) || chr(10) ORDER BY rank)"

PROMPT = """concat_ws(chr(10),
    'You help employees with company policies and roles.', 'Give the source of each fact in square brackets.',
    'Use line breaks to keep the reply readable.', 'Use only this context:', context, '',
    'Question: ' || coalesce(question, ''))"""


def _pieces(level: int, separator: str, size: int) -> str:
    """Build a CTE that splits the previous level's segments of at least `size` characters.

    Level 1 splits every text. A `run` groups the consecutive short segments between two oversized ones.
    """
    parts = (
        "regexp_extract_all(text, '(?s).')"
        if separator == "''"
        else f"string_split(text, {separator})"
    )
    return f"""
    pieces_{level} AS (
        SELECT path, text, (origin + sum(length(text)) OVER so_far - length(text))::BIGINT AS start,
               concat_ws('/', {level}, origin, count(*) FILTER (length(text) >= {size}) OVER so_far) AS run
        FROM (
            SELECT path, origin, place, if(place = 1, part, {separator} || part) AS text
            FROM (SELECT path, origin, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
                  FROM (SELECT path, start AS origin, {parts} AS parts FROM pieces_{level - 1}
                        WHERE {level} = 1 OR length(text) >= {size}))
        )
        WHERE text <> ''
        WINDOW so_far AS (PARTITION BY path, origin ORDER BY place)
    )"""


def character_chunks(texts_sql: str, size: int = 1024, overlap: int = 256) -> str:
    """Build SQL that chunks a `path, text` query into `path, chunk_pos, chunked_text, chunk_id, start_offset`.

    Each segment starts a candidate chunk, and a recursive CTE traverses the candidates from the start of each run.
    """
    separators = ("chr(10) || chr(10)", "chr(10)", "' '", "''")
    split_ctes = ",".join(
        _pieces(level, separator, size) for level, separator in enumerate(separators, 1)
    )
    return f"""
    WITH RECURSIVE pieces_0 AS (SELECT path, text, 0::BIGINT AS start FROM ({texts_sql})), {split_ctes},
    short AS MATERIALIZED (
        SELECT path, run, start, start + length(text) AS stop,
               lead(start + length(text)) OVER (PARTITION BY path, run ORDER BY start) AS next_stop
        FROM (FROM pieces_1 UNION ALL FROM pieces_2 UNION ALL FROM pieces_3 UNION ALL FROM pieces_4)
        WHERE length(text) < {size}
    ),
    filled AS (
        SELECT a.path, a.run, a.start, b.stop,
               if(b.next_stop IS NULL, b.stop, greatest(b.stop - {overlap}, b.next_stop - {size})) AS resume
        FROM short a ASOF JOIN short b ON a.path = b.path AND a.run = b.run AND a.start + {size} >= b.stop
    ),
    linked AS MATERIALIZED (
        SELECT a.path, a.start, a.stop, b.start AS successor
        FROM filled a ASOF LEFT JOIN short b ON a.path = b.path AND a.run = b.run AND a.resume <= b.start
    ),
    walked(path, start) AS (
        SELECT path, min(start) FROM short GROUP BY path, run
        UNION ALL SELECT path, successor FROM walked JOIN linked USING (path, start) WHERE successor IS NOT NULL
    ),
    spans AS (
        SELECT path, start, stop, substr(text, start + 1, stop - start) AS span
        FROM walked JOIN linked USING (path, start) JOIN (SELECT path, text FROM pieces_0) USING (path)
    )
    SELECT path, (row_number() OVER (PARTITION BY path ORDER BY start) - 1)::INT AS chunk_pos,
           {strip_whitespace("span")} AS chunked_text, md5({strip_whitespace("span")}) AS chunk_id,
           (stop - length(regexp_replace(span, '^{WHITE_SPACE}+', '')))::INT AS start_offset
    FROM spans WHERE {strip_whitespace("span")} <> ''"""


def text_files(files_table: str) -> str:
    """Build SQL that decodes `.txt` files into `path, paged, text`.

    `paged` is the decoded content (null if invalid); `text` is the same with form feeds replaced by line feeds.
    """
    return f"""
    SELECT path, try(decode(content)) AS paged, replace(try(decode(content)), chr(12), chr(10)) AS text
    FROM {files_table} WHERE ends_with(path, '.txt')"""
