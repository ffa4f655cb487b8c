"""DuckDB SQL equivalents of the queries in `askframe.queries.ingestion`."""

from askframe.queries.common_sql import (
    FILES_AFTER_EVENTS_CTES,
    FOLDER,
    IS_HIDDEN_PATH,
    PARSED_TEXTS,
    character_chunks,
    text_files,
)

PARSE_TEXT_FILES_SQL = f"""
SELECT path, if(paged IS NULL, 'ERROR', 'SUCCESS') AS status, len(string_split(paged, chr(12)))::INT AS num_pages,
       coalesce(text, '') AS parsed_content
FROM ({text_files("raw_files")})
"""

PARSE_ERRORS_SQL = """
SELECT path, modification_time, length, regexp_replace(parsing.parser_status, '^ERROR: ', '') AS message
FROM staged_docs WHERE parsing.parser_status IS DISTINCT FROM 'SUCCESS'
"""

PARSED_DOCUMENTS_SQL = """
SELECT path, modification_time, length,
       if(regexp_full_match(contents['num_pages'], '[0-9]{1,9}'), TRY_CAST(contents['num_pages'] AS INT), NULL)
           AS num_pages,
       contents['parsed_content'] AS parsed_content
FROM (SELECT *, parsing.doc_parsed_contents AS contents FROM staged_docs) WHERE parsing.parser_status = 'SUCCESS'
"""

SKIPPED_FILES_SQL = f"""
SELECT path, length,
       CASE WHEN {IS_HIDDEN_PATH} THEN 'hidden'
            WHEN NOT ends_with(lower(path), '.pdf') THEN 'other_type'
            WHEN NOT ends_with(path, '.pdf') THEN 'ending_case'
            WHEN content IS NULL THEN 'unreadable'
            WHEN octet_length(content) = 0 THEN 'empty' END AS reason
FROM raw_files WHERE reason IS NOT NULL
"""

FILE_MANIFEST_SQL = (
    "SELECT path, modification_time, length, md5(content) AS content_md5 FROM raw_files"
)

INGESTION_REPORT_SQL = f"""
WITH outcomes AS (
    SELECT {FOLDER} AS name, parsing.parser_status IS NOT DISTINCT FROM 'SUCCESS' AS ok,
           parsing.doc_parsed_contents['parsed_content'] IS NULL AS textless, made
    FROM staged_docs
    LEFT JOIN (SELECT path, count(*) AS made FROM ({character_chunks(PARSED_TEXTS)}) GROUP BY path) USING (path)
)
SELECT coalesce(name, '/') AS folder, count(*) AS files, count(*) FILTER (NOT ok) AS parse_errors,
       count(*) FILTER (ok) AS parsed, count(*) FILTER (ok AND textless) AS split_errors,
       coalesce(sum(made), 0)::BIGINT AS chunks
FROM outcomes GROUP BY ROLLUP (name)
"""

MERGE_FILE_EVENTS_SQL = f"""
WITH {FILES_AFTER_EVENTS_CTES}
SELECT path, modification_time, octet_length(content)::BIGINT AS length, md5(content) AS content_md5, origin
FROM files_after_events
"""

REFRESH_CORPUS_SQL = f"""
WITH {FILES_AFTER_EVENTS_CTES}, visible AS (SELECT * FROM files_after_events WHERE NOT {IS_HIDDEN_PATH})
SELECT path, chunk_pos, chunk_id, visible.content IS DISTINCT FROM raw_files.content AS reworked
FROM ({character_chunks(text_files("visible"))}) JOIN visible USING (path) LEFT JOIN raw_files USING (path)
"""
