"""DuckDB reference queries for `askframe.queries.chunking`.

Token-based jobs are not covered because DuckDB cannot count tokens.
"""

from askframe.queries.common_sql import PARSED_TEXTS, character_chunks, text_files

SPLIT_BY_CHARS_SQL = f"SELECT path, chunk_pos, chunked_text, chunk_id FROM ({character_chunks(PARSED_TEXTS)})"

CHUNK_ERRORS_SQL = f"""
SELECT path, length, if(text IS NULL, 'ERROR', 'NO_TEXT') AS reason
FROM ({PARSED_TEXTS}) JOIN staged_docs USING (path) ANTI JOIN ({SPLIT_BY_CHARS_SQL}) USING (path)
"""

CHUNKS_WITH_PAGES_SQL = f"""
SELECT path, chunk_pos, chunk_id, start_offset,
       len(string_split(left(paged, start_offset), chr(12)))::INT AS first_page,
       len(string_split(left(paged, start_offset + length(chunked_text)), chr(12)))::INT AS last_page
FROM ({character_chunks(text_files("raw_files"))}) JOIN ({text_files("raw_files")}) USING (path)
"""

CHUNK_SIZE_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT {size} AS chunk_size, {overlap} AS chunk_overlap, count(*) AS chunks,
           count(DISTINCT chunked_text) AS distinct_chunks,
           coalesce(sum(length(chunked_text)), 0)::BIGINT AS total_chars,
           coalesce(length(string_agg(DISTINCT chunked_text, '')), 0) AS distinct_chars,
           coalesce(max(chunk_pos) + 1, 0)::BIGINT AS max_chunks
    FROM ({character_chunks(PARSED_TEXTS, size, overlap)})"""
    for size, overlap in ((256, 64), (512, 128), (1024, 256))
)

UNIQUE_CHUNKS_SQL = """
SELECT chunk_id, min(path) AS path, min(chunked_text) AS chunked_text,
       count(DISTINCT (path, chunk_pos)) AS occurrences, count(DISTINCT path) AS documents
FROM doc_chunks GROUP BY chunk_id
"""
