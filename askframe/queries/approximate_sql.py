"""DuckDB reference queries for the deterministic jobs in `askframe.queries.approximate`."""

from askframe.queries.common_sql import STORED_COSINES, VALID_VECTORS_CTES, top


def _nearest_cells_sql(vectors_table: str, key: str, num_cells: int) -> str:
    scores_sql = f"SELECT {key}, cell, list_cosine_similarity(v.vector, c.vector) AS score FROM {vectors_table} v, centres c"
    return f"SELECT {key}, cell, rank AS probe FROM ({top(scores_sql, num_cells, key, 'round(score, 6) DESC, cell')})"


# All question-chunk pairs, with the number of probes needed to reach the chunk's cell.
_PAIRS_CTES = f"""{VALID_VECTORS_CTES},
centres AS (SELECT chunk_id AS cell, vector FROM offered ORDER BY chunk_id LIMIT 64),
pairs AS (
    SELECT question_id, chunk_id, score, probe
    FROM ({STORED_COSINES})
    JOIN (SELECT chunk_id, cell FROM ({_nearest_cells_sql("offered", "chunk_id", 1)})) USING (chunk_id)
    JOIN ({_nearest_cells_sql("asked", "question_id", 64)}) USING (question_id, cell)
)"""

CELL_PROBE_SEARCH_SQL = f"""
WITH {_PAIRS_CTES} SELECT question_id, rank, chunk_id, score FROM ({top("FROM pairs WHERE probe <= 8", 4)})
"""

PROBE_RECALL_CURVE_SQL = f"""
WITH {_PAIRS_CTES}, settings AS (SELECT unnest([1, 2, 4, 8, 16, 32, 64]) AS probes),
searched AS (FROM pairs JOIN settings ON probe <= probes),
exact AS ({top("FROM pairs", 4)}),
matched AS (
    SELECT probes, count(*) AS hits
    FROM ({top("FROM searched", 4, "probes, question_id")}) SEMI JOIN exact USING (question_id, chunk_id)
    GROUP BY probes
)
SELECT probes, coalesce(scored, 0) AS candidate_pairs, coalesce(hits, 0) AS found,
       coalesce(hits, 0) / (SELECT nullif(count(*), 0) FROM exact) AS recall
FROM settings
LEFT JOIN (SELECT probes, count(*) AS scored FROM searched GROUP BY probes) USING (probes)
LEFT JOIN matched USING (probes)
"""
