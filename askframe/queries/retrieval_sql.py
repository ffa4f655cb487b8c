"""DuckDB SQL equivalents of the queries in `askframe.queries.retrieval`."""

from askframe.queries.common_sql import (
    AFTER_FEED_CTES,
    FOLDER,
    STORED_COSINES,
    VALID_VECTORS_CTES,
    hashed_hits,
    top,
    unique_chunks,
    words,
)
from askframe.queries.retrieval import SEARCHED_QUESTION

_HIT_COLUMNS = "question_id, rank, chunk_id, score"
_ENTRIES_CTE = f"entries AS ({unique_chunks('doc_chunks')})"

_BM25_SCORES = f"""
WITH worded AS (SELECT chunk_id, {words("chunked_text")} AS words FROM ({unique_chunks("doc_chunks")})),
totals AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM worded),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT *, count(*)::DOUBLE AS tf FROM (SELECT chunk_id, len(words) AS size, unnest(words) AS word FROM worded)
          GROUP BY ALL)
)
SELECT question_id, chunk_id,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_length))) AS score
FROM (SELECT question_id, unnest(list_distinct({words("question")})) AS word FROM questions)
JOIN postings USING (word), totals
GROUP BY question_id, chunk_id"""

RETRIEVE_CHUNKS_SQL = f"""
WITH {_ENTRIES_CTE} SELECT question_id, rank, chunk_id, path, score FROM ({hashed_hits("questions", "entries")})
"""

SEARCH_ONE_QUESTION_SQL = f"""
WITH {_ENTRIES_CTE}, single AS (SELECT 0 AS question_id, '{SEARCHED_QUESTION}' AS question)
SELECT rank, chunk_id, path, chunked_text, score FROM ({hashed_hits("single", "entries")})
"""

KNN_JOIN_SQL = (
    f"WITH {VALID_VECTORS_CTES} SELECT {_HIT_COLUMNS} FROM ({top(STORED_COSINES, 4)})"
)

KNN_JOIN_DOT_AND_L2_SQL = f"""
WITH {VALID_VECTORS_CTES},
scored AS (
    SELECT question_id, chunk_id, 'dot' AS metric, -1 AS sign, list_dot_product(a.vector, o.vector) AS score
    FROM asked a, offered o
    UNION ALL SELECT question_id, chunk_id, 'l2', 1, list_distance(a.vector, o.vector) FROM asked a, offered o
)
SELECT question_id, metric, rank, chunk_id, score
FROM ({top("FROM scored", 4, "question_id, metric", "sign * round(score, 6), chunk_id")})
"""

SEARCH_WITHIN_FOLDER_SQL = f"""
WITH {VALID_VECTORS_CTES},
allowed AS (
    SELECT question_id, chunk_id, score
    FROM ({STORED_COSINES}) JOIN questions USING (question_id)
    JOIN (SELECT chunk_id, list(DISTINCT {FOLDER}) AS folders FROM doc_chunks GROUP BY chunk_id) USING (chunk_id)
    WHERE folder IS NULL OR list_contains(folders, folder)
)
SELECT {_HIT_COLUMNS} FROM ({top("FROM allowed", 4)})
"""

SEARCH_ABOVE_THRESHOLD_SQL = f"WITH {VALID_VECTORS_CTES} SELECT * FROM ({STORED_COSINES}) WHERE round(score, 6) >= 0.85"

TOP_DOCUMENTS_SQL = f"""
WITH {VALID_VECTORS_CTES},
held AS (FROM ({STORED_COSINES}) JOIN (SELECT DISTINCT path, chunk_id FROM doc_chunks) USING (chunk_id)),
best AS (SELECT * EXCLUDE (rank) FROM ({top("FROM held", 1, "question_id, path")}))
SELECT question_id, rank, path, chunk_id, score FROM ({top("FROM best", 4, order="round(score, 6) DESC, path")})
"""

KEYWORD_SEARCH_SQL = f"SELECT {_HIT_COLUMNS} FROM ({top(_BM25_SCORES, 4)})"

HYBRID_SEARCH_SQL = f"""
WITH {VALID_VECTORS_CTES},
fused AS (
    SELECT question_id, chunk_id, sum(1 / (60 + rank)::DOUBLE) AS score
    FROM (SELECT {_HIT_COLUMNS} FROM ({top(STORED_COSINES, 20)}) UNION ALL SELECT {_HIT_COLUMNS} FROM ({top(_BM25_SCORES, 20)}))
    SEMI JOIN questions USING (question_id)
    GROUP BY ALL
)
SELECT {_HIT_COLUMNS} FROM ({top("FROM fused", 4)})
"""

_MMR_SELECTION_CTES = "".join(f""",
picks_{rank} AS (
    FROM picks_{rank - 1}
    UNION ALL
    SELECT question_id, {rank}, c.chunk_id, c.score, c.vector
    FROM candidates c JOIN picks_{rank - 1} p USING (question_id)
    GROUP BY question_id, c.chunk_id, c.score, c.vector HAVING NOT bool_or(c.chunk_id = p.chunk_id)
    QUALIFY row_number() OVER (
        PARTITION BY question_id
        ORDER BY round(c.score / 2 - max(list_cosine_similarity(c.vector, p.vector)) / 2, 6) DESC, c.chunk_id) = 1
)""" for rank in (2, 3, 4))

DIVERSE_SEARCH_SQL = f"""
WITH {VALID_VECTORS_CTES},
candidates AS (SELECT {_HIT_COLUMNS}, vector FROM ({top(STORED_COSINES, 20)}) JOIN offered USING (chunk_id)),
picks_1 AS (FROM candidates WHERE rank = 1){_MMR_SELECTION_CTES}
SELECT {_HIT_COLUMNS} FROM picks_4
"""

RETRIEVAL_QUALITY_SQL = f"""
WITH retrievers AS (SELECT unnest(['hashed', 'stored', 'keyword']) AS retriever),
hits AS (
    SELECT 'hashed' AS retriever, {_HIT_COLUMNS} FROM ({RETRIEVE_CHUNKS_SQL})
    UNION ALL SELECT 'stored', {_HIT_COLUMNS} FROM ({KNN_JOIN_SQL})
    UNION ALL SELECT 'keyword', {_HIT_COLUMNS} FROM ({KEYWORD_SEARCH_SQL})
),
per_question AS (
    SELECT retriever, question_id, count(rank) AS found, count(*) AS wanted, coalesce(1 / min(rank), 0) AS reciprocal
    FROM (SELECT DISTINCT retriever, question_id, chunk_id FROM relevance_labels, retrievers WHERE relevant = 1)
    SEMI JOIN questions USING (question_id)
    LEFT JOIN hits USING (retriever, question_id, chunk_id)
    GROUP BY ALL
)
SELECT retriever, count(question_id) AS judged_questions, avg((found > 0)::INT) AS hit_rate,
       avg(found / wanted) AS recall, avg(reciprocal) AS mrr
FROM retrievers LEFT JOIN per_question USING (retriever) GROUP BY retriever
"""

DOCUMENT_REACH_SQL = f"""
SELECT path, count(DISTINCT chunk_id) AS chunks, count(DISTINCT chunk_id) FILTER (rank IS NOT NULL) AS chunks_hit,
       count(rank) AS hits, min(rank) AS best_rank
FROM (SELECT DISTINCT path, chunk_id FROM doc_chunks) LEFT JOIN ({KNN_JOIN_SQL}) USING (chunk_id) GROUP BY path
"""

CALIBRATE_SCORE_THRESHOLD_SQL = f"""
WITH {VALID_VECTORS_CTES},
pairs AS (
    SELECT relevant, round(list_cosine_similarity(a.vector, o.vector), 6) AS cosine
    FROM (SELECT question_id, chunk_id, bool_or(relevant = 1) AS relevant FROM relevance_labels
          WHERE relevance_labels.relevant IN (0, 1) GROUP BY ALL)
    JOIN asked a USING (question_id) JOIN offered o USING (chunk_id)
),
counted AS (
    SELECT percent::INT AS threshold_pct, count(cosine) AS kept, count(*) FILTER (relevant) AS relevant_kept,
           (SELECT count(*) FROM pairs WHERE relevant) AS all_relevant
    FROM range(101) AS thresholds(percent) LEFT JOIN pairs ON cosine >= percent / 100 GROUP BY percent
),
rated AS (
    SELECT * EXCLUDE (all_relevant), coalesce(2 * relevant_kept / nullif(kept + all_relevant, 0), 0) AS f1 FROM counted
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC) = 1 AS chosen FROM rated
"""

RETRIEVAL_DRIFT_SQL = f"""
WITH {AFTER_FEED_CTES}, earlier AS ({unique_chunks("doc_chunks")}), later AS ({unique_chunks("after_feed")}),
lists AS (
    SELECT question_id, coalesce(a.ids, []) AS old_sources, coalesce(b.ids, []) AS new_sources
    FROM (SELECT question_id, list(chunk_id ORDER BY rank) AS ids FROM ({hashed_hits("questions", "earlier")})
          GROUP BY question_id) a
    FULL JOIN (SELECT question_id, list(chunk_id ORDER BY rank) AS ids FROM ({hashed_hits("questions", "later")})
               GROUP BY question_id) b USING (question_id)
)
SELECT *, len(list_intersect(old_sources, new_sources))::INT AS kept FROM lists WHERE old_sources <> new_sources
"""
