"""Citation validation. Each answer row has an `answer` and `sources`, the chunk ids included in its prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.text import citations, distinct_words, strip_citations, words
from askframe.operators.chunking import deduplicate_chunks
from askframe.operators.contexts import get_first_occurrences
from askframe.operators.joins import fetch, skew_join

_PAGE_COLUMNS = ("first_page", "last_page")


def extract_citations(answers: DataFrame) -> DataFrame:
    """Return one row per answer and distinct `citation`, flagged as `supported` if it appears in `sources`.

    An answer without citations produces one unsupported row with a null citation.
    """
    exploded = answers.withColumn("citation", F.explode_outer(citations("answer")))
    return exploded.withColumn(
        "supported", F.array_contains("sources", F.col("citation")).eqNullSafe(True)
    )


def score_answer_grounding(
    answers: DataFrame, chunks: DataFrame, key: str = "reply_id"
) -> DataFrame:
    """Measure the word overlap between each answer line and the chunks it cites from the prompt.

    Returns one row per `key` and `line_no`, with counts of its distinct `words`, its `cited_chunks` that exist, and
    the `words_found` in any of them. Lines with no words outside citations are skipped.
    """
    lines = answers.select(
        key, "sources", F.posexplode(F.split("answer", "\n")).alias("place", "line")
    )
    claims = lines.select(
        key,
        (F.col("place") + 1).alias("line_no"),
        distinct_words(strip_citations("line")).alias("claim"),
        F.explode_outer(F.array_intersect(citations("line"), "sources")).alias(
            "chunk_id"
        ),
    ).filter(F.size("claim") > 0)
    claims_with_text = fetch(
        claims,
        deduplicate_chunks(chunks).select("chunk_id", "chunked_text"),
        "chunk_id",
        "left",
    )
    matched_words = F.array_distinct(
        F.flatten(F.collect_list(F.array_intersect(words("chunked_text"), "claim")))
    )
    return claims_with_text.groupBy(key, "line_no").agg(
        F.max(F.size("claim")).alias("words"),
        F.count("chunked_text").cast("int").alias("cited_chunks"),
        F.size(matched_words).alias("words_found"),
    )


def summarize_cited_documents(answers: DataFrame, chunks: DataFrame) -> DataFrame:
    """Aggregate supported citations per `path`, attributing each to its chunk's path in the index."""
    supported = (
        extract_citations(answers)
        .filter("supported")
        .withColumnRenamed("citation", "chunk_id")
    )
    paths = deduplicate_chunks(chunks).select("chunk_id", "path")
    citations_with_paths = skew_join(
        supported.select("chunk_id", "question_id", "requested_at"), paths, "chunk_id"
    )
    return citations_with_paths.groupBy("path").agg(
        F.count("*").alias("citations"),
        F.count_distinct("chunk_id").alias("cited_chunks"),
        F.count_distinct("question_id").alias("citing_questions"),
        F.max("requested_at").alias("last_cited_at"),
    )


def cite_pages(answers: DataFrame, paged_chunks: DataFrame) -> DataFrame:
    """Rewrite each supported citation as one that a reader can look up, such as `[people/leave.pdf, pp. 3-4]`.

    `paged_chunks` comes from `chunk_pages`. A chunk that occurs in several places is cited by its first.
    """
    cited = answers.select(
        "question_id", F.explode(F.array_intersect(citations("answer"), "sources"))
    )
    locations = fetch(
        cited.toDF("question_id", "chunk_id"),
        get_first_occurrences(paged_chunks, *_PAGE_COLUMNS),
        "chunk_id",
    )
    single_page_label = F.format_string("[%s, p. %d]", "path", "first_page")
    page_range_label = F.format_string("[%s, pp. %d-%d]", "path", *_PAGE_COLUMNS)
    label = F.when(
        F.col("first_page") == F.col("last_page"), single_page_label
    ).otherwise(page_range_label)
    rewrite = F.struct(
        F.format_string("[%s]", "chunk_id").alias("old"), label.alias("new")
    )
    rewrites = (
        locations.groupBy("question_id")
        .agg(F.collect_list(rewrite).alias("_rewrites"))
        .hint("merge")
    )

    def apply_rewrite(answer: Column, rewrite: Column) -> Column:
        return F.replace(answer, rewrite["old"], rewrite["new"])

    answer = F.coalesce(F.aggregate("_rewrites", "answer", apply_rewrite), "answer")
    return (
        answers.join(rewrites, "question_id", "left")
        .withColumn("answer", answer)
        .drop("_rewrites")
    )


def find_stale_answers(answers: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Find answers with a source in `removed_ids`.

    `lost_chunks` counts the removed sources, and `cites_lost` is true if the answer cites any of them.
    """
    key = answers.drop("answer", "sources").columns
    sources = answers.select(
        *key, "answer", F.explode(F.array_distinct("sources")).alias("chunk_id")
    )
    is_cited = F.contains("answer", F.concat(F.lit("["), "chunk_id", F.lit("]")))
    stale = skew_join(
        sources.select(*key, "chunk_id", is_cited.alias("cited")),
        removed_ids.select("chunk_id"),
        "chunk_id",
    )
    return stale.groupBy(key).agg(
        F.count("*").cast("int").alias("lost_chunks"),
        F.bool_or("cited").alias("cites_lost"),
    )
