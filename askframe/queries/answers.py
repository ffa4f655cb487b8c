"""Jobs for question answering and per-document field extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.status import status_outcome
from askframe.models.chat import ChatModel, EchoModel, KeySentencesModel
from askframe.models.embedders import DEFAULT_EMBEDDER
from askframe.operators import answering, extraction, parsing
from askframe.operators.changes import apply_change_feed
from askframe.operators.chunking import Splitter, chunk_pages
from askframe.operators.citations import cite_pages
from askframe.operators.embedding import Index
from askframe.operators.probing import DEFAULT_RECALL
from askframe.operators.profiling import find_frequent_questions
from askframe.operators.replies import filter_successful_calls
from askframe.operators.summaries import SUMMARY_INSTRUCTION, summarize
from askframe.plans import answers
from askframe.plans.approximate import searched_by_cells, searched_by_champions
from askframe.plans.findings import refresh_findings
from askframe.plans.index import build_index, open_index, sync_index
from askframe.plans.workspace import Workspace
from askframe.queries.stored_vectors import questions_with_vectors
from askframe.runtime import materialize, new_scratch_path
from askframe.sources.inputs import read_input, read_questions
from askframe.sources.tables import Table

SINGLE_QUESTION = "Which budget does the Head of Treasury review?"
QUESTION_LIST = (
    "Which duties has the Manager of Benefits?",
    "When does payment for services fall due?",
    "How many hours of training do new hires complete?",
)
NEAR_DUPLICATE_THRESHOLD = 0.95
DEFAULT_ANSWER_RECALL = 0.9
RECORD_COLUMNS = {
    "effective_date": "date",
    "accountable_owner": "text",
    "notice_days": "number",
    "retention_years": "number",
    "spending_limit": "number",
    "governing_law": "text",
}


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "questions").select("question_id", "question")


def _build_chunk_index(spark: SparkSession, data_dir: str) -> Index:
    return Index.over(read_input(spark, data_dir, "doc_chunks"))


def _read_extraction_fields(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return extraction.read_fields(read_input(spark, data_dir, "extraction_fields"))


def answer_questions(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Answer each question from its top four chunks and save the answers with their sources."""
    table = Workspace.scratch(spark).table("answers")
    return answers.save_answers(
        table,
        _read_questions(spark, data_dir),
        _build_chunk_index(spark, data_dir),
        model=model,
    )


def answer_questions_by_cells(
    spark: SparkSession, data_dir: str, recall: float = DEFAULT_ANSWER_RECALL
) -> DataFrame:
    """Answer each question by probing the nearest cells of a saved index, for corpora too large for exact search."""
    workspace = Workspace.scratch(spark)
    build_index(workspace.table("index"), read_input(spark, data_dir, "doc_chunks"))
    index = searched_by_cells(workspace.table("index"), DEFAULT_EMBEDDER, recall)
    return answers.save_answers(
        workspace.table("answers"), _read_questions(spark, data_dir), index
    )


def answer_with_page_citations(
    spark: SparkSession,
    data_dir: str,
    pdf_reader: str = "auto",
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Answer each question from the stored PDF and text files, citing the file and page for verification."""
    extractors = {".pdf": parsing.pdf_extractor(pdf_reader), **parsing.TEXT_EXTRACTORS}
    files = parsing.filter_source_files(
        read_input(spark, data_dir, "raw_files"), extractors
    ).select("path", "content")
    chunks = materialize(
        chunk_pages(
            parsing.extract_pages(files, extractors).drop("parser_status"), Splitter()
        )
    )
    table = Workspace.scratch(spark).table("index")
    build_index(table, chunks)
    index = searched_by_champions(table, recall=recall)
    return cite_pages(
        materialize(
            answering.answer_questions(_read_questions(spark, data_dir), index)
        ),
        chunks,
    )


def answer_one_question(
    spark: SparkSession, data_dir: str, question: str = SINGLE_QUESTION
) -> DataFrame:
    """Run retrieval, prompt construction and answer generation for one question over the full corpus."""
    return answering.answer_question(question, _build_chunk_index(spark, data_dir))


def answer_question_list(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = QUESTION_LIST
) -> DataFrame:
    """Convert a list of questions to a DataFrame and answer them from the full corpus."""
    return answering.answer_list(
        questions, _build_chunk_index(spark, data_dir), parallelism=3
    )


def answer_catalog_table(
    spark: SparkSession,
    data_dir: str,
    questions: str = "questions",
    output: str = "answers",
    location: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Answer the questions in a catalog table and save the answers as an external catalog table.

    The input table only requires a `question` column.
    """
    table = Table(spark, location or new_scratch_path(spark, "answers"), name=output)
    answers.save_answers(
        table,
        read_questions(spark, questions),
        _build_chunk_index(spark, data_dir),
        parallelism=3,
        model=model,
    )
    return spark.table(output)


def answer_from_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer questions directly from a table of document texts, without source files or a tokenizer."""
    documents = read_input(spark, data_dir, "documents").select(
        F.col("doc_id").cast("string").alias("path"), "text"
    )
    questions = read_input(spark, data_dir, "benchmark").toDF("question_id", "question")
    return answering.answer_from_texts(questions, documents)


def answer_repeated_questions_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate questions by normalized text, answer each once and reuse the answer for its duplicates."""
    answered = answering.answer_deduplicated_questions(
        _read_questions(spark, data_dir), _build_chunk_index(spark, data_dir)
    )
    return answered.select(
        "question_id", "answered_as", "group_size", "answer", "status"
    )


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent questions, to prioritize which answers to precompute and review."""
    return find_frequent_questions(_read_questions(spark, data_dir))


def reuse_similar_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each question to a previously answered near-duplicate whose reply can be reused to avoid a model call."""
    calls = filter_successful_calls(read_input(spark, data_dir, "model_replies"))
    answered = calls.select("question_id", F.col("received_at").alias("answered_at"))
    return answering.find_reusable_answers(
        questions_with_vectors(spark, data_dir), answered, NEAR_DUPLICATE_THRESHOLD
    )


def resume_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a run from its call log, reusing successful replies and answering only the remaining questions."""
    questions = _read_questions(spark, data_dir)
    index_table, answers_table = map(
        Workspace.scratch(spark).table, ("index", "answers")
    )
    build_index(index_table, read_input(spark, data_dir, "doc_chunks"))
    answers.upsert_replies(answers_table, read_input(spark, data_dir, "model_replies"))
    answers.resume_answers(answers_table, questions, open_index(index_table))
    origin = F.when(F.col("reply_id").isNotNull(), "stored").otherwise("new")
    current_answers = answers_table.read().join(questions, "question_id", "left_semi")
    return current_answers.select(
        "question_id", "answer", "status", origin.alias("origin")
    )


def refresh_answers(
    spark: SparkSession, data_dir: str, recall: float = 1.0
) -> DataFrame:
    """Save all answers, sync the index with the change feed and recompute only the answers whose hits changed."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    workspace = Workspace.scratch(spark)
    index_table = workspace.table("index")
    answers_table = workspace.table("answers")
    build_index(index_table, chunks)
    answers.save_answers(
        answers_table,
        _read_questions(spark, data_dir),
        searched_by_champions(index_table, recall=recall),
    )
    sync_index(
        index_table,
        apply_change_feed(chunks, read_input(spark, data_dir, "chunk_feed")),
    )
    refreshed = answers.refresh_answers(
        answers_table,
        _read_questions(spark, data_dir),
        searched_by_champions(index_table, recall=recall),
    )
    refresh_flags = refreshed.withColumn("reworked", F.lit(True))
    return (
        answers_table.read()
        .join(refresh_flags, "question_id", "left")
        .fillna(False, ["reworked"])
    )


def generate_replies(
    spark: SparkSession, data_dir: str, model: ChatModel = EchoModel()
) -> DataFrame:
    """Send each question directly to a chat model, without retrieval, and save the replies and failures."""
    table = Workspace.scratch(spark).table("answers")
    replies = answers.save_replies(
        table, _read_questions(spark, data_dir), model, prompt="question"
    )
    return replies.select(
        "question_id", "reply", status_outcome("status").alias("status")
    )


def extract_per_document(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Extract the configured fields from each document, using only its own chunks, and save the results."""
    table = Workspace.scratch(spark).table("findings")
    refresh_findings(
        table,
        read_input(spark, data_dir, "doc_chunks"),
        _read_extraction_fields(spark, data_dir),
        model=model,
    )
    return table.read().select("path", "field_name", "answer", "sources", "status")


def extraction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the extracted fields into one typed record per document and save the records."""
    fields = _read_extraction_fields(spark, data_dir)
    findings = extraction.extract_per_document(
        read_input(spark, data_dir, "doc_chunks"), fields
    )
    return (
        Workspace.scratch(spark)
        .table("records")
        .replace(extraction.typed_records(findings, fields, RECORD_COLUMNS))
    )


def refresh_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the extracted fields, apply the change feed and reprocess only the documents whose chunks changed."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    fields = _read_extraction_fields(spark, data_dir)
    table = Workspace.scratch(spark).table("findings")
    refresh_findings(table, chunks, fields)
    initial_version = table.version()
    refresh_findings(
        table,
        apply_change_feed(chunks, read_input(spark, data_dir, "chunk_feed")),
        fields,
    )
    is_refreshed = F.col("revision") > initial_version
    return table.read().select(
        "path", "field_name", "answer", "status", is_refreshed.alias("reworked")
    )


def summarize_documents(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Summarize each document hierarchically using small model calls and save the summaries.

    The default model extracts key sentences.
    """

    def run_prompts(prompts: DataFrame) -> DataFrame:
        return answers.save_replies(
            Table.scratch(spark, "replies"),
            prompts,
            model or KeySentencesModel(),
            "prompt",
        )

    summaries = summarize(
        read_input(spark, data_dir, "doc_chunks"),
        run_prompts,
        SUMMARY_INSTRUCTION if model else "",
    )
    return Table.scratch(spark, "summaries", ["path"]).replace(summaries).drop("status")
