"""Jobs that call a hosted model. Given the `location` of an earlier run, they go on from where that one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.models.calls import CallPolicy
from askframe.models.hosted import (
    HOSTED_POLICY,
    Endpoint,
    HostedChatModel,
    HostedEmbedder,
)
from askframe.operators.extraction import read_fields
from askframe.operators.probing import DEFAULT_RECALL
from askframe.plans.answers import save_answers
from askframe.plans.approximate import searched_by_champions
from askframe.plans.findings import refresh_findings
from askframe.plans.index import build_index, embed_missing
from askframe.plans.workspace import Workspace
from askframe.sources.inputs import read_input


def _open_workspace(spark: SparkSession, location: str | None) -> Workspace:
    return Workspace(spark, location) if location else Workspace.scratch(spark)


def answer_questions_with_chat_model(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    model_id: str,
    location: str | None = None,
    policy: CallPolicy = HOSTED_POLICY,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Use a chat model to answer each question from its approximate top four chunks and save the answers with citations."""
    workspace = _open_workspace(spark, location)
    build_index(workspace.table("index"), read_input(spark, data_dir, "doc_chunks"))
    index = searched_by_champions(workspace.table("index"), recall=recall)
    questions = read_input(spark, data_dir, "questions").select(
        "question_id", "question"
    )
    return save_answers(
        workspace.table("answers"),
        questions,
        index,
        model=HostedChatModel(endpoint, model_id, policy),
    )


def extract_with_chat_model(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    model_id: str,
    location: str | None = None,
    policy: CallPolicy = HOSTED_POLICY,
) -> DataFrame:
    """Use a chat model to extract the fields from each document's top-ranked chunks and save the results."""
    table = _open_workspace(spark, location).table("findings")
    model = HostedChatModel(endpoint, model_id, policy)
    fields = read_fields(read_input(spark, data_dir, "extraction_fields"))
    refresh_findings(
        table, read_input(spark, data_dir, "doc_chunks"), fields, model=model
    )
    return table.read().select("path", "field_name", "answer", "sources", "status")


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    model_id: str,
    dimensions: int,
    location: str | None = None,
    policy: CallPolicy = HOSTED_POLICY,
) -> DataFrame:
    """Index each distinct chunk using a hosted embedding model, quarantining chunks that repeatedly fail."""
    workspace = _open_workspace(spark, location)
    embedder = HostedEmbedder(endpoint, model_id, dimensions, policy=policy)
    index_table = workspace.table("index")
    embed_missing(
        index_table,
        read_input(spark, data_dir, "doc_chunks"),
        embedder,
        workspace.table("embedding_errors"),
    )
    return index_table.read().select(
        "chunk_id", "path", "embedding", "norm", "model_id"
    )
