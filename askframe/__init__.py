"""Batch question answering over large document collections with Apache Spark."""

from askframe.functions.tokens import Vocabulary
from askframe.models.chat import ChatModel
from askframe.models.embedders import Embedder
from askframe.operators.answering import answer_list, answer_question, answer_questions
from askframe.operators.chunking import Splitter, chunk_texts
from askframe.operators.embedding import Index
from askframe.operators.search import retrieve, search
from askframe.sources.tables import Table

__all__ = [
    "ChatModel",
    "Embedder",
    "Index",
    "Splitter",
    "Table",
    "Vocabulary",
    "answer_list",
    "answer_question",
    "answer_questions",
    "chunk_texts",
    "retrieve",
    "search",
]
