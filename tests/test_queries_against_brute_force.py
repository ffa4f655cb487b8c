"""Compare exact jobs with brute-force references where PDF parsing or token counting rules out a SQL reference."""

import re
from collections import defaultdict
from itertools import accumulate

import pytest

from askframe.queries import answers, chunking, ingestion, prompts, streams
from askframe.queries.answers_sql import ANSWER_QUESTIONS_SQL
from askframe.queries.common_sql import FOLDER, PARSED_TEXTS, unique_chunks
from askframe.queries.prompts_sql import LOGGED_HITS_SQL, RENDER_PROMPTS_SQL
from tests import brute_force
from tests.comparison import connect
from tests.helpers import (
    create_arrow_table,
    md5,
    collect_sorted_rows,
    read_parquet_rows,
)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, statement):
    with connect(data_dir) as conn:
        return conn.sql(statement).fetchall()


def compute_expected_token_chunks(data_dir, vocabulary):
    count_tokens = brute_force.token_counter(vocabulary)
    return sorted(
        (path, chunk_pos, chunk, md5(chunk), count_tokens(chunk))
        for path, text in select(data_dir, PARSED_TEXTS)
        for chunk_pos, chunk in enumerate(
            brute_force.split(text or "", length=count_tokens)
        )
    )


def extract_source_pages(file_row):
    """Extract pages from a row with `path` and `content`. Return [] for hidden, corrupt or unsupported files."""
    extractor = {".pdf": brute_force.pdf_pages, ".txt": brute_force.text_pages}.get(
        file_row["path"][-4:]
    )
    return (
        (extractor(file_row["content"]) or [])
        if extractor and brute_force.is_visible(file_row["path"])
        else []
    )


def test_parse_pdf_files(spark, data_dir):
    pdf_rows = [
        row
        for row in read_parquet_rows(data_dir, "raw_files")
        if row["path"].endswith(".pdf")
    ]
    pages_by_path = {
        row["path"]: brute_force.pdf_pages(row["content"]) for row in pdf_rows
    }
    expected = [
        (
            (path, "ERROR", None, "")
            if pages is None
            else (path, "SUCCESS", len(pages), "\n".join(pages))
        )
        for path, pages in sorted(pages_by_path.items())
    ]
    assert collect_sorted_rows(ingestion.parse_pdf_files(spark, data_dir)) == expected


def test_tokenizer_libraries_produce_identical_chunks(spark, data_dir):
    expected = [
        row[:4] for row in compute_expected_token_chunks(data_dir, "byte_bpe_50k")
    ]
    assert collect_sorted_rows(chunking.chunk_documents(spark, data_dir)) == expected
    assert collect_sorted_rows(chunking.split_by_hf_tokens(spark, data_dir)) == expected


def test_split_by_multilingual_tokens(spark, data_dir):
    expected = compute_expected_token_chunks(data_dir, "byte_bpe_multi_50k")
    assert (
        collect_sorted_rows(chunking.split_by_multilingual_tokens(spark, data_dir))
        == expected
    )


def test_embedding_token_volume(spark, data_dir):
    token_counts_by_folder = defaultdict(list)
    for folder, text in select(
        data_dir, f"SELECT {FOLDER}, chunked_text FROM ({unique_chunks('doc_chunks')})"
    ):
        token_counts_by_folder[folder].append(
            brute_force.token_counter("byte_bpe_50k")(text)
        )
    expected = [
        (
            folder,
            len(counts),
            sum(counts),
            max(counts),
            sum(count > 1024 for count in counts),
        )
        for folder, counts in sorted(token_counts_by_folder.items())
    ]
    assert (
        collect_sorted_rows(chunking.embedding_token_volume(spark, data_dir))
        == expected
    )


def test_context_within_budget(spark, data_dir):
    hits_by_question = {
        row["question_id"]: [] for row in read_parquet_rows(data_dir, "questions")
    }
    for question_id, _, chunk_id, _, text in sorted(select(data_dir, LOGGED_HITS_SQL)):
        hits_by_question[question_id].append(
            (chunk_id, brute_force.token_counter("byte_bpe_50k")(text))
        )
    expected = []
    for question_id, hits in sorted(hits_by_question.items()):
        selected = list(hits)
        while sum(num_tokens for _, num_tokens in selected) > 512:
            selected.pop()
        expected.append(
            (
                question_id,
                [hit[0] for hit in selected],
                sum(hit[1] for hit in selected),
                len(hits) - len(selected),
            )
        )
    assert (
        collect_sorted_rows(prompts.context_within_budget(spark, data_dir)) == expected
    )


def test_schedule_model_calls(spark, data_dir):
    queue = select(
        data_dir,
        f"""SELECT question_id, prompt FROM ({RENDER_PROMPTS_SQL}) JOIN questions USING (question_id)
        SEMI JOIN ({LOGGED_HITS_SQL}) USING (question_id) ORDER BY asked_at, question_id""",
    )
    token_counts = [
        brute_force.token_counter("byte_bpe_50k")(prompt) + 200 for _, prompt in queue
    ]
    expected = [
        (question_id, num_tokens, preceding_tokens, preceding_tokens // 50_000)
        for (question_id, _), num_tokens, preceding_tokens in zip(
            queue, token_counts, accumulate(token_counts, initial=0)
        )
    ]
    assert collect_sorted_rows(prompts.schedule_model_calls(spark, data_dir)) == sorted(
        expected
    )


def test_stream_ingest_files(spark, data_dir):
    events = [
        row
        for row in read_parquet_rows(data_dir, "file_events")
        if row["event_type"] in ("put", "delete")
    ]
    latest_events = {
        row["path"]: row
        for row in sorted(events, key=lambda row: (row["event_time"], row["event_id"]))
    }
    expected = [
        (path, chunk_pos, md5(chunk), event["event_id"])
        for path, event in sorted(latest_events.items())
        if event["event_type"] == "put"
        for chunk_pos, chunk in enumerate(
            brute_force.split("\n".join(extract_source_pages(event)))
        )
    ]
    assert collect_sorted_rows(streams.stream_ingest_files(spark, data_dir)) == expected


def test_quoted_sentences_appear_on_cited_pages(spark, data_dir):
    pages_by_path = {
        file_row["path"]: extract_source_pages(file_row)
        for file_row in read_parquet_rows(data_dir, "raw_files")
    }
    chunks = [
        (path, chunk_pos, chunk, md5(chunk))
        for path, pages in pages_by_path.items()
        for chunk_pos, chunk in enumerate(brute_force.split("\n".join(pages)))
    ]
    with connect(data_dir) as conn:
        conn.register("doc_chunks", create_arrow_table(chunks, "doc_chunks"))
        expected = sorted(conn.sql(ANSWER_QUESTIONS_SQL).fetchall())

    exact_rows = collect_sorted_rows(
        answers.answer_with_page_citations(spark, data_dir, recall=1)
    )
    default_rows = collect_sorted_rows(
        answers.answer_with_page_citations(spark, data_dir)
    )
    assert sum(
        row == exact_row
        for row, exact_row in zip(default_rows, exact_rows, strict=True)
    ) >= 0.88 * len(exact_rows)
    for row, expected_row in zip(exact_rows, expected, strict=True):
        assert row[:2] + row[3:] == expected_row[:2] + expected_row[3:] and (
            row[2] is None
        ) == (expected_row[2] is None)
        if row[2]:
            sentence, path, first_page, last_page = re.fullmatch(
                r"(?s)(.*) \[(.*), pp?\. (\d+)-?(\d*)\]", row[2]
            ).groups()
            assert expected_row[2].startswith(f"{sentence} [")
            assert any(
                sentence in page
                for page in pages_by_path[path][
                    int(first_page) - 1 : int(last_page or first_page)
                ]
            )
