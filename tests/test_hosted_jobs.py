"""Tests for hosted-model jobs, covering throttling, rejected requests and reruns. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from askframe.models.calls import CallPolicy
from askframe.queries import hosted
from tests.doubles import CallLog, FlakyEndpoint
from tests.helpers import create_arrow_table, timestamp_at, md5, collect_sorted_rows

TEXTS = ["Staff get leave.", "The office books travel.", "Smoking is forbidden."]
QUESTIONS = [
    *(f"Who books travel {number}?" for number in range(40)),
    "What is unspeakable?",
    None,
]


@pytest.fixture
def run(spark, tmp_path):
    tables = {
        "doc_chunks": [
            (f"{i}.pdf", 0, text, md5(text)) for i, text in enumerate(TEXTS)
        ],
        "questions": [
            (question_id, question, None, timestamp_at(0), timestamp_at(0))
            for question_id, question in enumerate(QUESTIONS)
        ],
        "extraction_fields": [("rule", "What is the rule?")],
    }
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), tmp_path / f"{name}.parquet")

    def run_job(job, endpoint, **options):
        policy = CallPolicy(attempts=2, first_pause_seconds=0)
        return job(
            spark,
            str(tmp_path),
            endpoint,
            "fussy",
            location=f"{tmp_path}/tables",
            policy=policy,
            **options,
        )

    return run_job


def test_extraction_rerun_retries_only_rejected_requests(run, tmp_path):
    log = CallLog(tmp_path)
    initial_rows = collect_sorted_rows(
        run(hosted.extract_with_chat_model, FlakyEndpoint(log, "Smoking")),
        "path",
        "status",
    )
    assert initial_rows == [
        ("0.pdf", "SUCCESS"),
        ("1.pdf", "SUCCESS"),
        ("2.pdf", "ERROR: rejected by the test"),
    ]
    assert len(log.news()) == 2
    rerun_rows = collect_sorted_rows(
        run(hosted.extract_with_chat_model, FlakyEndpoint(log)),
        "path",
        "sources",
        "status",
    )
    assert rerun_rows == [
        (f"{i}.pdf", [md5(text)], "SUCCESS") for i, text in enumerate(TEXTS)
    ]
    assert len(log.news()) == 1


def test_embedding_rerun_retries_only_rejected_texts(run, tmp_path):
    log = CallLog(tmp_path)
    assert (
        run(
            hosted.embed_with_hosted_model, FlakyEndpoint(log, "Smoking"), dimensions=1
        ).count()
        == 2
    )
    assert sorted(log.news()) == TEXTS[:2]
    rerun_rows = collect_sorted_rows(
        run(hosted.embed_with_hosted_model, FlakyEndpoint(log), dimensions=1),
        "path",
        "embedding",
    )
    assert rerun_rows == [(f"{i}.pdf", [len(text)]) for i, text in enumerate(TEXTS)]
    assert log.news() == TEXTS[2:]
