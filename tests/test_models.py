import hashlib
import io
import json
import time
import urllib.error
import urllib.request

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askframe.functions.batches import word_occurrences
from askframe.functions.text import words
from askframe.models.calls import CallRejectedError
from askframe.models.embedders import HashingEmbedder
from askframe.operators.embedding import embed_text
from askframe.operators.generation import generate
from tests import brute_force
from tests.doubles import CallLog, RecordingEmbedder, RecordingModel
from tests.helpers import create_df, collect_sorted_rows

UNICODE_EDGE_CASE_TEXTS = [
    "ΟΔΟΣ ΣΑΣ.Σ",
    "İstanbul ǅ",
    "a_b x²½ é ﬁ",
    "don't​stop\xa0now",
    "𝒜🙂文書 ٣",
    "",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("".join(UNICODE_EDGE_CASE_TEXTS) + "\t\n", max_size=30),
        min_size=1,
    )
)
def test_hashing_embedder_matches_reference_implementation(texts):
    expected = np.zeros((len(texts), 256))
    for row_index, text in enumerate(texts):
        for word in brute_force.words(text):
            digest = hashlib.md5(word.encode()).hexdigest()
            expected[row_index, int(digest[:8], 16) % 256] += (
                1 if digest[8] < "8" else -1
            )
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    np.testing.assert_array_equal(HashingEmbedder().open()(batch), expected)


def test_spark_and_arrow_tokenization_match(spark):
    texts_df = create_df(
        spark, list(enumerate(UNICODE_EDGE_CASE_TEXTS)), "id int, text string"
    )
    spark_words = [
        (row_index, word)
        for row_index, row_words in collect_sorted_rows(
            texts_df.select("id", words("text"))
        )
        for word in row_words
    ]
    row_indices, word_indices, vocabulary = word_occurrences(
        pa.array(UNICODE_EDGE_CASE_TEXTS)
    )
    assert (
        list(zip(row_indices, vocabulary.take(word_indices).to_pylist())) == spark_words
    )


def test_embedder_error_fails_job_unless_keep_failures_is_set(spark, tmp_path):
    texts_df = create_df(spark, [("good",), ("bad",)], "text string").coalesce(1)
    embedder = RecordingEmbedder(CallLog(tmp_path), poison="bad", texts_per_call=1)
    result_df = embed_text(texts_df, "text", embedder, keep_failures=True)
    assert collect_sorted_rows(result_df, "text", "norm", "error") == [
        ("bad", 0.0, "the made-up service is down"),
        ("good", 1.0, None),
    ]
    with pytest.raises(Exception, match="service is down"):
        embed_text(texts_df, "text", embedder).collect()


def test_rejected_text_does_not_fail_rest_of_batch(spark):
    class RejectingEmbedder(HashingEmbedder):
        def open(self):
            embed = super().open()

            def embed_or_reject(texts):
                if "13" in texts.to_pylist():
                    raise CallRejectedError("too unlucky")
                return embed(texts)

            return embed_or_reject

    texts_df = spark.range(0, 50, 1, 1).selectExpr("CAST(id AS string) AS text")
    failed_df = embed_text(
        texts_df, "text", RejectingEmbedder(), keep_failures=True
    ).filter("norm = 0 OR error IS NOT NULL")
    assert collect_sorted_rows(failed_df, "text", "error") == [("13", "too unlucky")]


def test_failed_call_is_retried_and_affects_only_its_row(spark, tmp_path):
    log = CallLog(tmp_path)
    prompts_df = create_df(spark, [("a",), ("bad",), ("c",)], "prompt string")
    assert collect_sorted_rows(
        generate(prompts_df, RecordingModel(log, poison="bad"), parallelism=1).filter(
            "status <> ''"
        )
    ) == [
        ("a", "re: a", "SUCCESS"),
        ("bad", None, "ERROR: the made-up model timed out"),
        ("c", "re: c", "SUCCESS"),
    ]
    calls = log.news()
    assert sorted(call["prompt"] for call in calls) == ["a", "bad", "bad", "bad", "c"]
    assert {call["cap"] for call in calls} == {200} and len(
        {call["client"] for call in calls}
    ) == 1


def test_generate_limits_concurrent_calls(spark, tmp_path):
    log = CallLog(tmp_path)
    prompts_df = spark.range(0, 40, 1, 8).selectExpr("CAST(id AS string) AS prompt")
    generate(
        prompts_df, RecordingModel(log, calls_per_task=3, seconds=0.03), parallelism=2
    ).collect()
    spans = [call["span"] for call in log.news()]
    assert (
        3
        <= max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 6
    )


@pytest.fixture
def service(monkeypatch):
    """Mock the HTTP service. Each request consumes the next item in `responses`: a body or an HTTP error status."""

    class FakeService:
        requests, responses, pauses = [], [], []

        def __call__(self, request, timeout):
            self.requests.append(request)
            response = self.responses.pop(0)
            if isinstance(response, int):
                raise urllib.error.HTTPError(
                    request.full_url, response, "made up", {"Retry-After": "7"}, None
                )
            return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", FakeService())
    monkeypatch.setattr(time, "sleep", FakeService.pauses.append)
    return FakeService
