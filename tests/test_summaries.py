import re
from collections import defaultdict

import pytest

from askframe.operators.generation import generate
from askframe.operators.summaries import summarize
from askframe.queries.answers import summarize_documents
from tests import brute_force
from tests.doubles import CallLog, RecordingModel
from tests.helpers import create_chunks_df, collect_sorted_rows, read_parquet_rows


def key_sentences(texts):
    segments = [
        brute_force.stripped(segment)
        for text in texts
        for segment in re.split(r"[.!?\n]", text)
    ]
    sentences = list(dict.fromkeys(filter(None, segments)))
    word_sets = [set(brute_force.words(sentence)) for sentence in sentences]
    scores = [
        len(words & set().union(*word_sets[:i], *word_sets[i + 1 :]))
        for i, words in enumerate(word_sets)
    ]
    top_indices = sorted(range(len(sentences)), key=lambda i: -scores[i])[:3]
    return "\n".join(sentences[i] for i in sorted(top_indices))


def summary_by_brute_force(texts, num_calls=0):
    summaries = [
        key_sentences(texts[start : start + 4]) for start in range(0, len(texts), 4)
    ]
    return (
        (summaries[0], num_calls + 1)
        if len(summaries) == 1
        else summary_by_brute_force(summaries, num_calls + len(summaries))
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_summaries_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    chunks_by_path = defaultdict(dict)
    for row in sorted(
        read_parquet_rows(data_dir, "doc_chunks"), key=lambda row: row["chunk_pos"]
    ):
        chunks_by_path[row["path"]][row["chunk_pos"]] = row["chunked_text"]
    expected = [
        (path, *summary_by_brute_force(list(texts.values())))
        for path, texts in sorted(chunks_by_path.items())
    ]
    assert collect_sorted_rows(summarize_documents(spark, data_dir)) == expected


def test_summarize_deduplicates_calls_and_isolates_failures_to_affected_documents(
    spark, tmp_path
):
    log = CallLog(tmp_path)
    chunks = create_chunks_df(
        spark,
        {
            "a": ["1", "2", "3"],
            "copy": ["1", "2", "3"],
            "failing": ["1", "2", "poisoned"],
        },
    )
    summaries = summarize(
        chunks,
        lambda prompts: generate(prompts, RecordingModel(log, "poisoned")),
        group_size=2,
    )
    error_row = ("failing", "", 2, "ERROR: the made-up model timed out")
    assert collect_sorted_rows(summaries) == [
        ("a", "re: re: 3", 3, "SUCCESS"),
        ("copy", "re: re: 3", 3, "SUCCESS"),
        error_row,
    ]
    assert [
        entry["cap"] for entry in log.news() if "poisoned" not in entry["prompt"]
    ] == [200] * 3
