import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from askframe.llm.defaults import tokenizer_file
from askframe.runtime import materialize
from tests.helpers import create_arrow_table, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    append_symbols_to_words,
    split_words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FOOTER = "Follow us for more."


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    clean_texts = {
        doc_id: f"{generate_text(doc_id, 90)}\n{FOOTER}" for doc_id in range(48)
    } | {48: generate_text(48, 60_000)}
    noisy_texts = {
        doc_id: append_symbols_to_words(generate_text(doc_id, 90))
        for doc_id in range(100, 124)
    }
    dedup_cases = {
        200: clean_texts[1],
        201: f"Reprint: {clean_texts[2]}",
        None: generate_text(99, 90),
    }
    texts = [
        *clean_texts.items(),
        (3, clean_texts[3]),
        *noisy_texts.items(),
        *dedup_cases.items(),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    rows = [
        (doc_id, text, None, f"s{doc_id % 12}" if doc_id else None, None)
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id in clean_texts), None)
        for doc_id in [*clean_texts, *noisy_texts]
    ]
    pq.write_table(
        create_arrow_table(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )

    extra_columns = (
        "kept",
        "n_words",
        "n_removed_lines",
        "component_id",
        "epoch",
        "ids",
    )
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), *extra_columns
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes and extra_columns_preserved(
            docs_df, *extra_columns
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    filtered, stripped, deduplicated, mixed, tokenized = stage_outputs

    assert (
        {row.doc_id for row in filtered}
        == {row.doc_id for row in stripped}
        == {*clean_texts, *dedup_cases}
    )
    assert [row.doc_id for row in stripped if FOOTER in row.text] == [0]
    assert sorted(row.doc_id for row in deduplicated) == list(clean_texts)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in result)
        for result in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=7)
    assert all(row.n_chars == len(row.text) for row in stripped + mixed)
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    assert sorted((row.doc_id, row.ids) for row in tokenized) == sorted(expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        pq.write_table(create_arrow_table([], schema), tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "source", "n_tokens", "ids"],
        0,
    )
