import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from askframe.llm import defaults, queries
from askframe.llm.token_files import ParquetLayout, TokenFiles, token_ids
from tests.helpers import (
    get_all_executed_plans,
    create_df,
    collect_sorted_rows,
    session_settings,
    read_parquet_rows,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def encode_with_reference_tokenizer(texts, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(defaults.tokenizer_file(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def write_and_read_token_files(spark, output_dir, corpus_df, layout=ParquetLayout()):
    token_files = TokenFiles(spark, str(output_dir / "tokens"))
    token_files.write(
        corpus_df,
        token_ids(defaults.tokenizer_file(WORD_TOKENIZER), 2, by_word=True),
        layout,
    )
    return token_files


def parts(output_dir):
    return [pq.ParquetFile(path) for path in sorted(output_dir.glob("tokens/part-*"))]


def test_stored_tokens_match_reference_tokenizer(spark, tiny_dir):
    source_docs = sorted(
        (row["doc_id"], row["text"]) for row in read_parquet_rows(tiny_dir, "documents")
    )
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        source_docs, encode_with_reference_tokenizer(text for _, text in source_docs)
    ):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, tiny_dir)) == expected


def test_edge_case_rows_are_sorted_across_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 330_000), "no id", "twice", "twice"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS), -1, -1), None, 99, 99]
    corpus_df = create_df(
        spark,
        [(doc_id, text, None) for doc_id, text in zip(doc_ids, texts)],
        DOCUMENTS_SCHEMA,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files = write_and_read_token_files(
            spark, tmp_path, with_conflicting_columns(corpus_df, "ids", "n_tokens")
        )
    expected = sorted(
        zip(doc_ids, encode_with_reference_tokenizer(texts)),
        key=lambda row: (row[0] is not None, row[0]),
    )
    assert len(parts(tmp_path)) > 1
    assert [
        (row["doc_id"], row["ids"])
        for part in parts(tmp_path)
        for row in part.read().to_pylist()
    ] == expected
    offsets = [sum(len(ids) for _, ids in expected[:i]) for i in range(len(expected))]
    assert collect_sorted_rows(token_files.positions()) == [
        (doc_id, offset, len(ids)) for (doc_id, ids), offset in zip(expected, offsets)
    ]


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_page_skipping_and_column_pruning(
    spark, tmp_path, encoding, stored
):
    texts = [generate_text(seed, 100) for seed in range(600)]
    token_files = write_and_read_token_files(
        spark,
        tmp_path,
        documents(spark, texts),
        ParquetLayout(encoding, row_group_bytes=60_000, page_rows=16),
    )
    metadata = parts(tmp_path)[0].metadata
    doc_id_column, _, ids_column = map(metadata.row_group(0).column, range(3))
    assert metadata.num_row_groups > 1 and metadata.row_group(0).num_rows > 64
    assert (
        stored in ids_column.encodings
        and ids_column.has_offset_index
        and doc_id_column.has_column_index
    )

    filtered_df = token_files.read().filter("doc_id = 300")
    assert [
        row.ids for row in filtered_df.collect()
    ] == encode_with_reference_tokenizer([texts[300]])
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 32
    assert "ids:array" not in get_all_executed_plans(token_files.positions)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = defaults.tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        token_ids(path, 2, by_word=True)
    encoded_df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", token_ids(path, 2))
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(encode_with_reference_tokenizer(EDGE_CASE_TEXTS, path.name))
    )


def test_empty_table_is_readable_and_existing_path_is_not_overwritten(spark, tmp_path):
    assert (
        write_and_read_token_files(spark, tmp_path, documents(spark, []))
        .positions()
        .collect()
        == []
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_and_read_token_files(spark, tmp_path, documents(spark, ["text"]))
