from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askframe.functions.splitting import split_text
from askframe.functions.tokens import Vocabulary, token_count
from askframe.operators.chunking import (
    Splitter,
    chunk_pages,
    chunk_texts,
    split_documents,
    split_errors,
)
from askframe.operators.profiling import chunk_size_sweep
from tests import brute_force
from tests.helpers import get_executed_plan, create_df, md5, collect_sorted_rows

text_fragments = st.sampled_from(
    ["a", "bb", "文", "🙂", " ", "\n", "\n\n", "\r", "\xa0", "\x1f"]
)
texts = st.lists(text_fragments, max_size=60).map("".join)
sizes = st.integers(1, 12).flatmap(
    lambda size: st.tuples(st.just(size), st.integers(0, size - 1))
)


@pytest.mark.parametrize(
    ("text", "size", "overlap", "chunks"),
    [
        ("aa bb cc dd", 6, 3, ["aa bb", "bb cc", "cc dd"]),
        ("aa bb cc dd", 6, 0, ["aa bb", "cc dd"]),
        ("abcdefgh", 4, 1, ["abcd", "defg", "gh"]),
        ("xx xx xx xx", 6, 0, ["xx xx", "xx xx"]),
        ("aa\n\nbb\ncc", 6, 0, ["aa", "bb", "cc"]),
        ("", 6, 0, []),
        (" \n ", 6, 0, []),
    ],
)
def test_split_text_returns_expected_chunks(text, size, overlap, chunks):
    assert [chunk for _, chunk in split_text(text, size, overlap)] == chunks


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts,
    sizes,
    st.sampled_from(
        [
            len,
            lambda segment: len(segment.encode()),
            lambda segment: len(segment.split()),
        ]
    ),
)
def test_split_matches_brute_force_for_each_length_function(
    text, size_and_overlap, length_fn
):
    chunks = split_text(text, *size_and_overlap, length_fn)
    assert [chunk for _, chunk in chunks] == brute_force.split(
        text, *size_and_overlap, length_fn
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts, sizes)
def test_chunks_are_ordered_substrings_covering_all_non_whitespace(
    text, size_and_overlap
):
    chunks = split_text(text, *size_and_overlap)
    assert all(
        text.startswith(chunk, start) and len(chunk) <= size_and_overlap[0]
        for start, chunk in chunks
    )
    assert [start for start, _ in chunks] == sorted(start for start, _ in chunks)
    covered_offsets = {
        offset for start, chunk in chunks for offset in range(start, start + len(chunk))
    }
    assert {
        char for offset, char in enumerate(text) if offset not in covered_offsets
    } <= set(" \n\r\xa0")


@pytest.mark.parametrize(("size", "overlap"), [(4, 4), (4, 5), (4, -1), (0, 0)])
def test_splitter_rejects_invalid_size_or_overlap_on_init(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        Splitter(size, overlap)


def test_vocabulary_rejects_missing_or_unsupported_files_on_init():
    with pytest.raises(FileNotFoundError, match="absent.tiktoken"):
        Vocabulary.named("absent.tiktoken")
    with pytest.raises(ValueError, match="must end in"):
        Vocabulary(Path(__file__))


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.tiktoken",
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_special_tokens_are_tokenized_as_plain_text(spark, name):
    df = create_df(
        spark,
        [(0, "the"), (1, "<|endoftext|></s>"), (2, ""), (3, None)],
        "id int, text string",
    )
    counts = dict(
        df.select("id", token_count("text", Vocabulary.named(name))).collect()
    )
    assert (counts[0], counts[2], counts[3]) == (1, 0, 0) and counts[1] > 6


@pytest.mark.parametrize(
    "name",
    ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"],
)
def test_per_word_token_count_matches_full_text_count(spark, name):
    count_tokens = Vocabulary.named(name).opener()()
    count_tokens_reference = brute_force.token_counter(Path(name).stem)
    fragments = [
        "the",
        "'",
        "s",
        "12",
        ".",
        "文",
        "🙂",
        "x" * 70,
        "<|endoftext|>",
        *"    \n\t\x1f\x85\xa0\u180e\u3000",
    ]

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.sampled_from(fragments), max_size=30).map("".join))
    def assert_counts_match(text):
        assert count_tokens(text) == count_tokens_reference(text)

    assert_counts_match()


def test_null_text_yields_error_row_and_duplicate_chunks_share_id(spark):
    documents = create_df(
        spark,
        [("a", "xx xx xx xx"), ("b", None), ("c", " ")],
        "path string, parsed_content string",
    )
    assert collect_sorted_rows(chunk_texts(documents, Splitter(6, 0))) == [
        ("a", n, "xx xx", md5("xx xx")) for n in (0, 1)
    ]
    errors = split_errors(split_documents(documents, Splitter(6, 0)))
    assert collect_sorted_rows(errors) == [("b", "ERROR: the document has no text")]


def test_chunks_include_page_ranges(spark):
    documents = create_df(
        spark,
        [("a", ["", "one", "two", "", "one"])],
        "path string, pages array<string>",
    )
    chunks = collect_sorted_rows(
        chunk_pages(documents, Splitter(9, 0)),
        "start_offset",
        "chunked_text",
        "first_page",
        "last_page",
    )
    assert chunks == [(1, "one\ntwo", 2, 3), (10, "one", 5, 5)]


def test_chunk_size_sweep_splits_long_texts_for_all_settings_in_one_worker(spark):
    long_texts = [
        " ".join(f"w{i}" for i in range(start, start + 70_000))
        for start in (0, 0, 5, 9)
    ]
    documents = create_df(
        spark, [(text,) for text in [*long_texts, None, ""]], "parsed_content string"
    ).coalesce(1)
    expected = []
    for size, overlap in [(200, 50), (900, 0)]:
        chunks_by_doc = [
            [chunk for _, chunk in split_text(text, size, overlap)]
            for text in long_texts
        ]
        chunks = [chunk for doc_chunks in chunks_by_doc for chunk in doc_chunks]
        counts = (
            len(chunks),
            len(set(chunks)),
            sum(map(len, chunks)),
            sum(map(len, set(chunks))),
        )
        expected.append((size, overlap, *counts, max(map(len, chunks_by_doc))))
    sweep_df = chunk_size_sweep(documents, [Splitter(200, 50), Splitter(900, 0)])
    assert collect_sorted_rows(sweep_df) == expected
    assert "ArrowEvalPython" not in get_executed_plan(sweep_df)
