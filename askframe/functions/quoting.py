"""Offline extractive question answering: return the sentence that best matches the question."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from askframe.functions.batches import (
    PART_BYTES,
    make_batch_udf,
    to_lists,
    word_occurrences,
)
from askframe.functions.text import WHITE_SPACE

_SENTENCE_ENDS = ".!?"


def extractive_answer(question_col: str, passages_col: str) -> Column:
    """Return the sentence sharing the most distinct words with the question, followed by `[chunk_id]`.

    Sentences end at `.`, `!`, `?` and line feeds. Ties go to the higher-ranked passage, then to the earlier sentence.
    The result is null if there are no passages.
    """
    extract_udf = make_batch_udf(lambda: _extract_answers, "string", 2 * PART_BYTES)
    return extract_udf(
        question_col, f"{passages_col}.chunk_id", f"{passages_col}.chunked_text"
    )


def _extract_answers(
    questions: pa.Array, chunk_ids: pa.ListArray, texts: pa.ListArray
) -> pa.Array:
    """Extract one answer per question, splitting and tokenizing each distinct passage only once."""
    encoded_texts = texts.flatten().dictionary_encode()
    unique_texts = encoded_texts.dictionary
    for delimiter in _SENTENCE_ENDS:
        unique_texts = pc.replace_substring(unique_texts, delimiter, "\n")
    splits = pc.split_pattern(unique_texts, "\n")
    sentences = pc.utf8_trim(splits.flatten(), WHITE_SPACE)
    non_empty = np.flatnonzero(pc.binary_length(sentences).to_numpy())
    by_text = to_lists(
        non_empty,
        np.bincount(
            splits.value_parent_indices().to_numpy()[non_empty], minlength=len(splits)
        ),
    )

    # Build one candidate per (row, passage, sentence), in tie-breaking order.
    by_passage = by_text.take(encoded_texts.indices)
    sentence_idx = by_passage.flatten().to_numpy()
    passage_idx = by_passage.value_parent_indices().to_numpy()
    row_idx = texts.value_parent_indices().to_numpy()[passage_idx]
    ranked_idx = np.lexsort(
        (-_count_shared_words(questions, sentences, row_idx, sentence_idx), row_idx)
    )

    best_idx = np.full(len(questions), -1)
    answered_rows, group_starts = np.unique(row_idx, return_index=True)
    best_idx[answered_rows] = ranked_idx[group_starts]
    best_idx = pa.array(best_idx, mask=best_idx < 0)
    parts = [
        sentences.take(pc.take(sentence_idx, best_idx)),
        " [",
        chunk_ids.flatten().take(pc.take(passage_idx, best_idx)),
        "]",
    ]
    return pc.binary_join_element_wise(
        *(pc.cast(part, pa.string()) for part in parts), ""
    )


def _count_shared_words(
    questions: pa.Array,
    sentences: pa.Array,
    question_idx: np.ndarray,
    sentence_idx: np.ndarray,
) -> np.ndarray:
    """Count the distinct words shared by the question and sentence at each pair of indices."""
    occurrences = word_occurrences(pa.concat_arrays([questions, sentences]))
    is_question_word = (
        np.bincount(
            occurrences.words[occurrences.rows < len(questions)],
            minlength=len(occurrences.vocabulary),
        )
        > 0
    )
    row_idx, word_idx, _ = occurrences.only(is_question_word).counted()

    words_by_row = to_lists(
        word_idx, np.bincount(row_idx, minlength=len(questions) + len(sentences))
    )
    sentence_words = words_by_row.take(len(questions) + sentence_idx)
    pair_idx = sentence_words.value_parent_indices().to_numpy()
    lookup_keys = (
        question_idx[pair_idx] * len(is_question_word)
        + sentence_words.flatten().to_numpy()
    )
    is_shared = pc.is_in(
        lookup_keys,
        pa.array(
            (row_idx * len(is_question_word) + word_idx)[row_idx < len(questions)]
        ),
    )
    return np.bincount(
        pair_idx[is_shared.to_numpy(zero_copy_only=False)], minlength=len(sentence_idx)
    )
