from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from askframe.llm import queries
from askframe.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_decision_list,
)
from askframe.llm.frames import sample_labelled_documents
from askframe.llm.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    learn_quality_rules,
)
from tests.helpers import (
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    read_parquet_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    append_symbols_to_words,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, label int"


def base_metrics_by_brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_base_metrics_for_edge_case_and_very_long_texts(spark):
    half_repeated_text = " ".join(["a b c d e"] * 5 + [f"w{i}" for i in range(25)])
    texts = [
        *EDGE_CASE_TEXTS,
        "x y z",
        "x y z",
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated_text,
        generate_text(2, 400_000),
    ]
    expected = [base_metrics_by_brute_force(*row) for row in enumerate(texts)]
    assert (
        collect_sorted_rows(
            apply_quality_rules(documents(spark, texts), []), *BASE_COLUMNS
        )
        == expected
    )


def test_quality_verdicts_match_reference_metrics_and_labels(spark, small_dir):
    verdicts = queries.quality_verdicts(spark, small_dir).collect()
    expected = [
        base_metrics_by_brute_force(row["doc_id"], row["text"])
        for row in read_parquet_rows(small_dir, "documents")
    ]
    assert sorted(row[: len(BASE_COLUMNS)] for row in verdicts) == sorted(expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(small_dir, "labels")
    }
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(label_matches) > 0.97
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "unrelated"])
    true_labels = (
        ((features.a > 0.6) & (features.b <= 0.5)) | (features.c > 0.9)
    ).to_numpy()
    rules = learn_decision_list(
        features[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.04)
    )
    predicted = np.any([rule.holds(features[4000:]) for rule in rules], axis=0)
    assert np.mean(predicted == true_labels[4000:]) > 0.98
    assert len(rules) <= 4 and sum(len(rule.conditions) for rule in rules) <= 9


def test_learns_no_rules_from_random_labels_or_constant_features():
    rng = np.random.default_rng(2)
    assert (
        learn_decision_list(
            pd.DataFrame(rng.random((3000, 3))), rng.random(3000) < 0.05
        )
        == []
    )
    assert (
        learn_decision_list(pd.DataFrame({"a": np.ones(50)}), np.arange(50) < 25) == []
    )


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        Rule((Condition("a", True, 2.0), Condition("a", False, 3.0))),
        Rule((Condition("a", True, 1.0),)),
    ]
    matched_df = spark.range(5).select(
        "id", first_matching_rule(rules, {"a": F.col("id")})
    )
    assert [name for _, name in collect_sorted_rows(matched_df)] == [
        None,
        None,
        "a > 1.0",
        "a > 2.0 AND a <= 3.0",
        "a > 1.0",
    ]


def test_learned_rules_reject_unlabelled_low_quality_documents_without_shuffle(spark):
    texts = [
        (
            append_symbols_to_words(generate_text(seed, 80))
            if seed % 4 == 0
            else generate_text(seed, 80)
        )
        for seed in range(160)
    ]
    docs_df = documents(spark, texts)
    rules = learn_quality_rules(
        docs_df,
        create_df(
            spark, [(seed, int(seed % 4 > 0)) for seed in range(100)], LABELS_SCHEMA
        ),
    )
    filtered_df = filter_by_quality_rules(docs_df, rules)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (seed,) for seed in range(160) if seed % 4
    ]
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_sample_is_bounded_and_handles_conflicting_and_invalid_labels(spark):
    docs_df = documents(spark, ["zero", "one", None, "three", "four", "x" * 100])
    label_rows = [
        (0, 1),
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 1),
        (99, 0),
    ]
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    sample_df = sample_labelled_documents(docs_df.union(docs_df), labels_df, 10)
    assert collect_sorted_rows(sample_df, "text", "label") == [
        ("", 0),
        ("x" * 100, 1),
        ("zero", 1),
    ]
    assert sample_labelled_documents(docs_df, labels_df, 2).count() == 2
    assert collect_sorted_rows(
        sample_labelled_documents(docs_df, labels_df, 10, max_bytes=50), "text"
    ) == [("",), ("zero",)]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert (
        learn_quality_rules(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
        == []
    )
    assert apply_quality_rules(documents(spark, []), []).collect() == []
    docs_df = with_conflicting_columns(
        documents(spark, [generate_text(0, 60)]), "kept", "counts"
    )
    verdicts_df = apply_quality_rules(docs_df.union(docs_df), [])
    assert collect_sorted_rows(verdicts_df, "kept") == [
        (True,),
        (True,),
    ] and extra_columns_preserved(verdicts_df, "counts")
    assert filter_by_quality_rules(docs_df, []).collect() == docs_df.collect()
