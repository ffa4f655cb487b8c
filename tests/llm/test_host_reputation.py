import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from askframe.llm import defaults, queries
from askframe.llm.host_reputation import compute_host_reputation, classify_urls
from askframe.llm.urls import domain_and_suffix
from tests.helpers import get_all_executed_plans, create_df, collect_sorted_rows
from tests.llm.corpora import extra_columns_preserved, with_conflicting_columns

OUTCOMES_SCHEMA = "url string, is_bad boolean"

# All of these URLs are synthetic.
URL_VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    (
        "HTTP://Blog.EXAMPLE.com/en/a?b#c",
        "blog.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    (
        "http://a.www.example.com/en/#x/y",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://net/es/\nx?u=ftp://a.org/", "net", "/es/\nx", "net/es/", "block"),
    ("http://internet/fr/", "internet", "/fr/", None, "allow"),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
    (
        "http://example.org/" + "a/" * 200_000,
        "example.org",
        "/" + "a/" * 200_000,
        None,
        "allow",
    ),
]


def make_host_outcomes(host, bad=0, good=0, unlabelled=0):
    return [
        (f"https://{host}/page", outcome)
        for outcome in [True] * bad + [False] * good + [None] * unlabelled
    ]


def test_edge_case_urls_use_longest_matching_rule(spark):
    pages_df = create_df(
        spark,
        [(page_id, row[0]) for page_id, row in enumerate(URL_VERDICT_CASES)] * 2,
        "page_id bigint, url string",
    )
    pages_df = with_conflicting_columns(pages_df, "host", "verdict", "domain")
    reputation_df = compute_host_reputation(
        pages_df.withColumn("is_bad", F.lit(None).cast("boolean"))
    )
    verdicts_df = classify_urls(pages_df, reputation_df, queries.URL_RULES)
    expected = sorted(
        [(page_id, *row[1:]) for page_id, row in enumerate(URL_VERDICT_CASES)] * 2,
        key=lambda row: row[0],
    )
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert extra_columns_preserved(verdicts_df, "domain")


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("", "", ""),
        ("192.0.2.7:8080", "192.0.2.7", ""),
        ("[2001:db8::1]", "[2001:db8::1]", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("someone@www.example.com.:80", "example.com", "com"),
    ]
    hosts_df = create_df(spark, [row[:1] for row in expected], "host string")
    assert (
        collect_sorted_rows(hosts_df.withColumns(domain_and_suffix(F.col("host"))))
        == expected
    )


def test_hosts_with_few_labels_shrink_toward_domain_and_suffix_rates(
    spark, either_plan
):
    rows = [
        *(
            page
            for n in range(24)
            for page in make_host_outcomes(f"h{n}.clean{n % 6}.example", bad=1, good=19)
        ),
        *(
            page
            for n in range(24)
            for page in make_host_outcomes(f"h{n}.spam{n % 6}.test", bad=19, good=1)
        ),
        *(
            page
            for n in range(6)
            for page in make_host_outcomes(f"h{n}.farm.example", bad=19, good=1)
        ),
        *make_host_outcomes("unlucky.clean0.example", bad=1),
        *make_host_outcomes("hacked.clean1.example", bad=200),
        *make_host_outcomes("new.farm.example", unlabelled=1),
        *make_host_outcomes("new.test", unlabelled=1),
        *make_host_outcomes("new.example", unlabelled=1),
    ]
    pages_df = create_df(spark, rows, OUTCOMES_SCHEMA)
    rows_by_host = {
        row.host: row
        for row in classify_urls(pages_df, compute_host_reputation(pages_df)).collect()
    }
    assert (
        rows_by_host["unlucky.clean0.example"].verdict
        == rows_by_host["h0.clean0.example"].verdict
        == "allow"
    )
    assert (
        rows_by_host["hacked.clean1.example"].verdict
        == rows_by_host["h0.spam0.test"].verdict
        == "block"
    )
    assert rows_by_host["new.farm.example"].bad_rate > 0.9
    assert (
        rows_by_host["new.test"].bad_rate
        > 0.85
        > 0.5
        > rows_by_host["new.example"].bad_rate
    )
    assert all(
        0 <= row.bad_rate_floor < row.bad_rate < 1 for row in rows_by_host.values()
    )


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(3)
    domain_rates = rng.beta(2, 4, 40)
    true_rates = {
        f"h{host}.d{domain}.example": rng.beta(20 * rate, 20 * (1 - rate))
        for domain, rate in enumerate(domain_rates)
        for host in range(10)
    }
    bad_counts = {host: rng.binomial(8, rate) for host, rate in true_rates.items()}
    pages_df = create_df(
        spark,
        [
            page
            for host in true_rates
            for page in make_host_outcomes(host, bad_counts[host], 8 - bad_counts[host])
        ],
        OUTCOMES_SCHEMA,
    )
    hosts = compute_host_reputation(pages_df).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in hosts]
    )
    assert shrinkage_mse < 0.5 * np.mean(
        [(bad_counts[host] / 8 - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert np.mean(
        [row.bad_rate_floor <= true_rates[row.host] for row in hosts]
    ) == pytest.approx(0.95, abs=0.06)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, [], OUTCOMES_SCHEMA)
    assert classify_urls(pages_df, compute_host_reputation(pages_df)).collect() == []


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, small_dir):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_all_executed_plans(lambda: queries.url_verdicts(spark, small_dir)),
    )
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert collect_sorted_rows(verdicts_df, "page_id") == collect_sorted_rows(
        defaults.read_table(spark, small_dir, "pages"), "page_id"
    )
