"""Filter URLs by explicit rules, falling back to an empirical Bayes estimate of each host's bad-page rate.

A host's bad-page count is modelled as binomial, with a rate drawn from a beta distribution centred on the rate of its
registered domain. Domains are likewise centred on their suffix, and suffixes on the whole crawl. Hosts with few labels
shrink towards their domain's rate, while those with many rely on their own data. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.llm.frames import (
    join_as_struct,
    temp_column_name,
    checkpoint,
    checkpoint_with_metrics,
)
from askframe.llm.urls import (
    LONG_SUFFIXES,
    UrlRule,
    domain_and_suffix,
    longest_matching_rule,
    url_host,
    url_path,
)
from askframe.operators.joins import MaterializedFrame, skew_join

_LEVELS = ("crawl", "suffix", "domain", "host")
# Bounds on the prior strength (a pseudo-count of pages), so that a host's own labels can always outweigh the prior.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 200.0


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Collection[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Return `host, domain, suffix, labelled, bad, bad_rate, bad_rate_floor` for each host in `pages` (`url, is_bad`).

    `is_bad` is null for unlabelled pages; a host with no labels inherits its domain's estimate. `bad_rate` is the
    posterior mean, and `bad_rate_floor` is a lower bound on the true rate at the given `confidence`. Every row counts
    as one observation, including duplicates. Null and malformed URLs are grouped under the empty host.
    """
    label_counts = pages.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad")
    )
    with_hierarchy = label_counts.withColumns(
        domain_and_suffix(F.col("host"), long_suffixes) | {"crawl": F.lit("")}
    )
    hosts = checkpoint(with_hierarchy)
    # Use a uniform prior at the crawl level.
    estimates = _aggregate_label_counts(hosts, 1).withColumns(
        {"prior_bad": F.lit(1.0), "prior_pages": F.lit(2.0)}
    )
    for depth in range(2, len(_LEVELS) + 1):
        estimates = _with_beta_prior(
            _aggregate_label_counts(hosts, depth), estimates, _LEVELS[: depth - 1]
        )
    alpha = F.col("prior_bad") + F.col("bad")
    beta = F.col("prior_pages") + F.col("labelled") - alpha
    return estimates.select(
        "host",
        "domain",
        "suffix",
        "labelled",
        "bad",
        (alpha / (alpha + beta)).alias("bad_rate"),
        _beta_lower_bound(alpha, beta, confidence).alias("bad_rate_floor"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host, path, rule, verdict, bad_rate, bad_rate_floor`.

    The longest matching rule sets the `verdict`. If none matches, it is `block` when the host's `bad_rate_floor`
    exceeds `max_bad_rate` and `allow` otherwise, including for hosts missing from `reputation`. A null URL has an empty
    host and path. `reputation` is broadcast if its measured size is small; otherwise AQE splits skewed hosts.
    """
    temp_col = temp_column_name(pages)
    lookup = MaterializedFrame(
        reputation.select("host", "bad_rate", "bad_rate_floor")
    ).join_side()
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    estimate = F.col(temp_col)
    fallback_verdict = F.when(
        estimate["bad_rate_floor"] > max_bad_rate, "block"
    ).otherwise("allow")
    verdict_cols = {
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], fallback_verdict),
        "bad_rate": estimate["bad_rate"],
        "bad_rate_floor": estimate["bad_rate_floor"],
    }
    return (
        join_as_struct(parsed, F.col("host"), lookup, "host", temp_col)
        .withColumns(verdict_cols)
        .drop(temp_col)
    )


def _aggregate_label_counts(hosts: DataFrame, depth: int) -> DataFrame:
    return hosts.groupBy(*_LEVELS[:depth]).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _with_beta_prior(
    children: DataFrame, parents: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add each child's beta prior as the pseudo-counts `prior_bad` and `prior_pages`.

    The prior mean is the parent's posterior mean with the child's own pages excluded, to avoid double counting.
    """
    parent = F.struct("labelled", "bad", "prior_bad", "prior_pages").alias("parent")
    joined, strength = _with_prior_strength(
        skew_join(children, parents.select(*join_keys, parent).hint("merge"), join_keys)
    )
    leave_one_out_bad = F.col("parent.prior_bad") + F.col("parent.bad") - F.col("bad")
    leave_one_out_total = (
        F.col("parent.prior_pages") + F.col("parent.labelled") - F.col("labelled")
    )
    prior = {
        "prior_bad": strength * leave_one_out_bad / leave_one_out_total,
        "prior_pages": F.lit(strength),
    }
    return joined.withColumns(prior).drop("parent")


def _with_prior_strength(df: DataFrame) -> tuple[DataFrame, float]:
    """Checkpoint `df` and estimate the level's prior strength, in pages, from the overdispersion among siblings.

    Uses the ANOVA estimator of the beta-binomial intraclass correlation, which equals 1 / (strength + 1).
    """
    num_pages = F.col("labelled")
    rate = F.try_divide("bad", "labelled")
    fraction_of_parent = F.try_divide(num_pages, F.col("parent.labelled"))
    df, metrics = checkpoint_with_metrics(
        df,
        between=F.sum(
            num_pages * (rate - F.try_divide("parent.bad", "parent.labelled")) ** 2
        ),
        between_freedom=F.sum(F.when(num_pages > 0, 1 - fraction_of_parent)),
        within=F.sum(num_pages * rate * (1 - rate)),
        within_freedom=F.sum(F.greatest(num_pages - 1, F.lit(0))),
        weight=F.sum(num_pages * (1 - fraction_of_parent)),
    )
    if not (metrics["between_freedom"] and metrics["within_freedom"]):
        return df, _MIN_STRENGTH
    within_variance = metrics["within"] / metrics["within_freedom"]
    between_variance = (
        metrics["between"] - within_variance * metrics["between_freedom"]
    ) / metrics["weight"]
    strength = (
        within_variance / between_variance if between_variance > 0 else _MAX_STRENGTH
    )
    # Round off floating-point differences caused by summation order.
    return df, round(min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH), 6)


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower quantile of the beta distribution with the Wilson score bound, which stays within [0, 1]."""
    z = NormalDist().inv_cdf(confidence)
    n, mean = alpha + beta + 1, alpha / (alpha + beta)
    margin = z * F.sqrt(mean * (1 - mean) / n + z**2 / (4 * n**2))
    return F.greatest(F.lit(0.0), (mean + z**2 / (2 * n) - margin) / (1 + z**2 / n))
