"""Column expressions for parsing URLs and matching them against allow and block rules."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
LONG_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])\z"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z. Empty if null or missing `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL is null or missing `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def domain_and_suffix(
    host: Column, long_suffixes: Collection[str] = LONG_SUFFIXES
) -> dict[str, Column]:
    """Extract a host's registered `domain` and public `suffix`, ignoring user info, port and any trailing dot.

    An IP address is returned as the domain, with an empty suffix.
    """
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    suffix = F.substring_index(hostname, ".", -1)
    domain = F.substring_index(hostname, ".", -2)
    for num_labels in sorted({known.count(".") + 1 for known in long_suffixes}):
        candidate = F.substring_index(hostname, ".", -num_labels)
        is_known = candidate.isin(
            [known for known in long_suffixes if known.count(".") + 1 == num_labels]
        )
        suffix = F.when(is_known, candidate).otherwise(suffix)
        domain = F.when(
            is_known, F.substring_index(hostname, ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip = hostname.rlike(_IP_ADDRESS)
    return {
        "domain": F.when(is_ip, hostname).otherwise(domain),
        "suffix": F.when(is_ip, "").otherwise(suffix),
    }


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule as `struct<rule, verdict>`, or null. Block rules take precedence on ties."""
    cases = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases = cases.when(is_match, result)
    return cases
