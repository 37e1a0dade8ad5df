"""URL parsing for news stories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-label public suffixes, such as co.uk in example.co.uk.
TWO_LABEL_SUFFIXES = ("co.uk", "co.test", "ac.test")

_HOST_PORT_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)"
_TRAILING_DOT_PORT_PATTERN = r"\.?(?::\d*)?\z"
_EMPTY_LABEL_OR_IP_PATTERN = r"\A\.|\.\.|\.\d*\z"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL. The scheme is optional."""
    authority = F.regexp_extract(url, _HOST_PORT_PATTERN, 1)
    return F.lower(F.regexp_replace(authority, _TRAILING_DOT_PORT_PATTERN, ""))


def registered_domain(
    url: Column | str, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> Column:
    """Return a URL's registered domain: the public suffix plus one label.

    Returns null for IP addresses, bare suffixes and hosts with an empty label.
    """
    host = extract_host(url)
    required_labels = F.when(
        F.substring_index(host, ".", -2).isin(*suffixes), 3
    ).otherwise(2)
    has_enough_labels = F.regexp_count(host, F.lit(r"\.")) + 1 >= required_labels
    is_valid_domain = has_enough_labels & ~host.rlike(_EMPTY_LABEL_OR_IP_PATTERN)
    return F.when(
        is_valid_domain,
        F.call_function("substring_index", host, F.lit("."), -required_labels),
    )
