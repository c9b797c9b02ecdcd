"""MQTT topic filters: ``+`` matches one level, and a trailing ``#`` matches zero or more remaining levels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a wildcard that does not occupy a whole level, or a non-trailing '#'.
_INVALID_WILDCARD_PATTERN = r"(?s)[^/][+#]|\+[^/]|#."


def levels(topic: Column | str) -> Column:
    """Split a topic or filter into levels, which may be empty."""
    return F.split(topic, "/")


def is_valid_filter(topic_filter: Column) -> Column:
    """Return false if the filter is null, is empty or contains a misplaced wildcard."""
    return (
        topic_filter.isNotNull()
        & (topic_filter != "")
        & ~topic_filter.rlike(_INVALID_WILDCARD_PATTERN)
    )


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Return true if the topic matches ``topic_filter``.

    The filter's literal prefix becomes a simple predicate that Spark pushes down to the Parquet scan.
    """
    if not topic_filter or re.search(_INVALID_WILDCARD_PATTERN, topic_filter):
        raise ValueError(f"not a valid topic filter: {topic_filter!r}")
    if topic_filter == "#":
        return ~topic.startswith("$")
    base_filter = topic_filter.removesuffix("/#")
    has_multilevel_wildcard = base_filter != topic_filter
    if "+" not in base_filter:
        return (
            (topic == base_filter) | topic.startswith(base_filter + "/")
            if has_multilevel_wildcard
            else topic == base_filter
        )
    literal_prefix = base_filter.partition("+")[0]
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level)
        for level in base_filter.split("/")
    )
    suffix_pattern = r"(/|\z)" if has_multilevel_wildcard else r"\z"
    matches_prefix = (
        topic.startswith(literal_prefix) if literal_prefix else ~topic.startswith("$")
    )
    return matches_prefix & topic.rlike(f"^{pattern}{suffix_pattern}")
