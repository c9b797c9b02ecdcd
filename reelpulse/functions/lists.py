"""Split delimited string columns into arrays."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "/"


def elements(cell: Column | str, separator: str = SEPARATOR) -> Column:
    """Split on the separator, preserving whitespace, empty elements and duplicates."""
    return F.split(cell, re.escape(separator))


def distinct_elements(cell: Column | str, separator: str = SEPARATOR) -> Column:
    """Split on the separator and deduplicate the elements without trimming them."""
    return F.array_distinct(elements(cell, separator))


def names(cell: Column | str, separator: str = SEPARATOR) -> Column:
    """Split on the separator, trim spaces, and drop empty and duplicate elements."""
    trimmed = F.split(F.trim(cell), f" *{re.escape(separator)} *")
    return F.array_distinct(F.array_remove(trimmed, ""))
