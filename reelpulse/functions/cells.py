"""Column helpers for blank and null values, quoted names and flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks, as CSV headers can."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_blank(cell: Column) -> Column:
    """Return true for null, empty or space-only (U+0020) strings. Tabs and full-width spaces are not blank."""
    return F.isnull(cell) | (F.trim(cell) == "")


def null_if_blank(cell: Column) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return F.when(F.trim(cell) != "", cell)


def null_if_in(cell: Column, null_values: Iterable[str]) -> Column:
    """Return null if the value exactly matches one of ``null_values``, otherwise the value."""
    return F.when(~cell.isin(*null_values), cell)


def concat_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the flags that are true, in input order."""
    return F.concat_ws(",", *[F.when(flag, name) for name, flag in flags.items()])
