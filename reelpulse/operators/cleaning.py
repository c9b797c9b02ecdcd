"""Clean raw string columns. Each step is a single projection or filter and also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.cells import quoted_col, null_if_in, null_if_blank

NumberParser = Callable[[Column], Column]


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace blank values with null in every string column."""
    return df.withColumns(
        {
            name: null_if_blank(quoted_col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def markers_to_null(df: DataFrame, null_markers: Iterable[str]) -> DataFrame:
    """Replace values that exactly match one of ``null_markers`` with null in every string column."""
    null_markers = list(null_markers)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_in(quoted_col(name), null_markers) for name in string_cols}
    )


def fill_from_columns(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each named column from its fallback column in the same row."""
    return df.withColumns(
        {
            name: F.coalesce(quoted_col(name), quoted_col(fallback))
            for name, fallback in fallbacks.items()
        }
    )


def add_numeric_columns(
    df: DataFrame, parsers: Mapping[str, NumberParser], suffix: str = "_num"
) -> DataFrame:
    """Add a parsed numeric column for each named string column, keeping the original."""
    return df.withColumns(
        {name + suffix: parse(quoted_col(name)) for name, parse in parsers.items()}
    )
