"""Human-readable console output for results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def show(
    heading: str, df: DataFrame, limit: int = 100, max_col_width: int | None = None
) -> None:
    """Print up to ``limit`` rows under a heading, truncating values to ``max_col_width`` characters if set."""
    print(heading)
    df.show(limit, truncate=max_col_width or False)
