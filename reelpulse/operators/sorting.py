"""Sort orders that can be used both to sort rows and to compare them.

An order is a sequence of column names. Each sorts ascending unless wrapped in ``Descending``; nulls come last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType


@dataclass(frozen=True)
class Descending:
    """A column sorted in descending order. NaN is treated as greater than any other number."""

    name: str


Order = Sequence[str | Descending]


def sort_columns(order_by: Order, reverse: bool = False) -> list[Column]:
    """Build the sort expressions for ``orderBy``. ``reverse`` flips both direction and null ordering."""
    sort_exprs = []
    for spec in order_by:
        if isinstance(spec, Descending):
            sort_exprs.append(
                F.asc_nulls_first(spec.name)
                if reverse
                else F.desc_nulls_last(spec.name)
            )
        else:
            sort_exprs.append(
                F.desc_nulls_first(spec) if reverse else F.asc_nulls_last(spec)
            )
    return sort_exprs


def sort_key(df: DataFrame, order_by: Order) -> Column:
    """Build a struct whose ascending order matches ``order_by``. Descending columns must be numeric."""
    return F.struct(
        *[
            field.alias(f"_{index}")
            for index, field in enumerate(sort_fields(df, order_by))
        ]
    )


def sort_fields(df: DataFrame, order_by: Order) -> list[Column]:
    """Build the fields of the ``sort_key`` struct."""
    fields = []
    for spec in order_by:
        if not isinstance(spec, Descending):
            fields += [F.isnull(spec), F.col(spec)]
        elif isinstance(df.schema[spec.name].dataType, IntegralType):
            fields += [F.isnull(spec.name), F.bitwise_not(spec.name)]
        elif isinstance(df.schema[spec.name].dataType, NumericType):
            fields += [F.isnull(spec.name), ~F.isnan(spec.name), F.negative(spec.name)]
        else:
            raise TypeError(
                f"{spec.name} is no number and cannot be part of a descending sort key"
            )
    return fields


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort within partitions by unique ``keys``, so that seeded sampling is reproducible."""
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
