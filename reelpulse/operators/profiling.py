"""Data profiling for tables with any schema. Each profile takes one scan, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelpulse.functions.cells import quoted_col, is_blank
from reelpulse.functions.numbers import (
    has_fraction,
    lenient_double,
    percent,
    strict_long,
)
from reelpulse.operators.cleaning import NumberParser, blanks_to_null
from reelpulse.operators.sketches import distinct_sketch, group_for_partial_sketches

STATISTICS = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
CELL_CLASSES = ("blank", "integer", "decimal", "text")


def evaluate_report(df: DataFrame, report_agg: Column) -> DataFrame:
    """Evaluate an aggregate that yields an array of structs and return one row per struct, even for empty input."""
    return df.agg(report_agg.alias("report")).select(F.inline("report"))


def observe_report(
    df: DataFrame, report_agg: Column
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Attach a report as an observed metric to avoid a separate scan.

    Returns the observed DataFrame and a function that fetches the report once that DataFrame has been fully written.
    """
    observation = Observation()
    report_type = df.agg(report_agg).schema[0].dataType

    def get_report() -> DataFrame:
        observed = F.from_json(F.lit(observation.get["report"]), report_type)
        return df.sparkSession.range(1, numPartitions=1).select(F.inline(observed))

    return df.observe(observation, F.to_json(report_agg).alias("report")), get_report


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's name, type and nullability."""
    field_info = {
        field.name: {
            "type": F.lit(field.dataType.simpleString()),
            "nullable": F.lit(field.nullable),
        }
        for field in df.schema
    }
    return df.sparkSession.range(1).select(
        F.inline(_build_labelled_structs("field", field_info))
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Count rows and missing values per column. Missing means blank for string columns and null otherwise."""
    return evaluate_report(df, missing_profile_agg(df))


def missing_profile_agg(df: DataFrame) -> Column:
    """Build the ``missing_profile`` report as a single aggregate expression."""
    counts = {}
    for name, dtype in df.dtypes:
        total = F.count("*")
        missing = F.count_if(
            (is_blank if dtype == "string" else F.isnull)(quoted_col(name))
        )
        counts[name] = {
            "row_count": total,
            "missing_count": missing,
            "missing_ratio_percent": percent(missing, total),
        }
    return _build_labelled_structs("field", counts)


def filter_incomplete_columns(profile: DataFrame) -> DataFrame:
    """Filter a missing-value profile to columns with at least one missing value."""
    return profile.filter(F.col("missing_count") > 0)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of non-missing values per column."""
    partial_aggs = [
        F.struct(
            F.count(quoted_col(name)).alias("cells"),
            distinct_sketch(quoted_col(name)).alias("sketch"),
        ).alias(name)
        for name in df.columns
    ]
    counts = {
        name: {
            "present_count": F.coalesce(F.sum(quoted_col(name)["cells"]), F.lit(0)),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_union_agg(quoted_col(name)["sketch"])
            ),
        }
        for name in df.columns
    }
    return evaluate_report(
        group_for_partial_sketches(blanks_to_null(df)).agg(*partial_aggs),
        _build_labelled_structs("field", counts),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mean, sample standard deviation, minimum and maximum of ``columns``, one row per statistic."""
    statistics = {
        label: {name: agg_func(quoted_col(name)).cast("double") for name in columns}
        for label, agg_func in STATISTICS.items()
    }
    return evaluate_report(df, _build_labelled_structs("summary", statistics))


def audit_casts(df: DataFrame, parsers: Mapping[str, NumberParser]) -> DataFrame:
    """Count parse failures and truncations per string column, and report the most frequent unparseable value."""
    outcomes = {}
    for name, parse in parsers.items():
        value = quoted_col(name)
        is_parseable = parse(value).isNotNull()
        truncates_fractions = df.select(parse(value)).dtypes[0][1] != "double"
        outcomes[name] = {
            "blank": is_blank(value),
            "readable": is_parseable,
            "cut": (
                has_fraction(value) & is_parseable
                if truncates_fractions
                else F.lit(False)
            ),
            "lost_text": F.when(~is_blank(value) & ~is_parseable, value),
        }
    counts = {
        "blank_cells": F.count_if("blank"),
        "readable_cells": F.count_if("readable"),
        "lost_cells": F.count("lost_text"),
        "cut_cells": F.count_if("cut"),
    }
    outcomes_df = df.select(F.inline(_build_labelled_structs("field", outcomes)))
    all_fields = df.sparkSession.range(1).select(
        F.explode(F.lit(list(parsers))).alias("field")
    )
    return (
        outcomes_df.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field", "lost_text")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy("field")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.min(F.struct(-F.col("lost_cells"), "lost_text"))["lost_text"].alias(
                "top_lost_text"
            ),
        )
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Count blank, integer, decimal and text values per string column, and infer a type that fits them all."""
    classified = df.select(
        *[_classify_cell(quoted_col(name)).alias(name) for name in df.columns]
    )
    counts = {
        name: {"position": F.lit(position)}
        | {
            f"{label}_cells": F.count_if(quoted_col(name) == label)
            for label in CELL_CLASSES
        }
        for position, name in enumerate(df.columns, start=1)
    }
    inferred_type = (
        F.when(F.col("text_cells") > 0, "string")
        .when(F.col("decimal_cells") > 0, "double")
        .when(F.col("integer_cells") > 0, "bigint")
        .otherwise("string")
    )
    return evaluate_report(classified, _build_labelled_structs("field", counts)).select(
        "field",
        "position",
        inferred_type.alias("inferred_type"),
        *[f"{label}_cells" for label in CELL_CLASSES],
    )


def with_inferred_types(df: DataFrame, type_profile: DataFrame) -> DataFrame:
    """Cast string columns to the types inferred by ``profile_types``, whose output has one row per column."""
    parsers = {"bigint": strict_long, "double": lenient_double}
    types = type_profile.select("field", "inferred_type").collect()
    return df.withColumns(
        {
            name: parsers[dtype](quoted_col(name))
            for name, dtype in types
            if dtype in parsers
        }
    )


def _classify_cell(value: Column) -> Column:
    return (
        F.when(is_blank(value), "blank")
        .when(strict_long(value).isNotNull(), "integer")
        .when(lenient_double(value).isNotNull(), "decimal")
        .otherwise("text")
    )


def _build_labelled_structs(
    label_col: str, fields_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per mapping entry: its key as ``label_col``, followed by its fields."""
    return F.array(
        *[
            F.struct(
                F.lit(label).alias(label_col),
                *[value.alias(name) for name, value in fields.items()],
            )
            for label, fields in fields_by_label.items()
        ]
    )
