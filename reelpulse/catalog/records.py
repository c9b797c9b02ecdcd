"""Cleaning and type casting for the raw catalogue.

The cleaned catalogue keeps films that have a director and fills missing values. The rated catalogue, which the reports
use, keeps films that have a title and a rating and fills nothing. Both derive from the raw strings, so fill values
never appear in reports. Columns beyond the standard eleven pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.cells import is_blank
from reelpulse.functions.numbers import is_finite, lenient_double, lenient_int
from reelpulse.operators.cleaning import (
    add_numeric_columns,
    blanks_to_null,
    fill_from_columns,
)
from reelpulse.operators.profiling import evaluate_report
from reelpulse.sources.csv_files import read_header_schema, read_csv
from reelpulse.sources.tables import FILMS_SCHEMA

NUMERIC_PARSERS = {
    "year": lenient_int,
    "rating_score": lenient_double,
    "rating_count": lenient_int,
    "collect_count": lenient_int,
}
NUMERIC_COLUMNS = [f"{name}_num" for name in NUMERIC_PARSERS]

REQUIRED_COLUMNS = ("directors",)
FALLBACK_COLUMNS = {"original_title": "title"}
# Placeholders in the catalogue's language: "no synopsis yet" and "unknown".
FILL_VALUES = {"summary": "暂无简介", "genres": "未知", "countries": "未知"}

MOVIES_VIEW_NAME = "movies"


@dataclass(frozen=True)
class CleaningRules:
    """Rules for missing values: required columns, fallback columns and constant fill values."""

    required: Sequence[str] = REQUIRED_COLUMNS
    fallbacks: Mapping[str, str] = field(default_factory=FALLBACK_COLUMNS.copy)
    fillers: Mapping[str, str] = field(default_factory=FILL_VALUES.copy)

    def keeps(self) -> Column:
        """Return a predicate that is true when none of a raw record's required columns is blank."""
        return ~F.array_contains(
            F.array(F.lit(False), *[is_blank(F.col(name)) for name in self.required]),
            True,
        )


DEFAULT_CLEANING_RULES = CleaningRules()


def infer_catalog_schema(spark: SparkSession, source: str) -> str:
    """Infer the schema from the header of a CSV file or directory, or use ``FILMS_SCHEMA`` if there is no header."""
    return read_header_schema(spark, source) or FILMS_SCHEMA


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read raw records from a CSV file or directory, taking column names from the header."""
    return read_csv(spark, source, infer_catalog_schema(spark, source))


def cleaned(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Drop records that lack required values, apply the fill rules, and add the four numeric columns."""
    valid_df = fill_from_columns(
        blanks_to_null(raw_df.filter(rules.keeps())), rules.fallbacks
    )
    filled_df = valid_df.withColumns(
        {
            name: F.coalesce(name, F.lit(fill_value))
            for name, fill_value in rules.fillers.items()
        }
    )
    return add_numeric_columns(filled_df, NUMERIC_PARSERS)


def cleaning_audit(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return one row with counts of the records dropped and values filled by cleaning."""
    return evaluate_report(raw_df, build_audit_aggregate(rules))


def build_audit_aggregate(rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Build the aggregate expression that ``cleaning_audit`` evaluates over the raw records."""
    is_valid = rules.keeps()
    fill_conditions = {
        name: is_blank(F.col(name)) & ~is_blank(F.col(fallback))
        for name, fallback in rules.fallbacks.items()
    }
    fill_conditions |= {name: is_blank(F.col(name)) for name in rules.fillers}
    counts = F.struct(
        F.count("*").alias("before_rows"),
        F.count_if(is_valid).alias("after_rows"),
        F.count_if(~is_valid).alias("removed_rows"),
        *[
            F.count_if(is_valid & is_filled).alias(f"filled_{name}")
            for name, is_filled in fill_conditions.items()
        ],
    )
    return F.array(counts)


def cast_records(raw_df: DataFrame) -> DataFrame:
    """Convert blanks to null and add the four numeric columns, keeping all records."""
    return add_numeric_columns(blanks_to_null(raw_df), NUMERIC_PARSERS)


def get_rated_records(raw_df: DataFrame) -> DataFrame:
    """Return typed records that have a title and a rating, including NaN ratings."""
    return cast_records(raw_df).filter(
        F.isnotnull("title") & F.isnotnull("rating_score_num")
    )


def get_finite_rated_records(raw_df: DataFrame) -> DataFrame:
    """Return typed records that have a title and a finite rating."""
    return cast_records(raw_df).filter(
        F.isnotnull("title") & is_finite(F.col("rating_score_num"))
    )


def get_records_with_id(raw_df: DataFrame) -> DataFrame:
    """Convert blanks to null and drop records without a ``movie_id``."""
    return blanks_to_null(raw_df).filter(F.isnotnull("movie_id"))


def register_movies_view(raw_df: DataFrame) -> DataFrame:
    """Register the rated catalogue as the ``movies`` temporary view, and return its contents."""
    get_rated_records(raw_df).createOrReplaceTempView(MOVIES_VIEW_NAME)
    return raw_df.sparkSession.sql(f"SELECT * FROM {MOVIES_VIEW_NAME}")
