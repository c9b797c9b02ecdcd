"""Standard reports on the rated catalogue: genres, years, popularity and countries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.lists import elements
from reelpulse.functions.numbers import lenient_double
from reelpulse.operators.cleaning import (
    add_numeric_columns,
    blanks_to_null,
    markers_to_null,
)
from reelpulse.operators.ranking import (
    numbered_top_k,
    rank_in_group,
    top_k,
    top_n_per_group,
)
from reelpulse.operators.sorting import Descending

# Inclusive year range for trends, and the minimum number of raters for a reliable rating.
FIRST_YEAR = 1980
LAST_YEAR = 2025
MIN_RATERS = 1000
FILMS_PER_COUNTRY = 3

# Missing-value markers written by spreadsheets and statistics packages.
NA_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

GENRE_SIZE_ORDER = (Descending("movie_count"), "genre")
RATING_ORDER = (
    Descending("rating_score_num"),
    Descending("rating_count_num"),
    "movie_id",
    "title",
)
POPULARITY_ORDER = (Descending("rating_count_num"), "movie_id", "title")


@dataclass(frozen=True)
class ReportSettings:
    """Year range for the trend report, and minimum rating count and film limit for the country report."""

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    min_raters: int = MIN_RATERS
    films_per_country: int = FILMS_PER_COUNTRY


DEFAULT_REPORT_SETTINGS = ReportSettings()


def aggregate_film_stats(
    films_df: DataFrame, group_key: str, counted: str = "*"
) -> DataFrame:
    """Count rows (or non-null ``counted`` values) and average the rating and collect count by ``group_key``."""
    return films_df.groupBy(group_key).agg(
        F.count(counted).alias("movie_count"),
        F.avg("rating_score_num").alias("avg_rating"),
        F.avg("collect_count_num").alias("avg_collect_count"),
    )


def explode_list_column(
    films_df: DataFrame, list_column: str, output_column: str
) -> DataFrame:
    """Explode a list column into one row per element, dropping films whose list is null."""
    return films_df.withColumn(output_column, F.explode(elements(list_column)))


def genre_stats(rated_df: DataFrame, counted: str = "*") -> DataFrame:
    """Compute the film count, mean rating and mean collect count per genre. Supports streaming DataFrames."""
    return aggregate_film_stats(
        explode_list_column(rated_df, "genres", "genre"), "genre", counted
    )


def get_largest_genres(raw_df: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` genres by rated record count, including untitled records. Collect counts stay fractional."""
    films_df = add_numeric_columns(
        blanks_to_null(raw_df),
        dict.fromkeys(("rating_score", "collect_count"), lenient_double),
    )
    return top_k(
        genre_stats(films_df.filter(F.isnotnull("rating_score_num"))),
        GENRE_SIZE_ORDER,
        k,
    )


def get_largest_genres_by_id_count(raw_df: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` genres by count of rated records with an id.

    ``NA_VALUES`` and NaN are treated as missing; whitespace is not.
    """
    parsers = dict.fromkeys(
        ("rating_score", "collect_count"),
        lambda text: F.nanvl(lenient_double(text), F.lit(None)),
    )
    normalised_df = markers_to_null(
        raw_df.select("movie_id", "genres", *parsers), NA_VALUES
    )
    films_df = add_numeric_columns(normalised_df, parsers).filter(
        F.isnotnull("rating_score_num")
    )
    return top_k(genre_stats(films_df, counted="movie_id"), GENRE_SIZE_ORDER, k)


def compute_yearly_trend(
    rated_df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the film count, mean rating and mean collect count for each year in the range that has films."""
    return aggregate_film_stats(
        rated_df.filter(F.col("year_num").between(first_year, last_year)), "year_num"
    )


def most_rated(
    rated_df: DataFrame,
    k: int = 10,
    details: tuple[str, ...] = ("year_num", "rating_score_num", "collect_count_num"),
) -> DataFrame:
    """Return the top ``k`` records by rating count, with their rank in ``position``.

    The ``details`` columns are included in the output and used as final tiebreakers.
    """
    sort_order = (*POPULARITY_ORDER, *details)
    output_columns = [
        name
        for name in rated_df.columns
        if name in ("movie_id", "title", "rating_count_num", *details)
    ]
    return numbered_top_k(
        rated_df.filter(F.isnotnull("rating_count_num")).select(*output_columns),
        sort_order,
        k,
    )


def get_top_films_by_country(
    rated_df: DataFrame,
    n: int = FILMS_PER_COUNTRY,
    min_raters: int = MIN_RATERS,
    details: tuple[str, ...] = ("year_num",),
) -> DataFrame:
    """Return the ``n`` top-rated films per country among those with at least ``min_raters`` ratings.

    The ``details`` columns are included in the output and used as final tiebreakers.
    """
    eligible_df = explode_list_column(
        rated_df.filter(F.col("rating_count_num") >= min_raters), "countries", "country"
    )
    top_films_df = top_n_per_group(
        eligible_df, ["country"], (*RATING_ORDER, *details), n, "rank_in_country"
    )
    return top_films_df.select(
        "country",
        "rank_in_country",
        "title",
        *details,
        "rating_score_num",
        "rating_count_num",
    )


def rank_films_by_country(rated_df: DataFrame) -> DataFrame:
    """Rank every film by rating within each of its countries."""
    output_columns = ["movie_id", "title", "rating_score_num", "rating_count_num"]
    exploded_df = explode_list_column(rated_df, "countries", "country").select(
        "country", *output_columns
    )
    ranked_df = rank_in_group(exploded_df, ["country"], RATING_ORDER, "rank_in_country")
    return ranked_df.select("country", "rank_in_country", *output_columns)


def rank_films_by_popularity(rated_df: DataFrame) -> DataFrame:
    """Assign each film a ``position`` by descending rating count, excluding films with a null count."""
    eligible_df = rated_df.filter(F.isnotnull("rating_count_num")).select(
        "movie_id", "title", "rating_count_num"
    )
    return rank_in_group(eligible_df, [], POPULARITY_ORDER, "position").select(
        "position", *eligible_df.columns
    )
