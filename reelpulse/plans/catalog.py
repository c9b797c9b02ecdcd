"""Queries on the ``films`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.catalog import directors, genres, jobs, records, reports, versions, words
from reelpulse.functions.words import Alphabet
from reelpulse.operators.correlation import compute_correlations
from reelpulse.operators.text import word_counts
from reelpulse.sources.scratch import scratch_path
from reelpulse.sources.tables import read_table, ensure_parallelism


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that have a director, with missing values filled and numeric columns cast."""
    return records.cleaned(_read_films(spark, data_dir))


def rated_catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that have a title and a rating, read through the ``movies`` SQL view."""
    return records.register_movies_view(_read_films(spark, data_dir))


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and report where their records conflict."""
    return versions.find_duplicate_ids(_read_films(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the film count, mean rating and mean collector count per genre."""
    return reports.genre_stats(records.get_rated_records(_read_films(spark, data_dir)))


def largest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest genres across all rated records, including those without a title."""
    return reports.get_largest_genres(_read_films(spark, data_dir))


def genre_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest genres by count of records with an id, treating N/A markers as missing."""
    return reports.get_largest_genres_by_id_count(_read_films(spark, data_dir))


def most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten records by rating count."""
    return reports.most_rated(records.get_rated_records(_read_films(spark, data_dir)))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the film count, mean rating and mean collector count per year from 1980 to 2025."""
    return reports.compute_yearly_trend(
        records.get_rated_records(_read_films(spark, data_dir))
    )


def country_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated films per country among those with at least 1,000 ratings."""
    return reports.get_top_films_by_country(
        records.get_rated_records(_read_films(spark, data_dir))
    )


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated film within each of its countries."""
    return reports.rank_films_by_country(
        records.get_rated_records(_read_films(spark, data_dir))
    )


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated films by rating count and write them in rank order."""
    return jobs.save_popularity_chart(
        _read_films(spark, data_dir), scratch_path(spark, "popularity")
    )


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV and read it back."""
    return jobs.export_csv(_read_films(spark, data_dir), scratch_path(spark, "export"))


def catalog_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the film-genre and film-country bridge tables."""
    return jobs.save_list_tables(
        _read_films(spark, data_dir), scratch_path(spark, "links")
    )


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly film count and rating trend per genre."""
    return genres.compute_genre_yearly_trend(
        records.get_finite_rated_records(_read_films(spark, data_dir))
    )


def genre_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by genre and country, with totals that do not double-count records."""
    return genres.compute_genre_country_totals(
        records.get_finite_rated_records(_read_films(spark, data_dir))
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for genre pairs."""
    return genres.compute_genre_cooccurrence(
        records.get_finite_rated_records(_read_films(spark, data_dir))
    )


def weighted_genre_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films per genre, weighting each film's rating by its rating count."""
    return genres.get_top_films_by_weighted_rating(
        records.get_finite_rated_records(_read_films(spark, data_dir))
    )


def genre_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and range of ratings per genre."""
    return genres.compute_rating_quartiles(
        records.get_finite_rated_records(_read_films(spark, data_dir))
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the cleaned catalog's four numeric columns."""
    cleaned_df = records.cleaned(_read_films(spark, data_dir))
    numeric_df = cleaned_df.select(
        *[F.col(f"{name}_num").alias(name) for name in records.NUMERIC_PARSERS]
    )
    return compute_correlations(numeric_df, numeric_df.columns)


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each director's films."""
    return directors.stats(
        records.get_finite_rated_records(_read_films(spark, data_dir))
    )


def director_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-director graph."""
    return directors.groups(_read_films(spark, data_dir))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's PageRank in the co-director graph."""
    return directors.compute_pagerank(_read_films(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent ASCII words in titles and summaries."""
    return words.get_top_words(ensure_parallelism(_read_films(spark, data_dir)))


def word_count_cjk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in titles and summaries, including Chinese words."""
    return word_counts(
        ensure_parallelism(_read_films(spark, data_dir)),
        words.TEXT_COLUMNS,
        Alphabet.CJK,
    )


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog word count on the long texts in the ``documents`` table."""
    return word_counts(
        ensure_parallelism(read_table(spark, data_dir, "documents")),
        ["text"],
        Alphabet.ASCII,
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text, with bounded error."""
    return words.find_frequent_words(ensure_parallelism(_read_films(spark, data_dir)))


def genre_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent summary words per genre, scored by how specific they are to it."""
    return words.genre_top_words(ensure_parallelism(_read_films(spark, data_dir)))


def film_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords from each film's summary."""
    return words.extract_keywords(ensure_parallelism(_read_films(spark, data_dir)))


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")
