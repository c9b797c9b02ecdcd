"""Catalogue batch jobs. Jobs write named tables to their output directory and overwrite them on reruns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.catalog import records, reports, words
from reelpulse.catalog.records import DEFAULT_CLEANING_RULES, CleaningRules
from reelpulse.catalog.reports import DEFAULT_REPORT_SETTINGS, ReportSettings
from reelpulse.functions.lists import elements
from reelpulse.functions.words import Alphabet
from reelpulse.operators import profiling
from reelpulse.operators.ranking import numbered_top_k
from reelpulse.operators.sorting import Descending
from reelpulse.sources.console import show
from reelpulse.sources.csv_files import read_csv, write_csv
from reelpulse.sources.scratch import stage
from reelpulse.sources.tables import replace_table

LIST_COLUMNS = ("genres", "countries")
PREVIEW_COLUMN_WIDTH = 60
RAW_PREVIEW_ROWS = 5
CLEANED_PREVIEW_ROWS = 10
# The cleaned preview omits the long summary and the string columns that have parsed numeric equivalents.
PREVIEW_EXCLUDED_COLUMNS = ("summary", *records.NUMERIC_PARSERS)


@dataclass(frozen=True)
class CleaningResult:
    """Input and output tables of the cleaning job."""

    raw: DataFrame
    missing_profile: DataFrame
    audit: DataFrame
    numeric_summary: DataFrame
    cleaned: DataFrame

    def show(self) -> None:
        """Print the job's report."""
        column_count = len(self.raw.columns)
        show("Schema", profiling.schema_report(self.raw), column_count)
        show("Raw records", self.raw, RAW_PREVIEW_ROWS, PREVIEW_COLUMN_WIDTH)
        show("Missing values", self.missing_profile, column_count)
        show(
            "Incomplete columns",
            profiling.filter_incomplete_columns(self.missing_profile),
            column_count,
        )
        show("Rows removed and cells filled", self.audit)
        show("Numbers", self.numeric_summary)
        show(
            "Cleaned records",
            self.cleaned.drop(*PREVIEW_EXCLUDED_COLUMNS),
            CLEANED_PREVIEW_ROWS,
            PREVIEW_COLUMN_WIDTH,
        )


@dataclass(frozen=True)
class AnalysisResult:
    """The four reports of the analysis job, each numbered by ``position``."""

    genres: DataFrame
    most_rated: DataFrame
    years: DataFrame
    countries: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four reports into one table with columns report, position, label, title, n, rating and collects."""
        group_columns = [
            F.lit(None).cast("string"),
            "movie_count",
            "avg_rating",
            "avg_collect_count",
        ]
        rating_count = F.col("rating_count_num").cast("bigint")
        collect_count = F.col("collect_count_num").cast("double")
        film_columns = ["title", rating_count, "rating_score_num", collect_count]
        report_dfs = [
            self.genres.select(F.lit("genre"), "position", "genre", *group_columns),
            self.most_rated.select(
                F.lit("most_rated"), "position", "movie_id", *film_columns
            ),
            self.years.select(
                F.lit("year"),
                "position",
                F.col("year_num").cast("string"),
                *group_columns,
            ),
            self.countries.select(
                F.lit("country"), "position", "country", *film_columns
            ),
        ]
        return reduce(DataFrame.union, report_dfs).toDF(
            "report", "position", "label", "title", "n", "rating", "collects"
        )


def clean(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> CleaningResult:
    """Clean the CSV files in ``source``, and write the result with its profile, audit and numeric summary.

    The profile and audit are collected as observed metrics during the write, so the CSV is scanned only once.
    """
    raw_df = records.read_catalog(spark, source)
    profiled_df, get_missing_profile = profiling.observe_report(
        raw_df, profiling.missing_profile_agg(raw_df)
    )
    audited_df, get_audit = profiling.observe_report(
        profiled_df, records.build_audit_aggregate(rules)
    )
    cleaned_df = replace_table(records.cleaned(audited_df, rules), output, "cleaned")
    summary_df = profiling.numeric_summary(cleaned_df, records.NUMERIC_COLUMNS)
    return CleaningResult(
        raw=raw_df,
        missing_profile=replace_table(get_missing_profile(), output, "missing_profile"),
        audit=replace_table(get_audit(), output, "audit"),
        numeric_summary=replace_table(summary_df, output, "numeric_summary"),
        cleaned=cleaned_df,
    )


def analyse(
    spark: SparkSession,
    source: str,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    genres: int = 10,
    films: int = 10,
    years: int = 30,
    country_rows: int = 60,
) -> AnalysisResult:
    """Register the rated CSV records as the ``movies`` view, and build the four reports from it.

    The last four arguments are the reports' row limits. The CSV is parsed once for all four reports.
    """
    movies_df = records.register_movies_view(records.read_catalog(spark, source))
    rated_df = stage(
        movies_df.select("movie_id", "title", *LIST_COLUMNS, *records.NUMERIC_COLUMNS)
    )
    detail_columns = ("collect_count_num", "year_num")
    by_country_df = reports.get_top_films_by_country(
        rated_df, settings.films_per_country, settings.min_raters, detail_columns
    )
    by_year_df = reports.compute_yearly_trend(
        rated_df, settings.first_year, settings.last_year
    )
    return AnalysisResult(
        genres=numbered_top_k(
            reports.genre_stats(rated_df), reports.GENRE_SIZE_ORDER, genres
        ),
        most_rated=reports.most_rated(
            rated_df, films, details=("rating_score_num", *detail_columns)
        ),
        years=numbered_top_k(by_year_df, [Descending("year_num")], years),
        countries=numbered_top_k(
            by_country_df, ["country", "rank_in_country"], country_rows
        ),
    )


def count_words(
    spark: SparkSession,
    source: str,
    k: int | None = 20,
    alphabet: Alphabet = Alphabet.ASCII,
) -> DataFrame:
    """Return the ``k`` most frequent words in the titles and summaries of the CSV files."""
    return words.get_top_words(records.read_catalog(spark, source), k, alphabet)


def top_genres(spark: SparkSession, source: str, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` genres in the CSV files by descending film count."""
    return reports.get_largest_genres(records.read_catalog(spark, source), k)


def infer_types(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Infer column types from all CSV values, write the ``typed`` table, and return the type profile."""
    raw_df = records.read_catalog(spark, source)
    type_profile_df = replace_table(profiling.profile_types(raw_df), output, "schema")
    replace_table(
        profiling.with_inferred_types(raw_df, type_profile_df), output, "typed"
    )
    return type_profile_df


def export_csv(raw: DataFrame, output: str) -> DataFrame:
    """Write the catalogue to the ``csv`` directory in the other jobs' input format, and read it back."""
    return read_csv(raw.sparkSession, write_csv(raw, output, "csv"), raw.schema.toDDL())


def save_popularity_chart(raw: DataFrame, output: str) -> DataFrame:
    """Write the ``chart`` table so that its files, read in filename order, are globally sorted by position."""
    chart_df = reports.rank_films_by_popularity(records.get_rated_records(raw))
    return replace_table(chart_df.orderBy("position"), output, "chart")


def save_list_tables(raw: DataFrame, output: str) -> DataFrame:
    """Write a bridge table for each list column, one row per element, and return their union labelled by ``field``."""
    films_df = records.get_records_with_id(raw)
    bridge_dfs = []
    for field in LIST_COLUMNS:
        bridge_df = films_df.select(
            "movie_id", F.posexplode(elements(field)).alias("position", "element")
        )
        stored_df = replace_table(
            bridge_df.withColumn("position", F.col("position") + 1), output, field
        )
        bridge_dfs.append(stored_df.select(F.lit(field).alias("field"), "*"))
    return reduce(DataFrame.union, bridge_dfs)
