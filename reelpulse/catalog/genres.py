"""Genre analytics. All functions expect catalogue records with finite ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.catalog.reports import (
    FIRST_YEAR,
    LAST_YEAR,
    MIN_RATERS,
    explode_list_column,
)
from reelpulse.functions.lists import distinct_elements
from reelpulse.operators.joins import join_lookup
from reelpulse.operators.quantiles import cumulative_histogram, interpolated_quantile
from reelpulse.operators.ranking import top_n_per_group
from reelpulse.operators.sorting import Descending
from reelpulse.sources.scratch import stage

TOTAL_LABEL = "*"
QUARTILES = {
    "min_rating": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_rating": 1.0,
}


def compute_genre_yearly_trend(
    films_df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute film count, its year-over-year change, and annual and five-year rolling mean ratings by genre and year."""
    year = F.col("year_num")
    movie_count = F.col("movie_count")
    yearly_df = (
        explode_list_column(
            films_df.filter(year.between(first_year, last_year)), "genres", "genre"
        )
        .groupBy("genre", "year_num")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("rating_score_num").alias("rating_sum"),
        )
    )
    # After aggregation, each window partition has at most one row per year in the range.
    genre_window = Window.partitionBy("genre").orderBy("year_num")
    previous_year_count = F.coalesce(
        F.sum(movie_count).over(genre_window.rangeBetween(-1, -1)), F.lit(0)
    )
    five_year_window = genre_window.rangeBetween(-4, 0)
    return yearly_df.select(
        "genre",
        "year_num",
        "movie_count",
        (F.col("rating_sum") / movie_count).alias("avg_rating"),
        F.when(year > first_year, movie_count - previous_year_count).alias(
            "count_change"
        ),
        (
            F.sum("rating_sum").over(five_year_window)
            / F.sum(movie_count).over(five_year_window)
        ).alias("avg_rating_5y"),
    )


def compute_genre_country_totals(films_df: DataFrame) -> DataFrame:
    """Aggregate by genre and country, with subtotals and a grand total that count each record once.

    A cube over the exploded lists would count a film once per element. Instead, a null sentinel is appended to each
    list to represent its total.
    """

    def explode_with_total(list_column: str) -> Column:
        return F.explode(
            F.array_append(distinct_elements(list_column), F.lit(None).cast("string"))
        )

    exploded_df = (
        films_df.filter(F.isnotnull("genres") & F.isnotnull("countries"))
        .withColumn("genre", explode_with_total("genres"))
        .select(
            "genre",
            explode_with_total("countries").alias("country"),
            "rating_score_num",
        )
    )
    total_placeholder_df = films_df.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("genre")
    )
    totals_df = (
        exploded_df.unionByName(total_placeholder_df, allowMissingColumns=True)
        .groupBy("genre", "country")
        .agg(
            F.count("rating_score_num").alias("movie_count"),
            F.avg("rating_score_num").alias("avg_rating"),
        )
    )
    grain = (
        F.when(F.isnull("genre") & F.isnull("country"), "all")
        .when(F.isnull("country"), "genre")
        .when(F.isnull("genre"), "country")
        .otherwise("both")
    )
    return totals_df.select(grain.alias("grain"), "*").fillna(
        TOTAL_LABEL, ["genre", "country"]
    )


def compute_genre_cooccurrence(films_df: DataFrame) -> DataFrame:
    """Compute the record count, mean rating and ``lift`` for each pair of co-occurring genres.

    Records are pre-aggregated by genre set, so each distinct set is exploded into pairs only once.
    """
    genre_sets_df = stage(
        films_df.filter(F.isnotnull("genres"))
        .groupBy(F.sort_array(distinct_elements("genres")).alias("genres"))
        .agg(
            F.count("*").alias("records"), F.sum("rating_score_num").alias("rating_sum")
        )
    )
    remaining_genres = F.slice("genres", F.col("place") + 2, F.size("genres"))
    pairs_df = (
        genre_sets_df.select(F.posexplode("genres").alias("place", "genre_a"), "*")
        .withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("records").alias("movie_count"),
            (F.sum("rating_sum") / F.sum("records")).alias("avg_rating"),
        )
    )
    genre_counts_df = (
        genre_sets_df.select(F.explode("genres").alias("genre"), "records")
        .groupBy("genre")
        .sum("records")
    )
    for side in ("a", "b"):
        pairs_df = join_lookup(
            pairs_df,
            genre_counts_df.toDF(f"genre_{side}", f"size_{side}"),
            [f"genre_{side}"],
            f"size_{side}",
        )
    total_records = genre_sets_df.agg(F.sum("records")).first()[0] or 0
    lift = (F.col("movie_count") / F.col("size_a")) * (total_records / F.col("size_b"))
    return pairs_df.select(
        "genre_a", "genre_b", "movie_count", "avg_rating", lift.alias("lift")
    )


def get_top_films_by_weighted_rating(
    films_df: DataFrame, n: int = 10, prior_raters: int = MIN_RATERS
) -> DataFrame:
    """Return the top ``n`` films per genre by Bayesian average, weighting the global mean by ``prior_raters``."""
    rated_df = films_df.filter(F.col("rating_count_num") > 0)
    mean_rating = rated_df.agg(F.avg("rating_score_num")).scalar()
    rating_count = F.col("rating_count_num").cast("double")
    score = (rating_count * F.col("rating_score_num") + prior_raters * mean_rating) / (
        rating_count + prior_raters
    )
    scored_df = rated_df.withColumn("score", score).withColumn(
        "genre", F.explode(distinct_elements("genres"))
    )
    top_films_df = top_n_per_group(
        scored_df,
        ["genre"],
        [Descending("score"), "movie_id", "title"],
        n,
        "rank_in_genre",
    )
    return top_films_df.select("genre", "rank_in_genre", "movie_id", "title", "score")


def compute_rating_quartiles(films_df: DataFrame) -> DataFrame:
    """Compute the exact rating quartiles, minimum and maximum for each genre."""
    histogram_df = cumulative_histogram(
        explode_list_column(films_df, "genres", "genre"), ["genre"], "rating_score_num"
    )
    return histogram_df.groupBy("genre").agg(
        F.sum("copies").alias("movie_count"),
        *[
            interpolated_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
    )
