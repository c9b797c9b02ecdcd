"""Director statistics and co-director graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.lists import names
from reelpulse.operators.centrality import page_rank
from reelpulse.operators.components import connected_components
from reelpulse.operators.sorting import Descending, sort_key


def stats(films_df: DataFrame) -> DataFrame:
    """Compute each director's film count, active years, mean rating, total raters and top-rated title.

    Expects records with finite ratings.
    """
    rating_sort_key = sort_key(
        films_df,
        [Descending("rating_score_num"), Descending("rating_count_num"), "title"],
    )
    return (
        films_df.withColumn("director", F.explode(names("directors")))
        .groupBy("director")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("rating_score_num").alias("avg_rating"),
            F.min("year_num").alias("first_year"),
            F.max("year_num").alias("last_year"),
            F.sum("rating_count_num").alias("total_raters"),
            F.min_by("title", rating_sort_key).alias("best_title"),
        )
    )


def groups(raw_df: DataFrame) -> DataFrame:
    """Find each director's connected component in the co-director graph, labelled by the name that sorts first."""
    return connected_components(_extract_director_teams(raw_df)).toDF(
        "director", "group_name", "group_size"
    )


def compute_pagerank(
    raw_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for directors with at least one co-director. The scores sum to 1."""
    return page_rank(_extract_director_teams(raw_df), iterations, damping).toDF(
        "director", "partners", "score"
    )


def _extract_director_teams(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(names("directors").alias("members"))
