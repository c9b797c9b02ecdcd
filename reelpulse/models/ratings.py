"""Predict a film's rating from its genres, countries, directors, release decade and audience size.

A ridge regression on hashed tags from all of a film's records gives the base prediction. Director cardinality grows
with the catalogue, so director effects are stored in a table: each director's smoothed mean residual from that base.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.catalog.records import get_records_with_id, cast_records
from reelpulse.functions.lists import names
from reelpulse.functions.numbers import finite_or_null
from reelpulse.models.evaluation import (
    EvaluationResult,
    compare_to_baseline,
    is_held_out,
)
from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import stage
from reelpulse.sources.tables import replace_table

# Small enough to solve the regression in one pass. Each tag is hashed twice, so tags that collide in one bucket
# remain distinguishable.
TAG_BUCKETS = 1024
# Shrinkage prior: the effect of a tag or director seen in about this many films is shrunk by half.
PRIOR_FILMS = 3.0
# Ratings are quantised to binary fractions for training, so floating-point sums do not depend on row order.
RATING_QUANTISATION_SCALE = 1024


def learn_ratings(raw: DataFrame, output: str) -> EvaluationResult:
    """Train on 80% of the rated films, save ``model`` and ``directors``, and write ``predictions`` for all films."""
    films = stage(build_film_features(raw))
    credits = stage(extract_film_credits(raw))
    train_df = films.filter(F.isnotnull("actual") & ~F.col("held_out")).withColumn(
        "label", _quantise_rating(F.col("actual"))
    )
    train_count, mean_rating = train_df.agg(F.count("*"), F.avg("actual")).first()
    if train_count:
        _train(train_df, credits, train_count, output)
        predicted = predict_ratings(films, credits, output)
    else:
        predicted = films.withColumn("predicted", F.lit(None).cast("double"))
    predictions = replace_table(
        predicted.select("movie_id", "actual", "held_out", "predicted"),
        output,
        "predictions",
    )
    report = compare_to_baseline(
        predictions.filter("held_out"),
        "rmse",
        _rmse(F.col("predicted")),
        _rmse(F.lit(mean_rating)),
    )
    return EvaluationResult(predictions, report)


def predict_ratings(films: DataFrame, credits: DataFrame, output: str) -> DataFrame:
    """Add a ``predicted`` rating to each film using the model saved in ``output``.

    ``films`` comes from ``build_film_features`` and ``credits`` from ``extract_film_credits``.
    """
    directors = films.sparkSession.read.parquet(f"{output}/directors")
    matched_effects = join_lookup(credits, directors, ["director"], "films").select(
        "movie_id", "effect"
    )
    mean_effect = (F.sum("effect") / F.count("director")).alias("effect")
    film_effects = (
        matched_effects.unionByName(credits, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(mean_effect)
    )
    scored = (
        PipelineModel.load(f"{output}/model")
        .transform(films)
        .join(film_effects, "movie_id", "left")
    )
    rating = F.col("prediction") + F.coalesce("effect", F.lit(0.0))
    return scored.select(
        *films.columns,
        F.least(F.greatest(rating, F.lit(0.0)), F.lit(10.0)).alias("predicted"),
    )


def build_film_features(raw: DataFrame) -> DataFrame:
    """Return each film's mean rating, holdout flag and hashed ``tags`` from all of its records.

    The fixed hash range bounds the row size even when many records share an id.
    """
    records = cast_records(raw).filter(F.isnotnull("movie_id"))
    films = records.groupBy("movie_id").agg(
        F.avg(finite_or_null(F.col("rating_score_num"))).alias("actual")
    )
    tag_hashes = F.array(
        *[F.pmod(F.xxhash64("tag", F.lit(salt)), F.lit(1 << 16)) for salt in range(2)]
    )
    hashed_tags = records.select(
        "movie_id", F.explode(_tags()).alias("tag")
    ).withColumn("code", F.explode(tag_hashes))
    tags = hashed_tags.groupBy("movie_id").agg(F.collect_set("code").alias("tags"))
    return films.withColumn("held_out", is_held_out("movie_id", "actual")).join(
        tags, "movie_id"
    )


def extract_film_credits(raw: DataFrame) -> DataFrame:
    """Return the distinct (``movie_id``, ``director``) pairs across all records."""
    return (
        get_records_with_id(raw)
        .select("movie_id", F.explode(names("directors")).alias("director"))
        .distinct()
    )


def _train(
    train_df: DataFrame, credits: DataFrame, train_count: int, output: str
) -> None:
    encoder = HashingTF(inputCol="tags", outputCol="features", numFeatures=TAG_BUCKETS)
    ridge = LinearRegression(
        solver="normal", regParam=2 * PRIOR_FILMS / train_count, standardization=False
    )
    base_model = Pipeline(stages=[encoder, ridge]).fit(train_df)
    base_model.write().overwrite().save(f"{output}/model")

    residual_sum = F.sum(F.col("label") - _quantise_rating(F.col("prediction")))
    effect = _quantise_rating(residual_sum / (F.count("*") + PRIOR_FILMS))
    scored_credits = (
        base_model.transform(train_df)
        .select("movie_id", "label", "prediction")
        .join(credits, "movie_id")
    )
    directors = scored_credits.groupBy("director").agg(
        F.count("*").alias("films"), effect.alias("effect")
    )
    replace_table(directors, output, "directors")


def _quantise_rating(rating: Column) -> Column:
    """Clamp a rating or residual to [-10, 10] and round it to the nearest quantisation step."""
    return (
        F.rint(
            F.least(F.greatest(rating, F.lit(-10.0)), F.lit(10.0))
            * RATING_QUANTISATION_SCALE
        )
        / RATING_QUANTISATION_SCALE
    )


def _tags() -> Column:
    def add_prefix(prefix: str, values: Column) -> Column:
        filled_values = F.coalesce(values.cast("array<string>"), F.array(F.lit("")))
        return F.transform(
            filled_values, lambda value: F.concat_ws(":", F.lit(prefix), value)
        )

    return F.concat(
        add_prefix("main genre", F.slice(names("genres"), 1, 1)),
        add_prefix("genre", names("genres")),
        add_prefix("country", names("countries")),
        add_prefix("decade", F.array(F.floor(F.col("year_num") / 10))),
        add_prefix("raters", F.array(F.floor(F.log2("rating_count_num")))),
        add_prefix("collectors", F.array(F.floor(F.log2("collect_count_num")))),
    )


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(prediction - F.col("actual"), 2)))
