"""Predict a film's main genre from its titles and summary.

The model is naive Bayes, stored as two tables that can grow with the catalogue: the log prior of each genre, and the
log-likelihood gain of each word for each genre in which it occurs.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.catalog.records import get_records_with_id
from reelpulse.catalog.words import TEXT_COLUMNS, extract_film_words
from reelpulse.functions.cells import null_if_blank
from reelpulse.functions.lists import elements
from reelpulse.models.evaluation import (
    EvaluationResult,
    compare_to_baseline,
    is_held_out,
)
from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import Workspace
from reelpulse.sources.tables import replace_table, ensure_parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMOOTHING = 0.3
# Store logarithms as fixed-point integers so that their sums do not depend on row order.
FIXED_POINT_SCALE = 1_000_000
# Target number of films scored together in one block.
FILMS_PER_BLOCK = 20_000


def learn_genres(raw: DataFrame, output: str) -> EvaluationResult:
    """Train naive Bayes on four fifths of the labelled films, save the ``model``, and store all ``predictions``."""
    with Workspace() as workspace:
        films = workspace.stage(label_films(raw))
        words = ensure_parallelism(
            workspace.stage(extract_film_words(ensure_parallelism(raw), TEXT_COLUMNS))
        )
        train_df = films.filter(F.isnotnull("label") & ~F.col("held_out"))
        if train_df.isEmpty():
            predicted_df, majority_label = (
                films.withColumn("predicted", F.lit(None).cast("string")),
                None,
            )
        else:
            _train(train_df, words, output, workspace)
            predicted_df, majority_label = predict_genres(
                films, words, output
            ), _get_majority_label(_model(films, output, "genres"))
        predictions = replace_table(predicted_df, output, "predictions")
    accuracies = _accuracy(F.col("predicted")), _accuracy(F.lit(majority_label))
    return EvaluationResult(
        predictions,
        compare_to_baseline(predictions.filter("held_out"), "accuracy", *accuracies),
    )


def predict_genres(films: DataFrame, words: DataFrame, output: str) -> DataFrame:
    """Add a ``predicted`` genre to films, using ``words`` from ``extract_film_words`` and the model in ``output``.

    Predicts the most likely genre among those that share a word with the film, falling back to the majority class.
    """
    genres = _model(films, output, "genres")
    n_blocks = max(
        films.count() // FILMS_PER_BLOCK + 1,
        films.sparkSession.sparkContext.defaultParallelism,
    )
    # Shuffle a word's gains once per block of films that contains it, to avoid exploding to a row per film and genre.
    partitioned_df = words.withColumn(
        "block", F.pmod(F.hash("movie_id"), F.lit(n_blocks))
    ).repartition(n_blocks, "word", "block")
    postings = partitioned_df.groupBy("word", "block").agg(
        F.collect_list("movie_id").alias("users")
    )
    known = join_lookup(
        postings, _model(films, output, "words"), ["word"], "films"
    ).select("block", "users", "gains")
    candidates = genres.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    known, candidates = (
        df.repartition(n_blocks, "block").groupBy("block") for df in (known, candidates)
    )
    schema = f"movie_id {dict(words.dtypes)['movie_id']}, predicted string"
    predictions = films.join(
        known.cogroup(candidates).applyInArrow(_predict_block, schema),
        "movie_id",
        "left",
    )
    return predictions.fillna({"predicted": _get_majority_label(genres)})


def label_films(raw: DataFrame) -> DataFrame:
    """Return each film's main genre as ``label``, with a ``held_out`` flag marking the test set."""
    main_genre = null_if_blank(F.trim(elements("genres")[0]))
    films = (
        get_records_with_id(raw)
        .groupBy("movie_id")
        .agg(F.min(main_genre).alias("label"))
    )
    return films.withColumn("held_out", is_held_out("movie_id", "label"))


def _train(
    train_df: DataFrame, words: DataFrame, output: str, workspace: Workspace
) -> None:
    counts = workspace.stage(
        words.join(train_df, "movie_id").groupBy("label", "word").count()
    )
    gain = F.struct(
        "label", _fixed_point_log(1 + F.col("count") / SMOOTHING).alias("gain")
    )
    word_gains = counts.groupBy("word").agg(
        F.sum("count").alias("films"), F.collect_list(gain).alias("gains")
    )
    vocab_size = replace_table(word_gains, output, "model/words").count()

    word_totals = counts.groupBy("label").agg(F.sum("count").alias("words"))
    genres = (
        train_df.groupBy("label")
        .agg(F.count("*").alias("films"))
        .join(word_totals, "label", "left")
    )
    prior = _fixed_point_log(F.col("films")).alias("prior")
    unseen_word = _fixed_point_log(
        SMOOTHING / (F.zeroifnull("words") + SMOOTHING * (vocab_size + 1))
    ).alias("unseen_word")
    replace_table(
        genres.select("label", "films", prior, unseen_word), output, "model/genres"
    )


def _predict_block(known: pa.Table, genres: pa.Table) -> pa.Table:
    """Predict the genre of each film in a block from the posting lists (``users``) and ``gains`` of its known words.

    Genres are scored one at a time in label order, so ties resolve to the smallest label.
    """
    postings, gains = (known[name].combine_chunks() for name in ("users", "gains"))
    genres = genres.sort_by("label")
    labels = genres["label"].combine_chunks()
    films = postings.flatten().dictionary_encode()
    film_indices = films.indices.to_numpy()
    posting_lengths = postings.value_lengths().to_numpy()
    n_words = np.bincount(film_indices)
    posting_ends = np.cumsum(posting_lengths)
    word_indices = gains.value_parent_indices().to_numpy()
    gain_values = gains.flatten().field("gain").to_numpy()
    genre_indices = pc.index_in(gains.flatten().field("label"), labels).to_numpy()
    entries_by_genre = np.split(
        np.argsort(genre_indices, kind="stable"), np.cumsum(np.bincount(genre_indices))
    )

    best_scores = np.full(len(n_words), np.iinfo(np.int64).min)
    best_genres = np.zeros(len(n_words), np.int64)
    for genre_index, (genre, entries) in enumerate(
        zip(genres.to_pylist(), entries_by_genre)
    ):
        words = word_indices[entries]
        counts = posting_lengths[words]
        matched_films = film_indices[
            np.arange(counts.sum())
            + np.repeat(posting_ends[words] - np.cumsum(counts), counts)
        ]
        scores = genre["prior"] + n_words * genre["unseen_word"]
        np.add.at(scores, matched_films, np.repeat(gain_values[entries], counts))
        improved_films = matched_films[(scores > best_scores)[matched_films]]
        best_scores[improved_films], best_genres[improved_films] = (
            scores[improved_films],
            genre_index,
        )
    return pa.table(
        {"movie_id": films.dictionary, "predicted": labels.take(best_genres)}
    )


def _model(films: DataFrame, output: str, table_name: str) -> DataFrame:
    return films.sparkSession.read.parquet(f"{output}/model/{table_name}")


def _get_majority_label(genres: DataFrame) -> str:
    return genres.orderBy(F.desc("films"), "label").first().label


def _fixed_point_log(value: Column) -> Column:
    return F.round(F.log(value) * FIXED_POINT_SCALE).cast("bigint")


def _accuracy(prediction: Column) -> Column:
    return F.avg((prediction == F.col("label")).cast("double"))
