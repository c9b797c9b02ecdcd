"""Tests for the models on small synthetic datasets with known structure."""

from __future__ import annotations

import collections
import math
import random

import pytest

from reelpulse.models import climates, faults, forecast, genres, ratings, themes
from reelpulse.sources.tables import FILM_COLUMNS, FILMS_SCHEMA, READINGS_SCHEMA
from tests import awkward_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_film_row,
    create_df,
    measure_max_operator_rows,
    make_reading_row,
    rows_of,
)

SECONDS_PER_HOUR = 3_600
GENRE_VOCABULARIES = {
    genre: [f"{genre}{i}" for i in range(12)] for genre in ("sea", "war", "山间")
}


def make_synthetic_films() -> list[tuple]:
    """Generate films whose rating and summary depend mostly on genre, plus edge-case rows."""
    rng = random.Random(12)
    films = []
    for i in range(450):
        genre_index, genre = rng.choice(list(enumerate(GENRE_VOCABULARIES)))
        summary = " ".join(["the", *rng.choices(GENRE_VOCABULARIES[genre], k=10)])
        rating = f"{4 + 2 * genre_index + rng.gauss(0, 0.3):.1f}"
        films.append(
            make_film_row(
                str(i), genres=f" {genre}/short", rating_score=rating, summary=summary
            )
        )
    return films + awkward_rows.FILMS


def replace_column_value(
    films: list[tuple], movie_ids: set[str], column_name: str, value: str
) -> list[tuple]:
    column_index = FILM_COLUMNS.index(column_name)
    return [
        (
            (*row[:column_index], value, *row[column_index + 1 :])
            if row[0] in movie_ids
            else row
        )
        for row in films
    ]


def test_rating_model_beats_mean_baseline_without_holdout_leakage(spark, tmp_path):
    films = make_synthetic_films()
    result = ratings.learn_ratings(create_df(spark, films, FILMS_SCHEMA), str(tmp_path))
    report = result.report.first()
    predictions = result.predictions.collect()
    assert report.model < 0.4 * report.baseline and 60 < report.tested < 125
    assert len(predictions) == len(
        {row[0] for row in films if (row[0] or "").strip(" ")}
    )
    assert all(
        0 <= row.predicted <= 10 and not (row.held_out and row.actual is None)
        for row in predictions
    )

    perturbed_films = replace_column_value(
        films,
        {row.movie_id for row in predictions if row.held_out},
        "rating_score",
        "0.1",
    )
    retrained_predictions = ratings.learn_ratings(
        create_df(spark, perturbed_films, FILMS_SCHEMA), str(tmp_path)
    ).predictions.collect()
    assert {row.movie_id: row.predicted for row in retrained_predictions} == {
        row.movie_id: row.predicted for row in predictions
    }


def test_genre_model_beats_majority_baseline_without_holdout_leakage(spark, tmp_path):
    films = make_synthetic_films()
    result = genres.learn_genres(create_df(spark, films, FILMS_SCHEMA), str(tmp_path))
    report = result.report.first()
    predictions = result.predictions.collect()
    assert report.model > 0.9 > 0.5 > report.baseline
    assert {row.predicted for row in predictions} <= {
        row.label for row in predictions if not row.held_out
    } - {None}

    perturbed_films = replace_column_value(
        films, {row.movie_id for row in predictions if row.held_out}, "genres", "other"
    )
    retrained_predictions = genres.learn_genres(
        create_df(spark, perturbed_films, FILMS_SCHEMA), str(tmp_path)
    ).predictions.collect()
    assert {row.movie_id: row.predicted for row in retrained_predictions} == {
        row.movie_id: row.predicted for row in predictions
    }


def test_predicts_most_likely_genre_without_word_genre_row_explosion(spark, tmp_path):
    rng = random.Random(15)
    words_by_film = {
        str(i): [f"w{word_id}" for word_id in rng.sample(range(40), 12)]
        for i in range(600)
    }
    films = [
        make_film_row(
            movie_id,
            title=None,
            genres=f"g{int(movie_id) % 30}",
            summary=" ".join(words),
        )
        for movie_id, words in words_by_film.items()
    ]
    genres.learn_genres(create_df(spark, films, FILMS_SCHEMA), str(tmp_path))
    gains_by_word = {
        row.word: dict(row.gains)
        for row in spark.read.parquet(f"{tmp_path}/model/words").collect()
    }
    genre_rows = spark.read.parquet(f"{tmp_path}/model/genres").collect()

    def get_most_likely_genre(words: list[str]) -> str:
        gain_by_genre = {
            genre: sum(gains_by_word[word].get(genre.label, 0) for word in words)
            for genre in genre_rows
        }
        return min(
            (-genre.prior - len(words) * genre.unseen_word - gain, genre.label)
            for genre, gain in gain_by_genre.items()
            if gain
        )[1]

    word_rows = [
        (movie_id, word)
        for movie_id, words in words_by_film.items()
        for word in [*words, "unheard"]
    ]
    movie_ids_df = create_df(
        spark, [(movie_id,) for movie_id in words_by_film], "movie_id string"
    )
    predictions_df = genres.predict_genres(
        movie_ids_df,
        create_df(spark, word_rows, "movie_id string, word string"),
        str(tmp_path),
    )
    assert measure_max_operator_rows(predictions_df) <= 2 * len(word_rows)
    assert_same_rows(
        predictions_df,
        [
            (movie_id, get_most_likely_genre(words))
            for movie_id, words in words_by_film.items()
        ],
    )


@pytest.mark.parametrize(
    ("learn", "known"), [(ratings.learn_ratings, 7.0), (genres.learn_genres, "sea")]
)
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, learn, known):
    unlabeled_film = make_film_row("0", rating_score=None)
    assert rows_of(
        learn(
            create_df(spark, [unlabeled_film], FILMS_SCHEMA), str(tmp_path)
        ).predictions
    ) == [("0", None, False, None)]
    constant_label_films = [
        unlabeled_film,
        *[make_film_row(str(i), genres="sea") for i in range(1, 5)],
    ]
    assert (
        rows_of(
            learn(
                create_df(spark, constant_label_films, FILMS_SCHEMA), str(tmp_path)
            ).predictions.select("predicted")
        )
        == [(known,)] * 5
    )


def test_themes_recover_genre_vocabularies(spark):
    result = themes.discover_themes(
        create_df(spark, make_synthetic_films(), FILMS_SCHEMA), themes=3, words=5
    )
    genre_by_word = {
        word: genre for genre, words in GENRE_VOCABULARIES.items() for word in words
    }
    assert (
        len({(row.theme, genre_by_word[row.word]) for row in result.words.collect()})
        == 3
    )

    mixtures = collections.defaultdict(list)
    for row in result.labelled_mixes().collect():
        mixtures[row.movie_id].append(
            (row.share, genre_by_word[row.typical_words.split()[0]])
        )
    assert (
        all(
            sum(share for share, _ in mixture) == pytest.approx(1)
            for mixture in mixtures.values()
        )
        and "x6" in mixtures
    )
    assert all(
        f" {max(mixtures[row[0]])[1]}/short" == row[7]
        for row in make_synthetic_films()[:450]
    )


def test_themes_are_empty_without_shared_words(spark):
    assert (
        rows_of(
            themes.discover_themes(
                create_df(spark, [make_film_row("1", summary="alone")], FILMS_SCHEMA)
            ).labelled_mixes()
        )
        == []
    )


def test_rare_word_in_shorter_duplicate_record_determines_genre_and_theme(
    spark, tmp_path
):
    filler_summary = " ".join(f"filler{i}" for i in range(21_000))
    films = [
        *make_synthetic_films()[:450],
        *[make_film_row(f"crowded{i}", summary=filler_summary) for i in range(9)],
    ]
    for genre, words in GENRE_VOCABULARIES.items():
        labeled_films = [
            make_film_row(
                f"{genre}{i}", genres=genre, summary=" ".join([*words, f"{genre}x"])
            )
            for i in range(6)
        ]
        films += labeled_films + [
            make_film_row(genre + "?", title="?", summary=summary)
            for summary in ("the " * 50, f"{genre}x")
        ]
    films_df = create_df(spark, films, FILMS_SCHEMA)
    predictions = dict(
        rows_of(
            genres.learn_genres(films_df, str(tmp_path)).predictions.select(
                "movie_id", "predicted"
            )
        )
    )
    mixtures = sorted(
        rows_of(themes.discover_themes(films_df, themes=6).labelled_mixes()),
        key=lambda row: row[2],
    )
    dominant_theme_words = {movie_id: words for movie_id, _, _, words in mixtures}
    for genre in GENRE_VOCABULARIES:
        assert (
            predictions[genre + "?"] == genre
            and dominant_theme_words[genre + "?"].count(genre) >= 9
        )


def test_rare_tag_in_any_duplicate_record_affects_predicted_rating(spark, tmp_path):
    common_countries = [
        "/".join(f"c{group}.{i}" for i in range(30)) for group in range(40)
    ]
    films = [
        make_film_row(str(i), rating_score="5", countries=common_countries[i % 40])
        for i in range(800)
    ]
    films += [
        make_film_row(f"r{i}", rating_score="9", countries="A/Rare") for i in range(12)
    ]
    films += [
        make_film_row(f"a{i}", rating_score="5", countries="A") for i in range(40)
    ]
    films += [
        make_film_row(movie_id, rating_score=None, countries=country)
        for movie_id, country in [("x", "A"), ("y", "A"), ("y", "Rare")]
    ]
    result = ratings.learn_ratings(create_df(spark, films, FILMS_SCHEMA), str(tmp_path))
    predictions = dict(rows_of(result.predictions.select("movie_id", "predicted")))
    assert predictions["y"] > predictions["x"] + 1


def test_climate_clustering_recovers_known_clusters_regardless_of_row_order(spark):
    rng = random.Random(13)
    centroids = [(21, 70), (22, 40), (31, 70), (32, 40)]
    readings = [
        make_reading_row(
            f"{cluster_id} {i}",
            seq,
            0,
            rng.gauss(temperature, 0.3),
            rng.gauss(humidity, 2),
        )
        for cluster_id, (temperature, humidity) in enumerate(centroids)
        for i in range(5 + 20 * cluster_id)
        for seq in range(3)
    ]
    for rows in (
        readings,
        [*reversed(readings), make_reading_row("no humidity", 1, 0, humidity=math.nan)],
    ):
        clusters = climates.cluster_climates(
            create_df(spark, rows, READINGS_SCHEMA)
        ).collect()
        assert len(clusters) == 140 and all(
            row.sensor_id.startswith(f"{row.cluster} ") for row in clusters
        )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_assigns_one_cluster_per_distinct_climate(spark, distinct):
    readings = [
        make_reading_row(str(i), 1, 0, 20.1 + min(i, distinct - 1) ** 3)
        for i in range(200)
    ]
    clusters_df = climates.cluster_climates(
        create_df(spark, readings, READINGS_SCHEMA)
    ).select("avg_temperature", "cluster")
    assert_same_rows(
        clusters_df.distinct(), [(20.1 + i**3, i) for i in range(distinct)]
    )


def make_daily_cycle_readings(
    hours: int, num_sensors: int = 6
) -> dict[tuple[str, int], list]:
    """Generate 15-minute readings that follow a daily sine wave, keyed by (sensor_id, seq)."""
    rng = random.Random(14)
    readings = {}
    for sensor in range(num_sensors):
        for seq in range(4 * hours):
            seasonality = math.sin(2 * math.pi * (seq / 96 + 0.3))
            measurements = (
                rng.gauss(24 + sensor + 2 * seasonality, 0.1),
                rng.gauss(55 - 4 * seasonality, 0.5),
                4 - seq / 999,
            )
            readings[f"s{sensor}", seq] = list(
                make_reading_row(
                    f"s{sensor}", seq, seq * 900, *[round(x, 2) for x in measurements]
                )
            )
    return readings


def test_forecast_beats_naive_baseline_without_lookahead_bias(spark):
    readings = make_daily_cycle_readings(120)
    original_result = forecast.backtest(
        create_df(spark, list(readings.values()), READINGS_SCHEMA)
    )
    report = original_result.report.first()
    assert report.tested == 6 * 48 and report.model < 0.5 * report.baseline

    for (_, seq), row in readings.items():
        row[2] += 3 * (seq >= 4 * 100)
    perturbed_result = forecast.backtest(
        create_df(spark, list(readings.values()), READINGS_SCHEMA)
    )
    before, after = (
        [
            (row[0], row[2], row[5])
            for row in rows_of(result.predictions)
            if row[2] <= timestamp_at(100 * SECONDS_PER_HOUR)
        ]
        for result in (original_result, perturbed_result)
    )
    assert_same_rows(after, before)


def test_forecast_falls_back_to_previous_hour_without_training_history(spark):
    forecasts = forecast.backtest(
        create_df(spark, list(make_daily_cycle_readings(48).values()), READINGS_SCHEMA)
    ).predictions.collect()
    assert len(forecasts) == 6 * 47 and all(
        row.predicted == row.previous for row in forecasts
    )


def test_detects_injected_faults_without_false_positives(spark):
    readings = make_daily_cycle_readings(120)
    readings["s0", 100][2] += 4
    readings["s1", 50][3] = 0.0
    for seq in range(200, 208):
        readings["s2", seq][2] = readings["s2", 200][2] if seq != 203 else None
    for seq in range(300, 360):
        readings["s3", seq][2] += (seq - 300) * 0.05
    duplicated_rows = [*readings.values(), *readings.values()]
    detected_faults = {
        (row[0], row[2], row[3]): row[4:]
        for row in rows_of(
            faults.detect_faults(create_df(spark, duplicated_rows, READINGS_SCHEMA))
        )
    }

    drift = detected_faults.pop(("s3", "temperature", "drift"))
    assert (
        timestamp_at(300 * 900) <= drift[0] <= timestamp_at(320 * 900)
        and drift[1] == timestamp_at(359 * 900)
        and drift[-1]
    )
    assert {
        fault: (row[0], row[2], row[-1]) for fault, row in detected_faults.items()
    } == {
        ("s0", "temperature", "spike"): (timestamp_at(100 * 900), 1, True),
        ("s1", "humidity", "spike"): (timestamp_at(50 * 900), 1, False),
        ("s2", "temperature", "stuck"): (timestamp_at(200 * 900), 7, True),
    }
