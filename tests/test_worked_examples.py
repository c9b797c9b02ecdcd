"""Test queries on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date
from math import log

import pyarrow.parquet as pq
import pytest

from reelpulse.plans.index import all_queries
from reelpulse.sources.tables import SCHEMAS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_film_row,
    make_message_row,
    make_payload,
    make_reading_row,
    make_visit_row,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list[tuple]):
        for table, rows in tables.items():
            pq.write_table(
                create_arrow_table(rows, SCHEMAS[table]), tmp_path / f"{table}.parquet"
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_genre_trend_uses_calendar_year_window_and_null_change_for_first_year(run):
    film_values = [
        ("1979", "1", "a"),
        ("1980", "4", "a/a"),
        ("1981.9", "7", "a"),
        ("1985", "9", "a/"),
        ("1985", "NaN", "a"),
    ]
    films = [
        make_film_row("1", year=year, rating_score=rating, genres=genres)
        for year, rating, genres in film_values
    ]
    expected = [
        ("a", 1980, 2, 4.0, None, 4.0),
        ("a", 1981, 1, 7.0, -1, 5.0),
        ("a", 1985, 1, 9.0, 1, 8.0),
        ("", 1985, 1, 9.0, 1, 9.0),
    ]
    assert_same_rows(run("genre_year_trend", films=films), expected)


def test_subtotals_do_not_double_count_films(run):
    films = [
        make_film_row("1", genres="a/b/a", countries="X/Y", rating_score="6"),
        make_film_row("2", genres="a", countries="X", rating_score="8"),
        make_film_row("3", genres="a", countries=" "),
    ]
    genre_country_totals = [
        ("both", "a", "X", 2, 7.0),
        ("both", "a", "Y", 1, 6.0),
        ("both", "b", "X", 1, 6.0),
        ("both", "b", "Y", 1, 6.0),
    ]
    genre_totals = [("genre", "a", "*", 2, 7.0), ("genre", "b", "*", 1, 6.0)]
    country_totals = [("country", "*", "X", 2, 7.0), ("country", "*", "Y", 1, 6.0)]
    assert_same_rows(
        run("genre_country_totals", films=films),
        [
            *genre_country_totals,
            *genre_totals,
            *country_totals,
            ("all", "*", "*", 2, 7.0),
        ],
    )


def test_genre_pairs_ignore_order_and_duplicates_within_a_list(run):
    film_values = [("b/a/b", "6"), ("a/b/", "8"), ("a", "1"), ("c", "1"), (None, "1")]
    films = [
        make_film_row("1", genres=genres, rating_score=rating)
        for genres, rating in film_values
    ]
    expected = [
        ("a", "b", 2, 7.0, 4 / 3),
        ("", "a", 1, 8.0, 4 / 3),
        ("", "b", 1, 8.0, 2.0),
    ]
    assert_same_rows(run("genre_pairs", films=films), expected)


def test_weighted_scores_shrink_toward_mean_and_break_ties_by_string_id(run):
    films = [
        make_film_row(
            movie_id, title="T", genres="a/a", rating_score="9", rating_count="1000"
        )
        for movie_id in ("9", "10", None)
    ]
    films += [
        make_film_row("1", rating_score="1", rating_count="5"),
        make_film_row("2", genres="a", rating_count="0"),
    ]
    expected = [
        ("a", 1, "10", "T", 8.0),
        ("a", 2, "9", "T", 8.0),
        ("a", 3, None, "T", 8.0),
    ]
    assert_same_rows(run("weighted_genre_top", films=films), expected)


def test_director_best_title_is_ranked_by_rating_then_rating_count_then_title(run):
    films = [
        make_film_row("1", title="A", directors=" Ann / Ann//Bo", rating_score="9"),
        make_film_row("2", title="C", rating_score="9", rating_count="3", year="2001"),
        make_film_row("3", title="B", rating_score="9", rating_count="3", year="1999"),
        make_film_row("4", title="D", rating_score="5", rating_count="90", year="n.d."),
        make_film_row("5", title=" ", rating_score="10"),
    ]
    expected = [
        ("Ann", 4, 8.0, 1999, 2001, 96, "B"),
        ("Bo", 1, 9.0, None, None, None, "A"),
    ]
    assert_same_rows(run("director_stats", films=films), expected)


def test_duplicate_movie_ids_compares_strings_and_treats_blank_as_null(run):
    films = [
        make_film_row("17"),
        make_film_row("17", year=" "),
        make_film_row("017"),
        make_film_row(None),
        make_film_row(None),
    ]
    films += [
        make_film_row("2"),
        make_film_row("2"),
        make_film_row("2", rating_score="7", summary="s"),
    ]
    assert_same_rows(
        run("duplicate_movie_ids", films=films),
        [("17", 2, 1, ""), ("2", 3, 2, "rating_score,summary")],
    )


def test_change_report_compares_against_most_recent_prior_source(run):
    header = SCHEMAS["films"].replace(" string", "").replace(" ", "")
    files = [
        (
            7,
            timestamp_at(0),
            f"{header}\na,T,,,7.0,,,,,Ann,\nb,U,,,,,,,,,\nb,,,,,,,,,,",
        ),
        (3, timestamp_at(9), f"{header}\na,T,,2001,,,,,,Ann,\nb,U, ,,,,,,,,\n"),
    ]
    changed = "changed", "year,rating_score"
    expected = [
        (3, "a", *changed),
        (3, "b", "new", ""),
        (7, "a", *changed),
        (7, "b", "same", ""),
    ]
    assert_same_rows(
        run(
            "catalog_change_report",
            films=[make_film_row("a", title="T")],
            film_files=files,
        ),
        expected,
    )


def test_cast_audit_distinguishes_failed_casts_from_truncation(run):
    raw_values = [
        ("1994.7", "NaN", "1e3"),
        ("1994.0", "7,5", "3000000000"),
        (" ", "7.5", "3000000000"),
        ("x", "bad", ".5"),
    ]
    films = [
        make_film_row("1", year=year, rating_score=rating, rating_count=rating_count)
        for year, rating, rating_count in raw_values
    ]
    expected = [
        ("year", 1, 2, 1, 1, "x"),
        ("rating_score", 0, 2, 2, 0, "7,5"),
        ("rating_count", 0, 1, 3, 1, "3000000000"),
        ("collect_count", 4, 0, 0, 0, None),
    ]
    assert_same_rows(run("numeric_cast_audit", films=films), expected)


def test_word_lift_baseline_includes_summaries_without_a_genre(run):
    films = [
        make_film_row("1", genres="a/a", summary="Sea sea, 山 fog"),
        make_film_row("2", summary="fog fog fog war"),
    ]
    expected = [
        ("a", 1, "sea", 2, 2.0),
        ("a", 2, "fog", 1, 0.5),
        ("a", 3, "山", 1, 2.0),
    ]
    assert_same_rows(run("genre_top_words", films=films), expected)


def test_keywords_use_all_records_and_exclude_films_without_tokens(run):
    films = [
        make_film_row("1", summary="the sea"),
        make_film_row("1", summary="SEA fog bay"),
        make_film_row("2", summary="the"),
        make_film_row("3", summary="!"),
    ]
    first_film_keywords = [
        ("1", 1, "sea", 2 * log(2)),
        ("1", 2, "bay", log(2)),
        ("1", 3, "fog", log(2)),
        ("1", 4, "the", 0.0),
    ]
    assert_same_rows(
        run("film_keywords", films=films), [*first_film_keywords, ("2", 1, "the", 0.0)]
    )


def test_topic_matches_sensor_id_at_any_level_after_the_second(run):
    sensor_topics = [
        ("a", "edge/sensor/x/a"),
        ("a", "edge/sensor/A"),
        ("sensor", "edge/sensor"),
        (7, "edge/sensor/7"),
    ]
    sensor_topics += [
        ("a", "edge/sensor/A"),
        (None, "edge/sensor/b"),
        ("a", "edge/status/b"),
    ]
    messages = [
        make_message_row(message_id, 0, make_payload(sensor, 1, 0), topic)
        for message_id, (sensor, topic) in enumerate(sensor_topics)
    ]
    expected = [
        ("edge/sensor/A", "a", 2, 1, 4),
        ("edge/sensor", "sensor", 1, 2, 2),
        ("edge/sensor/b", "None", 1, 5, 5),
    ]
    assert_same_rows(run("topic_key_mismatches", sensor_messages=messages), expected)


def test_topic_tree_traffic_includes_topic_and_descendants(run):
    messages = [
        make_message_row(1, 0, b"12", "a"),
        make_message_row(2, 0, b"1", "a/b"),
        make_message_row(3, 0, b"", "a/b"),
        make_message_row(4, 0, b"1234", "a/"),
    ]
    expected = [("a", 1, 3, 4, 7), ("a/b", 2, 1, 2, 1), ("a/", 2, 1, 1, 4)]
    assert_same_rows(run("topic_tree_traffic", sensor_messages=messages), expected)


def test_reconciliation_counts_distinct_reading_keys_in_both_sources(run):
    readings = [
        make_reading_row("a", 1, 0),
        make_reading_row("a", 1, 0),
        make_reading_row("a", 2, 5),
        make_reading_row("b", 1, 0),
    ]
    payloads = [
        make_payload("a", 1, 0),
        make_payload("a", 1, 0, timestamp="2025-03-01T02:00:00+02:00"),
        make_payload("a", 2, 6),
    ]
    payloads += [make_payload("a", 1, 0, edge_node="n2"), make_payload("a", "3", 0)]
    messages = [
        make_message_row(message_id, 9 * SECONDS_PER_DAY, payload)
        for message_id, payload in enumerate(payloads)
    ]
    expected = [
        ("a", "n1", 2, 1, 1, 1, 1),
        ("a", "n2", 0, 0, 0, 1, 0),
        ("b", "n1", 1, 0, 1, 0, 0),
    ]
    assert_same_rows(
        run(
            "delivery_reconciliation",
            sensor_readings=readings,
            sensor_messages=messages,
        ),
        expected,
    )


def test_daily_top_clients_breaks_ties_by_name_and_computes_share_of_all_daily_visits(
    run,
):
    visits = [
        make_visit_row(0, -1, None, "peer"),
        *[make_visit_row(0, 0, "z")] * 9,
        *[
            make_visit_row(0, SECONDS_PER_DAY - 1, client)
            for client in ["", *"abcdefghij"]
        ],
    ]
    tied_rows = [
        (date(2025, 3, 1), rank, client, 1, 5.0)
        for rank, client in enumerate(["", *"abcdefgh"], start=2)
    ]
    expected = [
        (date(2025, 2, 28), 1, "peer", 1, 100.0),
        (date(2025, 3, 1), 1, "z", 9, 45.0),
        *tied_rows,
    ]
    assert_same_rows(run("daily_top_clients", site_visits=visits), expected)


def test_retention_counts_calendar_days_since_the_first_visit(run):
    client_visits = [
        ("x", SECONDS_PER_DAY - 1),
        ("x", SECONDS_PER_DAY),
        ("x", SECONDS_PER_DAY + 5),
        ("y", 0),
        ("y", 3 * SECONDS_PER_DAY),
        ("X", SECONDS_PER_DAY),
    ]
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    expected = [
        (first_day, 0, 2, 2, 1.0),
        (first_day, 1, 1, 2, 0.5),
        (first_day, 3, 1, 2, 0.5),
        (second_day, 0, 1, 1, 1.0),
    ]
    assert_same_rows(
        run(
            "visitor_retention",
            site_visits=[
                make_visit_row(0, offset_seconds, client)
                for client, offset_seconds in client_visits
            ],
        ),
        expected,
    )


def test_burst_ends_at_minute_below_visit_threshold(run):
    visit_offsets = [59] * 20 + [60] * 25 + [120] * 19 + [185] * 20
    visits = [
        *[make_visit_row(0, offset_seconds, "x") for offset_seconds in visit_offsets],
        make_visit_row(0, 120, "y"),
    ]
    assert_same_rows(
        run("visit_bursts", site_visits=visits),
        [
            ("x", timestamp_at(59), timestamp_at(60), 45, 25),
            ("x", timestamp_at(185), timestamp_at(185), 20, 20),
        ],
    )
