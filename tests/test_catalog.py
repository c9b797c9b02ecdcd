"""Tests for the catalogue reports against hand-computed results and for the batch job outputs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelpulse.catalog import jobs, records, reports, words
from reelpulse.operators import profiling
from reelpulse.session import setting
from reelpulse.sources.tables import FILM_COLUMNS, FILMS_SCHEMA
from tests import awkward_rows
from tests.support import (
    assert_same_rows,
    make_csv_text,
    make_film_row,
    create_df,
    rows_of,
)

EXAMPLE_RECORDS = [
    (
        "1",
        "Alpha",
        None,
        "1994",
        "9.0",
        "2000",
        "100",
        "Drama/Crime",
        "US/UK",
        "Ann",
        "Hope: hope?",
    ),
    (
        "2",
        "Beta",
        "Beta II",
        "1994.7",
        "8.0",
        "1000",
        "50.5",
        "Drama",
        "US",
        "Bo",
        None,
    ),
    ("3", "  ", "Gamma", "2001", "7.0", "5000", "10", "Drama", "US", "Cy", "山间 故事"),
    ("4", "Delta", "", "1979", "9.0", "3000", None, "Crime/", "US", " ", "café"),
    ("5", "Echo", "Echo", "2025", "unrated", "9000", "70", None, None, "Di", "hope"),
    ("6", "Zeta", None, "2025", "6.0", "999", "30", "Drama/Drama", "UK", "Ed", ""),
    (None, "Eta", None, "n.d.", "5.0", "1500", "20", "Crime", "US", "Flo", None),
]


@pytest.fixture
def raw(spark):
    return create_df(spark, EXAMPLE_RECORDS, FILMS_SCHEMA)


def write_csv_files(directory: Path, *contents: str) -> str:
    directory.mkdir()
    for index, csv_text in enumerate(contents):
        (directory / f"{index}.csv").write_bytes(csv_text.encode())
    return str(directory)


def test_cleaning_drops_invalid_rows_fills_missing_values_and_is_idempotent(raw):
    cleaned_df = records.cleaned(raw)
    by_title = {row.title: row for row in cleaned_df.collect()}
    assert by_title.keys() == {"Alpha", "Beta", None, "Echo", "Zeta", "Eta"}
    assert by_title["Alpha"].original_title == "Alpha"
    assert (by_title["Echo"].genres, by_title["Echo"].rating_score_num) == (
        "未知",
        None,
    )
    assert by_title["Zeta"].summary == "暂无简介"
    assert rows_of(records.cleaning_audit(raw)) == [(7, 6, 1, 3, 3, 1, 1)]
    assert_same_rows(records.cleaned(cleaned_df), rows_of(cleaned_df))


def test_genre_reports_use_different_counting_rules(raw):
    crime = ("Crime", 3, 23 / 3, 60.0)
    empty_genre = ("", 1, 9.0, None)
    assert_same_rows(
        reports.genre_stats(records.get_rated_records(raw)),
        [("Drama", 4, 7.25, 52.5), crime, empty_genre],
    )
    assert_same_rows(
        reports.get_largest_genres(raw), [("Drama", 5, 7.2, 44.1), crime, empty_genre]
    )
    assert_same_rows(
        reports.get_largest_genres_by_id_count(raw),
        [("Drama", 5, 7.2, 44.1), ("Crime", 2, 23 / 3, 60.0), empty_genre],
    )


def test_yearly_trend_popularity_and_country_reports(raw):
    rated_df = records.get_rated_records(raw)
    assert_same_rows(
        reports.compute_yearly_trend(rated_df),
        [(2025, 1, 6.0, 30.0), (1994, 2, 8.5, 75.0)],
    )
    assert [row.title for row in reports.most_rated(rated_df).collect()] == [
        "Delta",
        "Alpha",
        "Eta",
        "Beta",
        "Zeta",
    ]
    top_films_df = reports.get_top_films_by_country(rated_df).select(
        "country", "rank_in_country", "title"
    )
    assert_same_rows(
        top_films_df,
        [("UK", 1, "Alpha"), ("US", 1, "Delta"), ("US", 2, "Alpha"), ("US", 3, "Beta")],
    )


def test_cleaning_job_prints_report_and_overwrites_output(spark, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    jobs.clean(
        spark,
        write_csv_files(
            tmp_path / "first", make_csv_text([make_film_row("9", summary="x" * 61)])
        ),
        output_dir,
    ).show()
    report = capsys.readouterr().out
    assert "x" * 57 + "...|" in report and "x" * 58 not in report
    assert all(
        heading in report
        for heading in ("nullable", "missing_ratio_percent", "removed_rows", "stddev")
    )

    jobs.clean(
        spark,
        write_csv_files(
            tmp_path / "second",
            make_csv_text(EXAMPLE_RECORDS[:2]),
            make_csv_text(EXAMPLE_RECORDS[2:], "\r\n"),
        ),
        output_dir,
    )
    outputs = {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name in ("cleaned", "audit", "missing_profile")
    }
    assert_same_rows(
        outputs["cleaned"],
        rows_of(records.cleaned(create_df(spark, EXAMPLE_RECORDS, FILMS_SCHEMA))),
    )
    assert rows_of(outputs["audit"])[0][:3] == (7, 6, 1)
    assert ("original_title", 7, 4, 57.1429) in rows_of(outputs["missing_profile"])
    assert profiling.filter_incomplete_columns(outputs["missing_profile"]).count() == 8
    rating_stats_df = spark.read.parquet(f"{output_dir}/numeric_summary").select(
        "summary", "rating_score_num"
    )
    assert_same_rows(
        rating_stats_df,
        [("mean", 7.0), ("stddev", 2.5**0.5), ("min", 5.0), ("max", 9.0)],
    )


@pytest.mark.parametrize(
    "files", [[], [make_csv_text([])]], ids=["no files", "no records"]
)
def test_cleaning_empty_input_reports_zero_counts(spark, tmp_path, files):
    result = jobs.clean(
        spark, write_csv_files(tmp_path / "in", *files), str(tmp_path / "out")
    )
    assert rows_of(result.audit) == [(0,) * 7] and result.cleaned.isEmpty()
    assert rows_of(result.missing_profile) == [
        (name, 0, 0, None) for name in FILM_COLUMNS
    ]


def test_jobs_resolve_columns_by_header_and_preserve_extra_columns(
    spark, tmp_path, raw
):
    csv_text = make_csv_text(
        [("extra", *reversed(row)) for row in EXAMPLE_RECORDS],
        header=("poster.url", *reversed(FILM_COLUMNS)),
    )
    source = write_csv_files(tmp_path / "in", csv_text) + "/*.csv"
    assert rows_of(jobs.top_genres(spark, source)) == rows_of(
        reports.get_largest_genres(raw)
    )
    assert (
        jobs.clean(spark, source, str(tmp_path / "out")).cleaned.first()["poster.url"]
        == "extra"
    )


def test_analysis_job_returns_four_reports_and_registers_view(spark, tmp_path):
    analysis = jobs.analyse(
        spark,
        write_csv_files(tmp_path / "in", make_csv_text(EXAMPLE_RECORDS)),
        genres=2,
        country_rows=3,
    )
    assert [report.count() for report in vars(analysis).values()] == [2, 5, 2, 3]
    assert (
        spark.sql("SELECT max(year_num) FROM movies WHERE directors IS NULL").first()[0]
        == 1979
    )


def test_types_are_inferred_from_every_file(spark, tmp_path):
    header = ("id", "score", "note", "void", "huge")
    rows_per_file = [(" 1", "7", "8", " ", "1")], [("+2", "7.5", "n.d.", "", "9" * 20)]
    source = write_csv_files(
        tmp_path / "in", *[make_csv_text(rows, header=header) for rows in rows_per_file]
    )
    type_profile_df = jobs.infer_types(spark, source, str(tmp_path))
    typed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert typed_df.dtypes == list(
        zip(header, ["bigint", "double", "string", "string", "double"])
    )
    assert_same_rows(type_profile_df.select("field", "inferred_type"), typed_df.dtypes)
    assert_same_rows(typed_df, [(1, 7.0, "8", " ", 1.0), (2, 7.5, "n.d.", None, 1e20)])


def test_csv_export_overwrites_output_and_round_trips_except_empty_strings(
    spark, tmp_path, raw
):
    jobs.export_csv(raw, str(tmp_path))
    exported_df = jobs.export_csv(
        create_df(spark, awkward_rows.FILMS, FILMS_SCHEMA), str(tmp_path)
    )
    expected = [tuple(value or None for value in row) for row in awkward_rows.FILMS]
    assert_same_rows(exported_df, expected)
    assert_same_rows(records.read_catalog(spark, str(tmp_path / "csv")), expected)


def test_chart_is_globally_sorted_by_position_across_part_files(spark, tmp_path):
    raw = create_df(
        spark,
        [make_film_row(str(i), rating_count=str(i % 17)) for i in range(200)],
        FILMS_SCHEMA,
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        jobs.save_popularity_chart(raw, str(tmp_path))
    files = sorted((tmp_path / "chart").glob("*.parquet"))
    assert len(files) > 1
    assert [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ] == [*range(1, 201)]


def test_link_tables_are_written_per_list_column_and_overwritten(spark, tmp_path, raw):
    jobs.save_list_tables(raw, str(tmp_path))
    jobs.save_list_tables(
        create_df(
            spark,
            [make_film_row("1", genres="a//a"), make_film_row(" ", countries="b")],
            FILMS_SCHEMA,
        ),
        str(tmp_path),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "genres")),
        [("1", 1, "a"), ("1", 2, ""), ("1", 3, "a")],
    )
    assert spark.read.parquet(str(tmp_path / "countries")).isEmpty()
