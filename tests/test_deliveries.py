"""Tests for incremental catalog loads with replayed, out-of-order and interrupted deliveries."""

from __future__ import annotations

import pytest

from reelpulse.catalog import deliveries, refresh
from reelpulse.catalog.records import CleaningRules
from reelpulse.catalog.reports import ReportSettings
from reelpulse.session import setting
from reelpulse.sources.files import SharedPath
from reelpulse.sources.inbox import land_deliveries
from reelpulse.sources.scratch import stage
from reelpulse.sources.tables import FILMS_SCHEMA
from tests.support import (
    assert_same_rows,
    make_csv_text,
    make_film_row,
    create_df,
    stopping_before_publishing,
)


def land(spark, inbox, files: dict[int, list[tuple]]) -> str:
    contents = [(file_id, make_csv_text(records)) for file_id, records in files.items()]
    land_deliveries(
        create_df(spark, contents, "file_id bigint, content string"), str(inbox)
    )
    return str(inbox)


def test_validated_load_processes_each_file_exactly_once(spark, tmp_path):
    output = str(tmp_path / "out")
    first_batch = {
        5: [
            make_film_row("1"),
            make_film_row("2", directors=" ", year="n.d."),
            make_film_row("3", year="1e3"),
            ("4", "Too short"),
        ],
        9: [],
    }
    inbox = land(spark, tmp_path / "in", first_batch)
    expected_audit_rows = [(5, 4, 1, 1, 1, 1), (9, 0, 0, 0, 0, 0)]
    assert_same_rows(
        deliveries.load_validated(spark, inbox, output), expected_audit_rows
    )

    land(spark, inbox, {2: [make_film_row("5", rating_score="NaN")]})
    with stopping_before_publishing():
        deliveries.load_validated(spark, inbox, output)
    land(spark, inbox, first_batch | {12: [make_film_row("1")]})
    for _ in range(2):
        audit_df = deliveries.load_validated(spark, inbox, output)
        assert_same_rows(
            audit_df, [*expected_audit_rows, (2, 1, 1, 0, 0, 0), (12, 1, 1, 0, 0, 0)]
        )

    catalog_df = spark.read.parquet(f"{output}/catalog")
    assert_same_rows(
        catalog_df.select("file_id", "movie_id"), [(5, "1"), (2, "5"), (12, "1")]
    )
    assert dict(catalog_df.dtypes)["year_num"] == "int"
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(
        "file_id", "movie_id", "verdict"
    )
    assert_same_rows(
        quarantined_df,
        [(5, "2", "no_director"), (5, "3", "bad_number"), (5, "4", "bad_shape")],
    )


def test_merge_is_atomic_and_keeps_latest_record_regardless_of_load_order(
    spark, tmp_path
):
    def read_catalog():
        return deliveries.read_latest(spark, output).select(
            "movie_id", "year", "file_id"
        )

    output = str(tmp_path / "out")
    older_inbox = land(
        spark,
        tmp_path / "older",
        {1: [make_film_row("a", year="2001"), make_film_row("b", year="2001")]},
    )
    newer_inbox = land(
        spark,
        tmp_path / "newer",
        {
            2: [
                make_film_row("a"),
                make_film_row("c"),
                make_film_row("c", year="2002"),
                make_film_row(" "),
                make_film_row(" "),
            ]
        },
    )
    deliveries.start_catalog(
        create_df(
            spark,
            [make_film_row("a", year="2000"), make_film_row("z"), make_film_row(None)],
            FILMS_SCHEMA,
        ),
        output,
    )
    with stopping_before_publishing():
        deliveries.merge_deliveries(spark, newer_inbox, output)
    assert_same_rows(read_catalog(), [("a", "2000", None), ("z", None, None)])

    for inbox in (newer_inbox, older_inbox, newer_inbox):
        deliveries.merge_deliveries(spark, inbox, output)
    assert_same_rows(
        read_catalog(),
        [("a", None, 2), ("b", "2001", 1), ("c", "2002", 2), ("z", None, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/unidentified").select("file_id"),
        [(None,), (2,), (2,)],
    )


def test_merge_rejects_file_without_delivery_id(spark, tmp_path):
    (tmp_path / "films.csv").write_text(make_csv_text([make_film_row("a")]))
    with pytest.raises(ValueError, match="file_id="):
        deliveries.merge_deliveries(spark, str(tmp_path), str(tmp_path / "_out"))


@pytest.mark.parametrize(
    "job", [deliveries.load_validated, deliveries.merge_deliveries]
)
def test_file_listing_skips_processed_and_incomplete_batches(spark, tmp_path, job):
    inbox = tmp_path / "in"
    output = str(tmp_path / "out")
    job(spark, land(spark, inbox, {1: [make_film_row("a")]}), output)
    # This file has no file_id, so the load would fail if it listed the processed batch again.
    (next(inbox.iterdir()) / "stray.csv").write_text(
        make_csv_text([make_film_row("x")])
    )
    (inbox / "unfinished" / "file_id=3").mkdir(parents=True)
    (inbox / "unfinished" / "file_id=3" / "films.csv").write_text(
        make_csv_text([make_film_row("c")])
    )
    job(spark, land(spark, inbox, {2: [make_film_row("b")]}), output)

    def read_catalog():
        is_validated = job is deliveries.load_validated
        catalog_df = (
            spark.read.parquet(f"{output}/catalog")
            if is_validated
            else deliveries.read_latest(spark, output)
        )
        return catalog_df.select("movie_id", "file_id")

    assert_same_rows(read_catalog(), [("a", 1), ("b", 2)])
    job(spark, str(inbox / "unfinished"), output)
    assert_same_rows(read_catalog(), [("a", 1), ("b", 2), ("c", 3)])


def test_refresh_drops_superseded_records_and_preserves_reports_when_interrupted(
    spark, tmp_path
):
    def land_and_refresh(files: dict[int, list[tuple]]) -> None:
        refresh.refresh(
            spark, land(spark, tmp_path / "in", files), output, settings, rules
        )

    output = str(tmp_path / "out")
    settings = ReportSettings(1950, 1960, 5, 1)
    rules = CleaningRules(["year"], fillers={"summary": "none"})
    original_film = make_film_row(
        "a", genres="war", year="1950", countries="X", rating_count="5"
    )
    deliveries.start_catalog(create_df(spark, [original_film], FILMS_SCHEMA), output)
    land_and_refresh(
        {
            1: [
                make_film_row(
                    "b",
                    rating_score="8",
                    countries="X",
                    rating_count="4",
                    collect_count="2",
                )
            ]
        }
    )
    film_b_stats = ("b", 4, 8.0, 2.0)
    initial_reports = [
        ("genre", "war", 1, None, 1, 7.0, None),
        ("year", "1950", 1, None, 1, 7.0, None),
    ]
    initial_reports += [
        ("country", "X", 1, "a", 5, 7.0, None),
        ("most_rated", "", 1, "a", 5, 7.0, None),
        ("most_rated", "", 2, *film_b_stats),
    ]
    with stopping_before_publishing():
        land_and_refresh({2: [make_film_row("a", genres="sea", year="1961")]})
    assert_same_rows(refresh.read_reports(spark, output), initial_reports)

    land_and_refresh({})
    assert_same_rows(
        refresh.read_reports(spark, output),
        [("genre", "sea", 1, None, 1, 7.0, None), ("most_rated", "", 1, *film_b_stats)],
    )
    assert_same_rows(
        refresh.read_cleaned(spark, output).select("movie_id", "year_num", "summary"),
        [("a", 1961, "none")],
    )


def test_small_deliveries_write_one_file_each_with_bounded_partition_count(
    spark, tmp_path, monkeypatch
):
    def stage_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return stage(df)

    partition_counts = []
    output = str(tmp_path / "out")
    monkeypatch.setattr(deliveries, "stage", stage_spy)
    inbox = land(
        spark,
        tmp_path / "in",
        {file_id: [make_film_row(str(file_id))] for file_id in range(300)},
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        deliveries.merge_deliveries(spark, inbox, output)
    catalog_df = deliveries.read_latest(spark, output).select("movie_id", "file_id")
    assert_same_rows(catalog_df, [(str(file_id), file_id) for file_id in range(300)])
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism + 1
    assert len(list((tmp_path / "in").glob("*/file_id=*/*"))) == 300


def test_landed_files_match_on_mounted_and_unmounted_storage(
    spark, tmp_path, monkeypatch
):
    def land_and_read_files(inbox) -> dict[str, bytes]:
        land_deliveries(
            create_df(spark, contents, "file_id bigint, content string"), str(inbox)
        )
        assert len(list(inbox.glob("*/_SUCCESS"))) == 1
        return {
            file.parent.name: file.read_bytes() for file in inbox.glob("*/*/part-*")
        }

    contents = [
        (-3, make_csv_text([make_film_row("1", summary='山间\n"quoted"')], "\r\n")),
        (0, ""),
        (7, "no line end"),
        (8, None),
    ]
    mounted_files = land_and_read_files(tmp_path / "a mount")
    monkeypatch.setattr(SharedPath, "mounted", lambda path: None)
    assert mounted_files == land_and_read_files(tmp_path / "store") and len(
        mounted_files
    ) == len(contents)
