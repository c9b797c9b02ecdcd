"""End-to-end tests for each kind of CLI command, checking stdout and written output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reelpulse.cli import build_parser, main
from reelpulse.sources.tables import MESSAGES_SCHEMA, READINGS_SCHEMA, VISITS_SCHEMA
from tests.support import (
    create_arrow_table,
    make_csv_text,
    make_film_row,
    make_message_row,
    make_payload,
    make_reading_row,
    make_visit_row,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    messages = [
        make_message_row(1, 0, make_payload("a", 1, 0)),
        make_message_row(2, 0, make_payload("b", 1, 0), "lab/b"),
    ]
    inputs = {
        "messages": create_arrow_table(messages, MESSAGES_SCHEMA),
        "logs": create_arrow_table([make_reading_row("a", 1, 0)], READINGS_SCHEMA),
        "visits": create_arrow_table([make_visit_row(1, 0, "someone")], VISITS_SCHEMA),
    }
    for name, table in inputs.items():
        (tmp_path / name).mkdir()
        pq.write_table(table, tmp_path / name / "0.parquet")
    pq.write_table(inputs["visits"], tmp_path / "site_visits.parquet")
    (tmp_path / "films.csv").write_bytes(
        make_csv_text(
            [make_film_row("1", genres="Drama", summary="故事 故事")]
        ).encode()
    )

    def run_command(line: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "printed", "stored"),
    [
        ("clean --input @films.csv --output @out", "removed_rows", "cleaned"),
        ("analyse --input @films.csv --save @out", "Drama", "countries"),
        ("count-words --input @films.csv --top 1 --alphabet cjk", "故事", None),
        ("top-genres --input @films.csv", "Drama", None),
        ("infer-types --input @films.csv --output @out", "", "typed"),
        ("list-tables --input @films.csv --output @out", "", "genres"),
        ("learn-ratings --input @films.csv --output @out", "rmse", "predictions"),
        ("export-envelopes --input @messages --output @out", "", "envelopes"),
        ("hourly-stats --input @logs --output @out", "", "hourly/day=2025-03-01"),
        ("delivery-match --logs @logs --input @messages --output @out", "", "verdicts"),
        (
            "visit-counter --input @visits --output @out --files-per-batch 1",
            "",
            "counter",
        ),
        ("query visit_state --input @ --save @out", "someone", "visit_state"),
    ],
)
def test_command(run, tmp_path, line, printed, stored):
    assert printed in run(line)
    assert stored is None or (tmp_path / "out" / stored).is_dir()


def test_ingest_applies_topic_filter_and_show_prints_state(run):
    run("ingest --input @messages --output @out --topic-filter lab/#")
    stdout = run("show state --output @out")
    assert "mqtt:last:b" in stdout and "mqtt:last:a" not in stdout


def test_show_store_prints_ingested_data(run):
    run("ingest --input @messages --output @out")
    stdout = run("show store --output @out")
    assert "mqtt:last:a" in stdout and "mqtt:messages" in stdout


def test_catalog_commands_apply_cli_options(run, tmp_path):
    films = [
        make_film_row(
            movie_id,
            year="1950",
            rating_count="7",
            countries="Atlantis",
            directors=None,
        )
        for movie_id in "12"
    ]
    (tmp_path / "drop" / "file_id=1").mkdir(parents=True)
    (tmp_path / "drop" / "file_id=1" / "films.csv").write_text(make_csv_text(films))
    report_args = "--first-year 1950 --min-raters 7 --films-per-country 1"
    cleaning_args = "--required title --fill genres untold"
    assert "untold" in run(f"clean --input @drop --output @out {cleaning_args}")
    assert "Atlantis" not in run("analyse --input @drop")
    run(f"analyse --input @drop --save @out {report_args}")
    assert [
        pq.read_table(tmp_path / "out" / name).num_rows
        for name in ("years", "countries")
    ] == [1, 1]
    run(f"refresh --input @drop --output @kept {report_args} {cleaning_args}")
    assert "Atlantis" in run("show reports --output @kept") and "untold" in run(
        "show cleaned --output @kept"
    )


def test_job_refuses_to_overwrite_its_input(run):
    with pytest.raises(SystemExit):
        run("export-csv --input @out/csv --output @out")


def test_help_includes_command_descriptions():
    assert "latest message" in build_parser().format_help()
