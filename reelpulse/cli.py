"""Run the library's jobs and queries from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelpulse.catalog import deliveries, refresh
from reelpulse.catalog import jobs as catalog_jobs
from reelpulse.catalog.records import (
    FILL_VALUES,
    REQUIRED_COLUMNS,
    CleaningRules,
    read_catalog,
)
from reelpulse.catalog.reports import DEFAULT_REPORT_SETTINGS, ReportSettings
from reelpulse.functions.words import Alphabet
from reelpulse.models.genres import learn_genres
from reelpulse.models.ratings import learn_ratings
from reelpulse.plans.index import all_queries
from reelpulse.session import build_session
from reelpulse.sources.console import show
from reelpulse.sources.tables import MESSAGES_SCHEMA, READINGS_SCHEMA, replace_table
from reelpulse.streaming import catalog, messages, readings, visits
from reelpulse.streaming.runner import TriggerConfig
from reelpulse.telemetry import jobs as telemetry_jobs
from reelpulse.telemetry.messages import SENSOR_TOPICS, filter_by_topic

# Commands, grouped by job input type.
FOLDER_JOBS = {
    "infer-types": catalog_jobs.infer_types,
    "load-deliveries": deliveries.load_validated,
    "merge-deliveries": deliveries.merge_deliveries,
}
CATALOG_JOBS = {
    "start-catalog": deliveries.start_catalog,
    "export-csv": catalog_jobs.export_csv,
    "popularity-chart": catalog_jobs.save_popularity_chart,
    "list-tables": catalog_jobs.save_list_tables,
}
MODEL_JOBS = {"learn-ratings": learn_ratings, "learn-genres": learn_genres}
MESSAGE_JOBS = {
    "export-envelopes": telemetry_jobs.export_envelopes,
    "load-readings": telemetry_jobs.load_readings,
    "merge-sensor-state": telemetry_jobs.merge_sensor_state,
}
MESSAGE_STREAMS = {
    "ingest": messages.ingest,
    "recent-messages": messages.keep_recent,
    "message-log": messages.keep_log,
    "sensor-windows": readings.keep_windows,
    "unique-readings": readings.keep_unique,
    "range-alerts": readings.raise_alerts,
}
OTHER_STREAMS = {
    "visit-counter": visits.keep_counter,
    "visit-replies": visits.keep_replies,
    "visit-sessions": visits.keep_sessions,
    "visit-rate": visits.keep_rate,
    "genre-report": catalog.keep_genre_stats,
}
# Readers for the tables maintained by incremental jobs.
READERS = {
    "latest": deliveries.read_latest,
    "cleaned": refresh.read_cleaned,
    "reports": refresh.read_reports,
    "sensors": telemetry_jobs.read_sensor_state,
    "state": messages.read_state,
    "recent": messages.read_recent,
    "store": messages.read_store,
    "log": messages.read_log,
    "windows": readings.read_windows,
    "readings": readings.read_unique,
    "verdicts": readings.read_verdicts,
    "alerts": readings.read_alerts,
    "counter": visits.read_counter,
    "replies": visits.read_replies,
    "sessions": visits.read_sessions,
    "rate": visits.read_rate,
    "genres": catalog.read_genre_stats,
}

OPTIONS = {
    "input": {"required": True, "help": "the file or folder to read"},
    "output": {"required": True, "help": "the folder for the job's tables"},
    "logs": {"required": True, "help": "the folder in which the publishers' logs land"},
    "save": {"help": "a folder in which to store the result as Parquet"},
    "top": {"type": int, "help": "how many rows the report has (default: %(default)s)"},
    "alphabet": {
        "choices": [alphabet.name.lower() for alphabet in Alphabet],
        "default": "ascii",
    },
    "first-year": {
        "type": int,
        "help": "the first year of the trend (default: %(default)s)",
    },
    "last-year": {
        "type": int,
        "help": "the last year of the trend (default: %(default)s)",
    },
    "min-raters": {
        "type": int,
        "help": "the raters that a country's best films need (default: %(default)s)",
    },
    "films-per-country": {
        "type": int,
        "help": "how many films are listed for a country (default: %(default)s)",
    },
    "required": {
        "nargs": "*",
        "default": REQUIRED_COLUMNS,
        "metavar": "COLUMN",
        "help": "the cells that a record must have",
    },
    "fill": {
        "nargs": 2,
        "action": "append",
        "metavar": ("COLUMN", "TEXT"),
        "help": "replaces the usual fillers",
    },
    "topic-filter": {
        "default": SENSOR_TOPICS,
        "help": "the MQTT filter to subscribe to (default: %(default)s)",
    },
    "interval": {
        "help": "keep running, with a batch this often, such as '10 seconds'; else stop when caught up"
    },
    "files-per-batch": {"type": int, "help": "the most files that one batch takes"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    option_values = vars(options)
    for source_option, target_option in (
        ("input", "output"),
        ("input", "save"),
        ("output", "save"),
    ):
        if _is_within_folder(
            option_values.get(source_option), option_values.get(target_option)
        ):
            parser.error(
                f"--{source_option} must lie outside --{target_option}, where tables are replaced"
            )
    spark = SparkSession.getActiveSession() or build_session(
        f"reelpulse {options.command}"
    )
    options.run(spark, options)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using the first line of each job's docstring as its subcommand help."""
    parser = ArgumentParser(prog="reelpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, handler: Callable, *options: str, **defaults: object
    ) -> ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(job=job, run=handler, **defaults)
        return subparser

    path_options = ("input", "output")
    trigger_options = ("interval", "files-per-batch")
    cleaning_options = ("required", "fill")
    report_options = ("first-year", "last-year", "min-raters", "films-per-country")
    add_command(
        "clean", catalog_jobs.clean, _run_clean, *path_options, *cleaning_options
    )
    add_command(
        "analyse",
        catalog_jobs.analyse,
        _run_analyse,
        "input",
        "save",
        *report_options,
        **vars(DEFAULT_REPORT_SETTINGS),
    )
    add_command(
        "refresh",
        refresh.refresh,
        _run_refresh,
        *path_options,
        *report_options,
        *cleaning_options,
        **vars(DEFAULT_REPORT_SETTINGS),
    )
    add_command(
        "count-words",
        catalog_jobs.count_words,
        _run_count_words,
        "input",
        "top",
        "alphabet",
        top=20,
    )
    add_command(
        "top-genres", catalog_jobs.top_genres, _run_top_genres, "input", "top", top=10
    )
    for jobs, handler, options in (
        (FOLDER_JOBS, _run_folder_job, path_options),
        (CATALOG_JOBS, _run_catalog_job, path_options),
        (MODEL_JOBS, _run_model_job, path_options),
        (MESSAGE_JOBS, _run_message_job, (*path_options, "topic-filter")),
        (
            {"hourly-stats": telemetry_jobs.update_hourly_stats},
            _run_log_job,
            path_options,
        ),
        (
            MESSAGE_STREAMS,
            _run_streaming_job,
            (*path_options, "topic-filter", *trigger_options),
        ),
        (
            {"delivery-match": readings.match_deliveries},
            _run_streaming_job,
            ("logs", *path_options, "topic-filter", *trigger_options),
        ),
        (OTHER_STREAMS, _run_streaming_job, (*path_options, *trigger_options)),
    ):
        for name, job in jobs.items():
            add_command(name, job, handler, *options)
    add_command("query", _run_query, _run_query, "input", "save").add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    add_command("show", _run_show, _run_show, "output", "save").add_argument(
        "table", choices=list(READERS)
    )
    return parser


def _run_clean(spark: SparkSession, options: Namespace) -> None:
    catalog_jobs.clean(
        spark, options.input, options.output, _build_cleaning_rules(options)
    ).show()


def _run_analyse(spark: SparkSession, options: Namespace) -> None:
    for name, report_df in vars(
        catalog_jobs.analyse(spark, options.input, _build_report_settings(options))
    ).items():
        _output_result(name, report_df, options)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    refresh.refresh(
        spark,
        options.input,
        options.output,
        _build_report_settings(options),
        _build_cleaning_rules(options),
    )


def _build_report_settings(options: Namespace) -> ReportSettings:
    return ReportSettings(
        options.first_year,
        options.last_year,
        options.min_raters,
        options.films_per_country,
    )


def _build_cleaning_rules(options: Namespace) -> CleaningRules:
    return CleaningRules(options.required, fillers=dict(options.fill or FILL_VALUES))


def _run_count_words(spark: SparkSession, options: Namespace) -> None:
    alphabet = Alphabet[options.alphabet.upper()]
    show(
        "words",
        catalog_jobs.count_words(spark, options.input, options.top, alphabet),
        options.top,
    )


def _run_top_genres(spark: SparkSession, options: Namespace) -> None:
    show(
        "genres",
        catalog_jobs.top_genres(spark, options.input, options.top),
        options.top,
    )


def _run_folder_job(spark: SparkSession, options: Namespace) -> None:
    options.job(spark, options.input, options.output)


def _run_catalog_job(spark: SparkSession, options: Namespace) -> None:
    options.job(read_catalog(spark, options.input), options.output)


def _run_model_job(spark: SparkSession, options: Namespace) -> None:
    show(
        "Model against baseline",
        options.job(read_catalog(spark, options.input), options.output).report,
    )


def _run_message_job(spark: SparkSession, options: Namespace) -> None:
    options.job(
        filter_by_topic(
            spark.read.schema(MESSAGES_SCHEMA).parquet(options.input),
            options.topic_filter,
        ),
        options.output,
    )


def _run_log_job(spark: SparkSession, options: Namespace) -> None:
    options.job(
        spark.read.schema(READINGS_SCHEMA).parquet(options.input), options.output
    )


def _run_streaming_job(spark: SparkSession, options: Namespace) -> None:
    source_paths = (
        [options.logs, options.input] if "logs" in options else [options.input]
    )
    topic_kwargs = (
        {"topic_filter": options.topic_filter} if "topic_filter" in options else {}
    )
    trigger_config = TriggerConfig(options.interval, options.files_per_batch)
    options.job(
        spark, *source_paths, options.output, pace=trigger_config, **topic_kwargs
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _output_result(
        options.name, all_queries()[options.name](spark, options.input), options
    )


def _run_show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a table in an incremental job's output folder."""
    _output_result(
        options.table, READERS[options.table](spark, options.output), options
    )


def _output_result(name: str, result_df: DataFrame, options: Namespace) -> None:
    show(
        name,
        replace_table(result_df, options.save, name) if options.save else result_df,
    )


def _is_within_folder(path: str | None, folder: str | None) -> bool:
    return bool(path and folder) and f"{path}/".startswith(f"{folder.rstrip('/')}/")
