"""Command-line interface: ``python -m quern <job> [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quern.learning.scoring import run_scoring
from quern.plans.ratings import queries as ratings_queries
from quern.plans.ratings.dashboard import run_ratings_dashboard
from quern.plans.ratings.report import SEPARATORS, run_ratings_report
from quern.plans.sensors import queries as sensor_queries
from quern.plans.sensors.publish import run_device_publish
from quern.plans.sensors.recorder import SensorHistory
from quern.plans.sensors.wide_log import run_device_to_log
from quern.plans.studies import queries as study_queries
from quern.plans.studies.line_fit import run_line_sweep
from quern.plans.studies.phishing import run_phishing_study
from quern.plans.studies.species import run_species_study
from quern.plans.studies.survival import run_survival_study
from quern.plans.studies.tips import run_big_tip_study
from quern.plans.studies.website_data import convert_arff, run_feature_profile
from quern.plans.votes import queries as vote_queries
from quern.plans.votes.catalog import Catalog
from quern.plans.votes.envelopes import open_total_records
from quern.session import ROCKSDB_STATE_SETTINGS, build_session
from quern.sources.jdbc import JdbcTable
from quern.sources.kafka import KafkaTopic
from quern.sources.tables import read_source, get_table_schema, stream_files
from quern.streaming.ballot import run_ballot, run_live_count
from quern.streaming.job import StreamJob
from quern.streaming.ratings import run_movie_stats
from quern.streaming.scoring import run_tip_scoring
from quern.streaming.sensor_logger import run_sensor_logger
from quern.streaming.sensors import (
    run_cloud_bridge,
    run_device_board,
    run_downsampling,
    run_dust_concentration,
)
from quern.streaming.vote_archive import run_vote_archive
from quern.streaming.vote_counts import (
    OUTPUT_TOPIC_BY_SCOPE,
    run_vote_rate,
    run_vote_tally,
    run_voter_estimate,
)
from quern.streaming.vote_intake import run_vote_intake
from quern.streaming.vote_views import run_city_view, run_totals_view

REPORTS = {
    name: report
    for module in (ratings_queries, vote_queries, sensor_queries, study_queries)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

VOTES_TOPIC = "votes"


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


# argparse settings for each option. Values are passed to the job as keyword arguments of the same name.
OPTIONS = {
    "name": {
        "required": True,
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"required": True, "help": "folder with the input tables or files"},
    "report_dir": {"required": True, "help": "output folder of a ratings report"},
    "csv_path": {"required": True, "help": "headed CSV file or folder"},
    "arff_path": {"required": True, "help": "ARFF file or folder"},
    "source": {
        "required": True,
        "help": "Parquet or .csv input; for a stream, a folder that Parquet files arrive in",
    },
    "model_path": {
        "required": True,
        "help": "a model that a study or line-sweep has saved",
    },
    "cities": {"required": True, "help": "JSON array of cities"},
    "parties": {"required": True, "help": "JSON array of parties"},
    "output_dir": {
        "required": True,
        "help": "folder for the outputs and, for a stream, the checkpoint",
    },
    "x": {"required": True, "help": "the column to predict from"},
    "y": {"required": True, "help": "the column to predict"},
    "separator": {"choices": SEPARATORS, "help": "the CSV separator"},
    "focus_title": {"help": "the title to follow over ten years"},
    "preferred_title": {
        "help": "the title to follow if it is listed, instead of the most rated"
    },
    "verdict": {"help": "the label column"},
    "id_column": {"help": "the column with unique row numbers"},
    "seeds": {"type": int, "help": "the number of random splits"},
    "trees": {"type": int, "help": "the number of trees in the forest"},
    "max_depth": {"type": int, "help": "the depth of the forest's trees"},
    "logistic_settings": {
        "type": int,
        "help": "the number of logistic settings to try",
    },
    "forest_settings": {"type": int, "help": "the number of forest settings to try"},
    "hold_back": {
        "type": lambda text: timedelta(seconds=float(text)),
        "help": "seconds to wait for late messages",
    },
    "every": {"help": "keep running with this trigger interval, such as '10 seconds'"},
    "kafka_servers": {"help": "read the topic named by --source from these brokers"},
    "publish_to": {"help": "also publish to the usual topics on these Kafka brokers"},
    "kafka_options": {
        "type": _json_file,
        "help": "JSON file of further Kafka settings, such as credentials",
    },
    "database": {
        "type": lambda path: JdbcTable(**{"key": "log_offset", **_json_file(path)}),
        "help": "JSON file with the url, name, options and column mapping of a table to copy the rows to",
    },
    "files_per_batch": {"type": int, "help": "the most files to take in one batch"},
}

Job = Callable[..., DataFrame | None]


def _record_history(messages: DataFrame, output_dir: str) -> DataFrame:
    """Add sensor messages to a seven-day history, and show its last 24 hours."""
    history = SensorHistory(messages.sparkSession, output_dir)
    history.record(messages)
    return history.last_day()


def _write_report(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a named report over a folder of Parquet tables, and write its result as Parquet."""
    REPORTS[name](spark, data_dir).write.parquet(f"{output_dir}/{name}")
    return spark.read.parquet(f"{output_dir}/{name}")


def _on_files(job: Job, spark: SparkSession, **options: Any) -> DataFrame | None:
    return job(spark, **options)


def _on_table(
    table: str | None, job: Job, spark: SparkSession, source: str, **options: Any
) -> DataFrame | None:
    return job(read_source(spark, source, table), **options)


def _on_stream(
    table: str,
    job: Job,
    spark: SparkSession,
    source: str,
    output_dir: str,
    **options: Any,
) -> DataFrame:
    files_per_batch = options.pop("files_per_batch", None)
    kafka_options = options.pop("kafka_options", {})
    if (brokers := options.pop("publish_to", None)) and table == "vote_requests":
        options["topic"] = KafkaTopic(brokers, VOTES_TOPIC, kafka_options)
    elif brokers:
        options["topics"] = {
            scope: KafkaTopic(brokers, name, kafka_options)
            for scope, name in OUTPUT_TOPIC_BY_SCOPE.items()
        }
    if "kafka_servers" in options:
        stream = KafkaTopic(options.pop("kafka_servers"), source, kafka_options).stream(
            spark
        )
        stream = (
            open_total_records(stream, topic=source)
            if table == "total_updates"
            else stream
        )
    else:
        stream = stream_files(
            spark, source, get_table_schema(spark, table, source), files_per_batch
        )
    if "cities" in options:
        options["catalog"] = Catalog.load(
            spark, options.pop("cities"), options.pop("parties")
        )
    return job(stream, job=StreamJob(output_dir, options.pop("every", None)), **options)


class Command(NamedTuple):
    """A CLI subcommand: the runner that supplies the input, the job, and its space-separated option names."""

    start: Job
    job: Job
    options: str


def _table_command(table: str | None, job: Job, options: str = "") -> Command:
    return Command(partial(_on_table, table), job, f"source output_dir {options}")


def _stream_command(table: str, job: Job, options: str = "") -> Command:
    kafka_option_names = (
        "kafka_servers kafka_options"
        if table in ("vote_records", "total_updates")
        else ""
    )
    return Command(
        partial(_on_stream, table),
        job,
        f"source output_dir every files_per_batch {kafka_option_names} {options}",
    )


COMMANDS = {
    "report": Command(_on_files, _write_report, "name data_dir output_dir"),
    "ratings-report": Command(
        _on_files,
        run_ratings_report,
        "data_dir output_dir separator focus_title preferred_title",
    ),
    "ratings-dashboard": Command(_on_files, run_ratings_dashboard, "report_dir"),
    "movie-stats": _stream_command("ratings", run_movie_stats),
    "ballot": _stream_command("vote_requests", run_ballot, "cities parties"),
    "vote-intake": _stream_command(
        "vote_requests", run_vote_intake, "cities parties publish_to kafka_options"
    ),
    "vote-tally": _stream_command(
        "vote_records", run_vote_tally, "cities parties publish_to"
    ),
    "live-count": _stream_command("vote_records", run_live_count, "cities parties"),
    "vote-archive": _stream_command("vote_records", run_vote_archive, "database"),
    "vote-rate": _stream_command("vote_records", run_vote_rate),
    "voter-estimate": _stream_command("vote_records", run_voter_estimate),
    "totals-view": _stream_command("total_updates", run_totals_view),
    "city-view": _stream_command("total_updates", run_city_view),
    "device-publish": _table_command("device_samples", run_device_publish),
    "device-log": _table_command("device_samples", run_device_to_log),
    "sensor-recorder": _table_command("sensor_messages", _record_history),
    "sensor-logger": _stream_command("sensor_messages", run_sensor_logger, "hold_back"),
    "cloud-bridge": _stream_command("sensor_messages", run_cloud_bridge),
    "downsample": _stream_command("sensor_messages", run_downsampling),
    "device-board": _stream_command("sensor_messages", run_device_board),
    "dust": _stream_command("device_samples", run_dust_concentration),
    "arff-convert": Command(_on_files, convert_arff, "arff_path csv_path"),
    "feature-profile": Command(
        _on_files, run_feature_profile, "csv_path arff_path output_dir verdict"
    ),
    "phishing-study": Command(
        _on_files,
        run_phishing_study,
        "csv_path output_dir logistic_settings forest_settings verdict",
    ),
    "species-study": _table_command("penguins", run_species_study, "seeds"),
    "tip-study": _table_command("meal_bills", run_big_tip_study, "trees max_depth"),
    "survival-study": Command(
        _on_files, run_survival_study, "csv_path output_dir trees max_depth"
    ),
    "line-sweep": Command(
        _on_files, run_line_sweep, "csv_path output_dir x y seeds id_column"
    ),
    "classify": _table_command(None, run_scoring, "model_path id_column"),
    "tip-scoring": _stream_command("meal_bills", run_tip_scoring, "model_path"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="quern", description="Run one of Quern's Spark jobs."
    )
    subcommands = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, (_, job, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name,
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        for option in options.split():
            subcommand.add_argument("--" + option.replace("_", "-"), **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quern").setLevel(logging.INFO)
    runner, job, _ = COMMANDS[command]
    spark = SparkSession.getActiveSession() or build_session(
        f"quern {command}", settings=ROCKSDB_STATE_SETTINGS
    )
    result = runner(job, spark, **options)
    if result is not None:
        result.show()
