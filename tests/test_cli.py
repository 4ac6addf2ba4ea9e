import inspect
import json

import pyarrow.parquet as pq
import pytest

from quern.cli import COMMANDS, build_parser, main
from quern.plans.ratings.sql import GENRE_COVERAGE
from quern.sources.kafka import KafkaTopic
from quern.sources.tables import read_source
from tests.support import assert_matches_sql, rows_of, make_vote_frame

# Options that configure a job's input or stream settings and are not passed to the job directly.
IO_PARAMETERS = {
    "source",
    "every",
    "files_per_batch",
    "kafka_servers",
    "cities",
    "parties",
    "output_dir",
}
IO_PARAMETERS |= {"publish_to", "kafka_options"}


@pytest.mark.parametrize("command", COMMANDS)
def test_cli_options_map_to_job_parameters(command):
    _, job, options = COMMANDS[command]
    assert set(options.split()) - IO_PARAMETERS <= set(
        inspect.signature(job).parameters
    )
    assert command in build_parser().format_help()


def test_report_command_writes_named_report(spark, small_dir, tmp_path):
    main(
        [
            "report",
            "--name",
            "genre_coverage",
            "--data-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "genre_coverage")), small_dir, GENRE_COVERAGE
    )


def test_stream_runs_from_source_directory_and_catalog_files(
    table, tmp_path, capsys, monkeypatch
):
    published = {}
    monkeypatch.setattr(
        KafkaTopic,
        "publish",
        lambda topic, df: published.update({topic.name: rows_of(df)[0][0]}),
    )
    (tmp_path / "source").mkdir()
    for name in ("first", "second"):
        pq.write_table(
            table("frame binary", (make_vote_frame("a", "1000-naes"),)).toArrow(),
            tmp_path / "source" / name,
        )
    (tmp_path / "cities").write_text(
        json.dumps([{"RealCityName": "Næs", "ASCIICityName": "Naes", "Zipcode": 1000}])
    )
    (tmp_path / "parties").write_text(json.dumps([{"PartyLetter": "A"}]))
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("source", "cities", "parties", "output-dir")
    ]
    main(
        [
            "vote-tally",
            "--files-per-batch=1",
            "--publish-to=broker.invalid:9092",
            *path_args,
        ]
    )
    assert published == {"vote-totals": "A", "votes-by-city": "1000-naes:A"}
    assert "|1000-naes:A|2|Næs|1000|" in capsys.readouterr().out.replace(" ", "")


def test_database_config_is_loaded_from_json_file(tmp_path):
    path = tmp_path / "database.json"
    path.write_text(
        json.dumps(
            {"url": "jdbc:none", "name": "Votes", "columns": {"log_offset": "Id"}}
        )
    )
    options = build_parser().parse_args(
        ["vote-archive", "--source=a", "--output-dir=b", f"--database={path}"]
    )
    assert (options.database.key, options.database.columns) == (
        "log_offset",
        {"log_offset": "Id"},
    )


def test_csv_source_uses_table_schema_types(spark, tmp_path):
    (tmp_path / "bills.csv").write_text("tip,day_name\n3,7\n")
    assert read_source(
        spark, str(tmp_path / "bills.csv"), "meal_bills"
    ).first().asDict() == {"tip": 3, "day_name": "7"}
