"""Streaming tests: ingest shuffled micro-batches, restart with a replayed batch, and compare with batch SQL."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quern.learning.line import save_line
from quern.plans.sensors.messages import route_to_log_columns
from quern.plans.studies.queries import tip_line
from quern.plans.votes import sql as votes_sql
from quern.plans.votes.catalog import Catalog, read_catalog
from quern.sources.stored import AppendTable
from quern.sources.tables import read_table, stream_files
from quern.streaming import queries, sensors, sql, vote_counts
from quern.streaming.ballot import run_ballot, run_live_count
from quern.streaming.job import StreamJob
from quern.streaming.ratings import run_movie_stats
from quern.streaming.scoring import run_tip_scoring
from quern.streaming.sensor_logger import SensorLog, run_sensor_logger
from quern.streaming.vote_intake import run_vote_intake
from tests.support import (
    CATALOG_SCHEMA,
    MESSAGES_SCHEMA,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    read_csv_rows,
    rows_of,
    run_sql,
    make_vote_frame,
)


class StreamHarness:
    """Test harness that manages a Parquet source directory and the streaming job that reads it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.folder = folder / "job"
        self.job = StreamJob(str(self.folder))
        self.inbox.mkdir(parents=True)

    def deliver(self, batch: pa.Table):
        pq.write_table(batch, self.inbox / "_arriving")
        (self.inbox / "_arriving").rename(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        )
        return stream_files(
            self.spark, str(self.inbox), self.spark.read.parquet(str(self.inbox)).schema
        )

    def crash_before_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
        for commits_dir in self.folder.glob("**/checkpoint/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def run(self, data_dir, table_name, run_job, sort_keys=None):
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        rows = (
            rows.sort_by(sort_keys)
            if sort_keys
            else rows.take(np.random.default_rng(0).permutation(len(rows)))
        )
        run_job(self.deliver(rows[: len(rows) // 3]), job=self.job)
        self.crash_before_commit()
        return run_job(self.deliver(rows[len(rows) // 3 :]), job=self.job)

    def output(self, name):
        return self.spark.read.parquet(
            str(self.folder / name), recursiveFileLookup=True
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_movie_stats_count_each_rating_once(feed, small_dir):
    expected = run_sql(
        small_dir,
        "SELECT movie_id, avg(rating), count(*), max(rated_epoch) FROM ratings GROUP BY 1",
    )
    assert_rows(feed.run(small_dir, "ratings", run_movie_stats), rows_of(expected))


def test_tally_publishes_only_changed_totals(spark, feed, table, small_dir):
    published_keys = []
    topic = SimpleNamespace(
        name="totals",
        publish=lambda records: published_keys.append(
            {row[0] for row in rows_of(records)}
        ),
    )
    for frames in (
        [make_vote_frame("a", "x"), make_vote_frame("b", "x")],
        [make_vote_frame("b", "x"), make_vote_frame("c")],
    ):
        stream = feed.deliver(table("frame binary", *zip(frames)).toArrow())
        vote_counts.run_vote_tally(
            stream, read_catalog(spark, small_dir), feed.job, {"city": topic}
        )
    assert published_keys == [{"x:A", "x:B"}, {"x:B"}]


def test_tally_validates_config_before_starting(spark, feed, table, small_dir):
    catalog = read_catalog(spark, small_dir)
    records = table("frame binary", (make_vote_frame("A"),))
    stream = feed.deliver(records.toArrow())
    with pytest.raises(ValueError, match="streaming"):
        vote_counts.run_vote_tally(records, catalog, feed.job)
    with pytest.raises(ValueError, match="lacks the column.* frame"):
        vote_counts.run_vote_tally(stream.toDF("value"), catalog, feed.job)
    with pytest.raises(ValueError, match="topic of its own"):
        duplicate_topics = dict.fromkeys(
            ["global", "city"], SimpleNamespace(name="totals")
        )
        vote_counts.run_vote_tally(stream, catalog, feed.job, duplicate_topics)
    with pytest.raises(ValueError, match="needs a folder"):
        StreamJob(" ")
    assert not feed.folder.exists()


def test_intake_publishes_accepted_requests_once_and_stores_rejected(
    spark, feed, data_dir
):
    published = feed.run(
        data_dir,
        "vote_requests",
        partial(run_vote_intake, catalog=read_catalog(spark, data_dir)),
    )
    assert_matches_sql(
        published.drop("user_id"), data_dir, sql.PUBLISHED_VOTES_WITHOUT_VOTER
    )
    request_ids, voter_ids = zip(
        *set(rows_of(published.select("request_id", "user_id")))
    )
    assert len(set(request_ids)) == len(set(voter_ids)) == len(voter_ids)
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", voter_id)
        for voter_id in voter_ids
    )
    rejected_sql = f"SELECT * FROM ({votes_sql.VOTE_REQUEST_VALIDATION}) WHERE status <> 'accepted'"
    assert_matches_sql(
        feed.output("rejected").drop("received_at"), data_dir, rejected_sql
    )


def test_ballot_resumes_both_stages_from_checkpoints(spark, feed, small_dir):
    board = feed.run(
        small_dir,
        "vote_requests",
        partial(run_ballot, catalog=read_catalog(spark, small_dir)),
    )
    assert_matches_sql(
        board.where("latest_update <= now()").drop("latest_update"),
        small_dir,
        sql.BALLOT_END_TO_END,
    )


def test_live_count_updates_views_until_stopped(spark, feed, table, small_dir):
    records = table(
        "log_offset bigint, frame binary",
        (1, make_vote_frame("a", "x")),
        (2, make_vote_frame("A", "x")),
        (3, make_vote_frame("A", " X ")),
    )
    live_job = StreamJob(feed.job.folder, "200 milliseconds")
    catalog = read_catalog(spark, small_dir)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_live_count, feed.deliver(records.toArrow()), catalog, live_job
        )
        while not (
            future.done() or len(list(feed.folder.glob("*/checkpoint/commits/0"))) == 3
        ):
            time.sleep(0.1)
        live_job.stop()
    assert future.result().columns[0] == "view_name"
    final_counts = run_live_count(
        stream_files(spark, str(feed.inbox), records.schema), catalog, feed.job
    )
    assert_rows(
        final_counts,
        [("totals", None, None, "A", 3, None, None), ("city", -1, "X", "A", 1, 1, 1)],
    )


def test_intake_rejects_empty_catalog(feed, table, small_dir):
    with pytest.raises(ValueError, match="catalog is empty"):
        feed.run(
            small_dir,
            "vote_requests",
            partial(
                run_vote_intake, catalog=Catalog.from_entries(table(CATALOG_SCHEMA))
            ),
        )


def test_low_cardinality_tally_limits_state_partitions_and_restores_session_config(
    spark, table, feed, monkeypatch
):
    monkeypatch.setattr("quern.streaming.job.FEW_KEY_PARTITIONS", 2)
    vote_counts.run_merged_tally(
        {"web": feed.deliver(table("vote_option string", ("a",)).toArrow())}, feed.job
    )
    assert len(list(feed.folder.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_merged_tally_combines_multiple_sources_and_resumes(spark, table, tmp_path):
    harnesses = {
        name: StreamHarness(spark, tmp_path / name) for name in ("web", "post", "booth")
    }

    def process_batch(**votes_by_source):
        batches = {
            name: table(
                "vote_option string",
                *[(vote,) for vote in votes_by_source.get(name, [])],
            )
            for name in harnesses
        }
        streams = {
            name: harnesses[name].deliver(batch.toArrow())
            for name, batch in batches.items()
        }
        return vote_counts.run_merged_tally(streams, harnesses["web"].job)

    process_batch(web=["a", " "], post=["A ", None])
    harnesses["web"].crash_before_commit()
    assert_rows(
        process_batch(web=["A"], booth=["b"]), [("A", 2, 1, 0, 3), ("B", 0, 0, 1, 1)]
    )
    with pytest.raises(ValueError, match="At least one source"):
        vote_counts.run_merged_tally({}, harnesses["post"].job)


def test_deduplicates_samples_without_state_store_or_scanning_other_partitions(
    feed, table
):
    def process_batch(*samples):
        batch = table(
            "sample_id bigint, device_id string, ts timestamp, low_pulse_us bigint",
            *samples,
        )
        return sensors.run_dust_concentration(feed.deliver(batch.toArrow()), feed.job)

    earliest = (1, "d", timestamp_at(0), 5)
    middle = (2, "d", timestamp_at(5 * 86_400), 9)
    latest = (3, "d", timestamp_at(400 * 86_400), None)
    process_batch(earliest, earliest, middle, latest)
    # Corrupt the middle day's seen-ID partition so the next batch fails if it is not pruned.
    for part_file in sorted(feed.folder.glob("seen/span=*"))[1].glob("*.parquet"):
        part_file.write_text("unreadable")
    periods = process_batch(earliest, latest, (4, "d", timestamp_at(29), 7))
    assert_rows(periods.select("n_samples", "pulse_us"), [(2, 12), (1, 9), (1, 0)])
    assert not (feed.folder / "checkpoint/state").exists()


def test_approximate_voter_counts_are_within_tolerance(feed, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(
            feed.run(data_dir, "vote_records", vote_counts.run_voter_estimate)
        )
    }
    exact = rows_of(run_sql(data_dir, sql.EXACT_VOTERS))
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


def test_scoring_uses_latest_saved_linear_model(spark, feed, table, data_dir, tmp_path):
    model_path = str(tmp_path / "model")
    save_line(
        table(
            "slope double, intercept double, x_min double, x_max double",
            (1.0, 0.0, 0.0, 1.0),
        ),
        model_path,
    )
    save_line(tip_line(spark, data_dir), model_path)
    scored = feed.run(
        data_dir, "meal_bills", partial(run_tip_scoring, model_path=model_path)
    )
    assert_matches_sql(scored, data_dir, sql.PREDICTED_TIPS)


def test_sensor_log_restores_values_and_last_tick_on_restart(feed, data_dir):
    sort_keys = [("ts", "ascending"), ("msg_seq", "ascending")]
    sensor_log = feed.run(data_dir, "sensor_messages", run_sensor_logger, sort_keys)
    assert_matches_sql(sensor_log, data_dir, sql.SENSOR_LOG)


def test_sensor_log_matches_batch_result_for_out_of_order_input(feed, data_dir):
    assert_matches_sql(
        feed.run(data_dir, "sensor_messages", run_sensor_logger),
        data_dir,
        sql.SENSOR_LOG,
    )


def make_messages(table, *messages):
    return table(
        MESSAGES_SCHEMA,
        *[
            (seq, "d", f"sensors/{sensor}", payload, timestamp_at(seconds))
            for seq, sensor, payload, seconds in messages
        ],
    )


def test_sensor_log_handles_empty_ticks_late_messages_and_csv_format(feed, table):
    def process_batch(*messages):
        stream = feed.deliver(make_messages(table, *messages).toArrow())
        return run_sensor_logger(stream, feed.job).select(
            "msg_seq", "light_lux", "gas_raw"
        )

    assert_rows(process_batch((1, "clap", "ON", 0), (2, "light", "5", 0.9)), [])
    second_batch = [
        (3, "light", "4", -5),
        (4, "gas", "7", -5),
        (5, "gas", "junk", 1),
        (6, "other", None, 1.5),
    ]
    assert_rows(
        process_batch(*second_batch), [(3, 4.0, None), (1, 4.0, 7), (6, 5.0, 7)]
    )
    [row] = [
        row
        for row in read_csv_rows(feed.folder / "log/batch-0000000001")
        if row["msg_seq"] == "6"
    ]
    assert (row["ts"], row["light_lux"], row["motion"]) == (
        "2025-02-03T00:00:01.500000Z",
        "5.0",
        "",
    )


def test_live_sensor_log_buffers_messages_and_defers_late_data(feed, table, caplog):
    hour = 3600
    live_job = StreamJob(feed.job.folder, "200 milliseconds")
    batches = [{2: 9, 4: 31 * hour}, {1: 0, 3: 2 * hour, 5: 60 * hour}]
    future = None
    with ThreadPoolExecutor() as pool:
        for batch_id, event_times in enumerate(batches):
            messages = [
                (seq, "gas", str(seq), seconds) for seq, seconds in event_times.items()
            ]
            stream = feed.deliver(make_messages(table, *messages).toArrow())
            future = future or pool.submit(run_sensor_logger, stream, live_job)
            while not (
                future.done()
                or (feed.folder / f"checkpoint/commits/{batch_id}").exists()
            ):
                time.sleep(0.1)
        live_job.stop()
    assert_rows(future.result().select("gas_raw"), [(2,), (3,)])
    assert "1 late messages" in caplog.text
    assert_rows(
        run_sensor_logger(stream, feed.job).select("gas_raw"),
        [(n,) for n in range(1, 6)],
    )


def test_sensor_log_completes_interrupted_write_on_resume(
    spark, table, tmp_path, monkeypatch
):
    interrupted_log = SensorLog(spark, str(tmp_path))
    interrupted_log.stage(
        route_to_log_columns(make_messages(table, (1, "gas", "1", 0))), 0
    )
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "append", lambda *_: None)
        interrupted_log.advance(None)
    resumed_log = SensorLog(spark, str(tmp_path))
    resumed_log.resume()
    resumed_log.stage(
        route_to_log_columns(
            make_messages(table, (2, "gas", "2", 0.5), (3, "clap", "ON", 1))
        ),
        1,
    )
    resumed_log.advance(None)
    assert_rows(resumed_log.read().select("msg_seq", "gas_raw"), [(1, 1), (3, 2)])
