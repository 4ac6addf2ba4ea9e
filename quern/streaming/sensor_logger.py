"""Write a message stream to a wide CSV log in event-time order, regardless of arrival order.

A micro-batch only stages its messages. They are written in log versions using the batch jobs' block-wise operators,
which spread a high-volume device over many tasks. Each version resumes from two state rows per device: its last log
trigger, and its values as of its last message. A message older than that is late. Because files are immutable, late
messages are handled by reprocessing the device in a version that supersedes its earlier rows.
"""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from quern.functions.times import to_micros
from quern.operators.blocks import with_blocks
from quern.operators.bounded import broadcast_if_small
from quern.operators.relational import union_all
from quern.plans.sensors.messages import (
    DEVICE_KEY,
    LOG_VALUE_COLUMNS,
    MESSAGE_ORDER,
    route_to_log_columns,
)
from quern.plans.sensors.wide_log import (
    LOG_INTERVAL,
    open_csv_log,
    find_log_triggers,
    log_schema,
    get_values_as_of,
)
from quern.session import run_concurrently
from quern.sources import files
from quern.sources.stored import AppendTable
from quern.streaming.job import StreamJob, require_stream
from quern.streaming.sensors import MESSAGE_COLUMNS
from quern.workspace import materialize

log = logging.getLogger(__name__)

# Maximum delay between a gateway receiving a message and storing it.
WATERMARK_DELAY = timedelta(hours=30)
# A long-running job writes a new version whenever the watermark advances by this fraction of the watermark delay.
_LOG_VERSION_FRACTION = 1 / 30
_MIN_TIMESTAMP_MICROS = -(2**62)


class LogVersion(NamedTuple):
    """A log version covering staged batches up to ``batch`` and event times up to ``horizon`` (in microseconds)."""

    number: int = -1
    batch: int = -1
    horizon: int = _MIN_TIMESTAMP_MICROS
    takes_late: int = 0

    def covers(self) -> Column:
        return (col("batch") <= self.batch) & (unix_micros("ts") <= self.horizon)


def _place() -> Column:
    return struct(*MESSAGE_ORDER)


class SensorLog:
    """Storage for a sensor log: ``staged`` messages, ``log`` rows, ``late`` messages and state between versions."""

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta = LOG_INTERVAL
    ) -> None:
        def open_table(name: str, schema: str) -> AppendTable:
            return AppendTable(spark, f"{folder}/{name}", StructType.fromDDL(schema))

        self._spark = spark
        self._plans = f"{folder}/editions"
        self._interval = interval
        self._rows = open_csv_log(spark, f"{folder}/log", "msg_seq")
        self._staged = open_table("staged", f"{log_schema('msg_seq')}, batch bigint")
        self._memory = open_table(
            "memory", f"{log_schema('msg_seq')}, was_tick boolean"
        )
        self._late = open_table(
            "late", "msg_seq bigint, device_id string, ts timestamp"
        )
        self._superseded = open_table("superseded", "device_id string, since bigint")
        # Plan files are a write-ahead log: each name encodes a version, so a restart completes that same version.
        plan_fields = (
            path.rpartition("/")[2].split("_")[1:]
            for path in files.matching(spark, f"{self._plans}/plan_*")
        )
        self._editions = [
            LogVersion(),
            *sorted(LogVersion(*map(int, fields)) for fields in plan_fields),
        ]
        self._newest: dict[int, int] = {}

    def _note_newest(self, batch_ids: list[int]) -> None:
        max_ts_df = (
            self._staged.read(batch_ids).groupBy("batch").agg(unix_micros(F.max("ts")))
        )
        self._newest |= dict(max_ts_df.collect()) if batch_ids else {}

    def resume(self) -> None:
        """Load each staged batch's maximum event time, and complete the last version if it was interrupted."""
        self._note_newest(self._staged.batch_ids())
        last_version_id = self._editions[-1].number
        if last_version_id >= 0 and not (
            self._rows.has_batch(last_version_id)
            and self._memory.has_batch(last_version_id)
        ):
            self._write(*self._editions[-2:])

    def stage(self, messages: DataFrame, batch_id: int) -> None:
        """Stage a batch of routed messages for a later log version."""
        self._staged.append(
            messages.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
        self._note_newest([batch_id])

    def advance(self, hold_back: timedelta | None) -> None:
        """Log messages older than ``hold_back``, deferring late ones. If None, log everything, including late data."""
        previous = self._editions[-1]
        delay_micros = to_micros(hold_back or timedelta(0))
        watermark = max(
            [
                previous.horizon,
                *(max_ts - delay_micros for max_ts in self._newest.values()),
            ]
        )
        version = LogVersion(
            previous.number + 1,
            max([previous.batch, *self._newest]),
            watermark,
            int(hold_back is None),
        )
        if (
            version.batch >= 0
            and version[1:] != previous[1:]
            and watermark - previous.horizon >= delay_micros * _LOG_VERSION_FRACTION
        ):
            files.write_text(
                self._spark, f"{self._plans}/plan_{'_'.join(map(str, version))}", ""
            )
            self._editions.append(version)
            self._write(previous, version)
            self._newest = {
                batch_id: max_ts
                for batch_id, max_ts in self._newest.items()
                if max_ts > watermark
            }

    def _continued(
        self, ready_df: DataFrame, previous: LogVersion, version: LogVersion
    ) -> DataFrame:
        """Return the previous state plus on-time messages, or the full history for devices being reprocessed."""
        state_df = self._memory.read([previous.number])
        progress_df = state_df.where(~col("was_tick")).select(
            *DEVICE_KEY, _place().alias("reached")
        )
        joined_df = ready_df.join(
            broadcast_if_small(progress_df), list(DEVICE_KEY), "left"
        )
        is_late = (_place() < col("reached")).eqNullSafe(True)
        self._late.append(joined_df.where(is_late), version.number)
        incremental_df = state_df.unionByName(
            joined_df.where(~is_late).drop("reached"), allowMissingColumns=True
        )
        last_backfill_id = max(
            (v.number for v in self._editions[:-1] if v.takes_late), default=0
        )
        late_df = self._late.read(range(last_backfill_id + 1, version.number + 1))
        if not (late_count := late_df.count()):
            return incremental_df
        if not version.takes_late:
            log.warning(
                "%d late messages are set aside until the logger next runs to the end of its input.",
                late_count,
            )
            return incremental_df
        self._superseded.append(
            late_df.selectExpr(*DEVICE_KEY, f"{version.number}L AS since").distinct(),
            version.number,
        )
        devices_df = broadcast_if_small(self._superseded.read([version.number]))
        backfill_df = (
            self._staged.read()
            .where(version.covers())
            .join(devices_df, list(DEVICE_KEY), "left_semi")
        )
        return incremental_df.join(
            devices_df, list(DEVICE_KEY), "left_anti"
        ).unionByName(backfill_df, allowMissingColumns=True)

    def _write(self, previous: LogVersion, version: LogVersion) -> None:
        pending_ids = [
            batch_id
            for batch_id, max_ts in self._newest.items()
            if batch_id > previous.batch or max_ts > previous.horizon
        ]
        ready_df = self._staged.read(pending_ids).where(
            version.covers() & ~previous.covers()
        )
        ready_df = ready_df.withColumn("was_tick", lit(None).cast("boolean"))
        messages = (
            materialize(self._continued(ready_df, previous, version))
            if version.number
            else ready_df
        )
        blocks_df = with_blocks(messages, MESSAGE_ORDER)
        triggers_df = find_log_triggers(
            blocks_df.where(~col("was_tick").eqNullSafe(False)),
            MESSAGE_ORDER,
            self._interval,
        )
        log_df = get_values_as_of(
            triggers_df.where(isnull("was_tick")), blocks_df, MESSAGE_ORDER
        )
        latest_values = [
            max_by(name, when(isnotnull(name), _place())).alias(name)
            for name in LOG_VALUE_COLUMNS
        ]
        state_dfs = [
            triggers_df.groupBy(*DEVICE_KEY).agg(
                F.max(_place()).alias("place"), lit(True).alias("was_tick")
            ),
            blocks_df.groupBy(*DEVICE_KEY).agg(
                F.max(_place()).alias("place"),
                lit(False).alias("was_tick"),
                *latest_values,
            ),
        ]
        run_concurrently(
            self._spark,
            lambda: self._rows.append(log_df, version.number),
            lambda: self._memory.append(
                union_all(state_dfs, fill_missing=True).select("*", "place.*"),
                version.number,
            ),
        )

    def read(self) -> DataFrame:
        """Read the CSV log, excluding rows superseded by a later version."""
        version_ids = self._rows.batch_ids()
        if not (
            backfill_ids := sorted(set(self._superseded.batch_ids()) & set(version_ids))
        ):
            return self._rows.read(version_ids)
        latest_backfill_df = (
            self._superseded.read(backfill_ids)
            .groupBy(*DEVICE_KEY)
            .agg(F.max("since").alias("since"))
        )
        log_df = self._rows.read(version_ids).withColumn(
            "edition", self._rows.batch_of_row()
        )
        current_df = log_df.join(
            broadcast_if_small(latest_backfill_df), list(DEVICE_KEY), "left"
        ).where("edition >= zeroifnull(since)")
        return current_df.select(*self._rows.schema.names)


def run_sensor_logger(
    messages: DataFrame,
    job: StreamJob,
    interval: timedelta = LOG_INTERVAL,
    hold_back: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append the stream to the CSV log in the job's folder, then read back and return the full log.

    An ``availableNow`` run logs everything, and its result is independent of arrival order, batch boundaries
    and restarts. A long-running job buffers messages for ``hold_back`` to order them by event time. Messages
    that arrive later than that are recorded in ``late``, counted, and backfilled by the next ``availableNow`` run.
    """
    source_df = require_stream(messages, MESSAGE_COLUMNS)
    sensor_log = SensorLog(source_df.sparkSession, job.folder, interval)
    sensor_log.resume()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sensor_log.stage(batch_df, batch_id)
        if job.every:
            sensor_log.advance(hold_back)

    job.for_each_batch(route_to_log_columns(source_df), process_batch)
    if not job.every:
        sensor_log.advance(None)
    log_df = sensor_log.read()
    log.info("The sensor log holds %d rows.", log_df.count())
    return log_df
