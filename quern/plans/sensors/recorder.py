"""Sensor history storage with a retention period.

Each load writes to its own directory, partitioned by day, and then commits the list of active
partitions. Expired partitions are dropped from that list and only the day containing the retention
cutoff is rewritten, so a purge rewrites at most one day and a failed load leaves the table unchanged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from quern.functions.numbers import floor_divide
from quern.functions.times import DAY, to_micros
from quern.operators.bounded import create_local_dataframe
from quern.plans.sensors.messages import NUMERIC_SENSORS, SWITCHES, filter_by_sensors
from quern.sources import files
from quern.sources.stored import AppendTable

RETENTION = timedelta(days=7)
HISTORY_SCHEMA = (
    "msg_seq bigint, device_id string, sensor string, payload string, ts timestamp"
)
_VERSION_SCHEMA = "now_micros bigint, folders array<string>"


def _parse_partition_day(partition: str) -> int:
    return int(partition.rpartition("=")[2])


class SensorHistory:
    """Message store for the ten sensor topics. Its high watermark is the latest message timestamp ever loaded."""

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ) -> None:
        self._spark = spark
        self._path = path
        self._retention = retention
        self._versions = AppendTable(
            spark, f"{path}/versions", StructType.fromDDL(_VERSION_SCHEMA)
        )

    def _current(self) -> tuple[int, int | None, list[str]]:
        """Return the version, high watermark and active partitions of the latest commit."""
        latest_ids = self._versions.batch_ids()[-1:]
        return (
            (latest_ids[0], *self._versions.read(latest_ids).first())
            if latest_ids
            else (0, None, [])
        )

    def _day_folders(self, load_pattern: str) -> list[str]:
        paths = files.matching(self._spark, f"{self._path}/{load_pattern}/day=*")
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def _rows_in(self, partitions: list[str]) -> DataFrame:
        if not partitions:
            return create_local_dataframe(self._spark, [], HISTORY_SCHEMA)
        return self._spark.read.schema(HISTORY_SCHEMA).parquet(
            *[f"{self._path}/{name}" for name in partitions]
        )

    def record(self, messages: DataFrame) -> None:
        """Insert messages that are not already stored and purge expired rows."""
        min_ts, max_ts = messages.agg(
            unix_micros(F.min("ts")), unix_micros(F.max("ts"))
        ).first()
        if max_ts is None:
            return
        version, prev_watermark, partitions = self._current()
        watermark = max_ts if prev_watermark is None else max(prev_watermark, max_ts)
        cutoff = watermark - to_micros(self._retention)
        first_day, last_day, cutoff_day = (
            micros // to_micros(DAY) for micros in (min_ts, max_ts, cutoff)
        )

        existing_rows = self._rows_in(
            [
                name
                for name in partitions
                if first_day <= _parse_partition_day(name) <= last_day
            ]
        )
        new_rows = filter_by_sensors(messages, NUMERIC_SENSORS + SWITCHES).join(
            existing_rows, "msg_seq", "left_anti"
        )
        cutoff_day_rows = self._rows_in(
            [name for name in partitions if _parse_partition_day(name) == cutoff_day]
        )
        load_dir = f"load-{version + 1:010d}"
        (
            cutoff_day_rows.unionByName(new_rows.select(*cutoff_day_rows.columns))
            .where(col("ts") >= timestamp_micros(lit(cutoff)))
            .withColumn("day", floor_divide(unix_micros("ts"), to_micros(DAY)))
            .write.parquet(
                f"{self._path}/{load_dir}", mode="overwrite", partitionBy="day"
            )
        )
        active = [
            name for name in partitions if _parse_partition_day(name) > cutoff_day
        ] + self._day_folders(load_dir)
        self._versions.append(
            create_local_dataframe(self._spark, [(watermark, active)], _VERSION_SCHEMA),
            version + 1,
        )

    def read(self, lookback: timedelta = DAY) -> DataFrame:
        """Return all stored rows. ``in_last_day`` flags those within ``lookback`` of the high watermark."""
        _, watermark, partitions = self._current()
        window_start = timestamp_micros(
            lit(watermark).cast("bigint") - to_micros(lookback)
        )
        return self._rows_in(partitions).withColumn(
            "in_last_day", col("ts") >= window_start
        )

    def last_day(self) -> DataFrame:
        """Return the last 24 hours of rows, as shown in the dashboard's graphs."""
        return self.read().where("in_last_day").drop("in_last_day")

    def retired_folders(self) -> list[str]:
        """List the partition directories purged from the table, for a cleanup job to delete."""
        version, _, active = self._current()
        committed = [
            name
            for name in self._day_folders("load-*")
            if name < f"load-{version + 1:010d}"
        ]
        return [f"{self._path}/{name}" for name in committed if name not in active]
