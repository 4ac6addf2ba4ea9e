"""Kafka source and sink using the stored log schema. Requires the spark-sql-kafka connector on the cluster."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

# Read all committed messages, starting from the earliest offset.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "kafka.isolation.level": "read_committed",
}

# Require acks from all in-sync replicas, prevent duplicates on retry, and linger briefly to fill 64 KiB batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "65536",
}

_OFFSET_BITS = 48


def to_log_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to (log_offset, record_key, frame, logged_at) records.

    ``log_offset`` packs the partition and offset, so it is unique and increases monotonically per key.
    Records with different keys are ordered by ``logged_at`` first.
    """
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return messages.select(
        (partition_bits + col("offset")).alias("log_offset"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("frame"),
        col("timestamp").alias("logged_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its connection settings. Pass credentials and other client settings in ``options``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not (self.servers.strip() and self.name.strip()):
            raise ValueError("A Kafka topic needs both bootstrap servers and a name.")

    def source_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**CONSUMER_OPTIONS, **self.options, **connection_options}

    def sink_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {**PRODUCER_OPTIONS, **self.options, **connection_options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame of log records."""
        return to_log_records(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish each row's ``frame``, keyed by ``record_key``, with at-least-once semantics."""
        messages = records.select(
            col("record_key").alias("key"), col("frame").alias("value")
        )
        messages.write.format("kafka").options(**self.sink_options()).save()
