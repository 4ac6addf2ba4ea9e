"""A directory-backed substitute for a Kafka topic, for chaining streams without a broker."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quern.sources import files
from quern.sources.tables import stream_files


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores keyed, framed records as Parquet files in the directory ``name``."""

    name: str

    def publish(self, records: DataFrame) -> None:
        """Append records with at-least-once semantics. Each must include ``log_offset``, as no broker assigns one."""
        records.select("log_offset", "record_key", "frame").write.parquet(
            self.name, mode="append"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of existing and newly published records."""
        files.make_folder(spark, self.name)
        return stream_files(
            spark, self.name, "log_offset bigint, record_key string, frame binary"
        )
