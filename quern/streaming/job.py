"""Streaming job lifecycle and the append, upsert and merge sinks."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from quern.sources.stored import KeyedTable, MergeRule

BATCH_ID_COLUMN = "batch_id"
# Every state partition writes files in every micro-batch; with only a few thousand keys, that overhead dominates.
FEW_KEY_PARTITIONS = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def require_stream(
    df: DataFrame, columns: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the given columns, failing fast if ``df`` is not streaming or lacks a required column."""
    if not df.isStreaming:
        raise ValueError("The source must be a streaming DataFrame.")
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The source lacks the column(s) {', '.join(missing_columns)}."
        )
    return df.select(*columns, *[name for name in optional if name in df.columns])


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID column, which serves as the row version in a latest-value table."""
    return df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))


def _limit_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Move the stream to a new session with fewer shuffle partitions, which set its number of state stores."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    isolated_session.conf.set(_SHUFFLE_PARTITIONS_SETTING, FEW_KEY_PARTITIONS)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    if batch_id < table.next_batch_id():
        # This replayed batch is already committed, but it must still be evaluated to update the state store.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, batch_id)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by a folder for its checkpoint and outputs and an optional trigger interval.

    Without ``every``, the job processes all available input and returns. With an interval such
    as '10 seconds', it runs until stopped.
    """

    folder: str
    every: str | None = None
    _stopped: Event = field(default_factory=Event, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not self.folder.strip():
            raise ValueError(
                "A stream job needs a folder for its checkpoint and outputs."
            )

    def output(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def part(self, name: str) -> "StreamJob":
        """Create a sub-job in its own subfolder. Sub-jobs stop together, including when one fails."""
        return replace(self, folder=self.output(name))

    def stop(self) -> None:
        """Signal a long-running job to stop from another thread."""
        self._stopped.set()

    def latest_values(
        self, agg_df: DataFrame, name: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return an output table for a streaming aggregate that keeps each key's row from its latest batch."""
        return KeyedTable.shaped_like(
            with_batch_id(agg_df, 0),
            self.output(name),
            MergeRule(keys, BATCH_ID_COLUMN),
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.output("checkpoint"))
            .trigger(**trigger)
            .start()
        )
        try:
            while not (
                query.awaitTermination(1) or (self.every and self._stopped.is_set())
            ):
                pass
        finally:
            self.stop()
            query.stop()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        few_keys: bool = False,
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``batch_handler``, which must be idempotent.

        Set ``few_keys`` for a low-cardinality aggregate whose key count does not grow with its input.
        """
        if (
            few_keys
            and int(stream_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING))
            > FEW_KEY_PARTITIONS
        ):
            stream_df = _limit_state_partitions(stream_df)
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(batch_handler)
        )

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append a stream to Parquet files exactly once, and return all rows written so far."""
        self._run(
            stream_df.writeStream.format("parquet").option("path", self.output(name))
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            self.output(name)
        )

    def upsert(
        self, agg_df: DataFrame, name: str, keys: Sequence[str], few_keys: bool = False
    ) -> DataFrame:
        """Upsert a streaming aggregate into a keyed table, and return the table's contents."""
        table = self.latest_values(agg_df, name, keys)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _upsert_batch(table, with_batch_id(batch_df, batch_id), batch_id)

        self.for_each_batch(agg_df, process_batch, few_keys)
        return table.read().drop(BATCH_ID_COLUMN)

    def merge(self, stream_df: DataFrame, name: str, rule: MergeRule) -> DataFrame:
        """Merge a stream into a keyed table using ``rule``, and return the table's contents.

        The table is the only state, which suits unbounded key spaces such as time windows:
        executors keep no state between batches, so no watermark is needed and late rows are never dropped.
        """
        table = KeyedTable.shaped_like(stream_df, self.output(name), rule)
        self.for_each_batch(
            stream_df,
            lambda batch_df, batch_id: _upsert_batch(
                table, rule.apply(batch_df), batch_id
            ),
        )
        return table.read()
