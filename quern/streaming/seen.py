"""Stream deduplication without keeping per-row state in the state store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from quern.functions.numbers import floor_divide
from quern.functions.times import DAY, to_micros
from quern.operators.bounded import collect_bounded
from quern.sources import files
from quern.streaming.job import BATCH_ID_COLUMN, with_batch_id
from quern.workspace import materialize

MAX_SPANS_PER_BATCH = 100_000


def deduplicate_across_batches(
    batch_df: DataFrame,
    batch_id: int,
    path: str,
    key_col: str,
    time_col: str,
    span: timedelta = DAY,
) -> DataFrame:
    """Return the batch's distinct rows whose key is in no earlier batch. Duplicates must match on ``time_col``.

    Seen keys are stored under ``path``, partitioned by ``span`` of event time. Only the batch's partitions are
    read, so the cost does not grow with history and there is no lateness limit. Replaying a batch gives the same rows.
    """
    spark = batch_df.sparkSession
    deduped_df = materialize(with_batch_id(batch_df.distinct(), batch_id))
    keys_df = deduped_df.select(key_col, BATCH_ID_COLUMN)
    partition_col = floor_divide(unix_micros(time_col), to_micros(span)).alias("span")
    partitions = collect_bounded(
        deduped_df.select(partition_col).distinct(),
        MAX_SPANS_PER_BATCH,
        "spans of time in a batch",
    )
    if folders := [
        folder
        for (span_id,) in partitions
        if files.exists(spark, folder := f"{path}/span={span_id}")
    ]:
        seen_keys_df = (
            spark.read.schema(keys_df.schema)
            .parquet(*folders)
            .where(col(BATCH_ID_COLUMN) < batch_id)
        )
        deduped_df = materialize(
            deduped_df.join(seen_keys_df.select(key_col), key_col, "left_anti")
        )
    deduped_df.select(*keys_df.columns, partition_col).write.parquet(
        path, mode="append", partitionBy="span"
    )
    return deduped_df.drop(BATCH_ID_COLUMN)
