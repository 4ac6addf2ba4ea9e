"""Idempotent sinks that store each batch in a numbered, immutable folder of plain files.

A batch is committed once Spark has written ``_SUCCESS`` to its folder. Committed folders are never modified or
deleted; `KeyedTable.retired_folders` lists those that are safe to clean up.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from quern.operators.bounded import create_local_dataframe
from quern.operators.relational import union_all
from quern.sources import files

_METADATA_FILE = "_table.json"
# Some clusters disable the _SUCCESS marker by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with a fixed schema, stored as one folder per batch."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:010d}"

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.matching(self.spark, f"{self.path}/batch-*/_SUCCESS")
        return [int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers]

    @staticmethod
    def batch_of_row() -> Column:
        """Extract the batch ID from the file path of each row returned by `read`."""
        return regexp_extract("_metadata.file_path", "batch-([0-9]+)/[^/]*$", 1).cast(
            "bigint"
        )

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as the given batch, unless that batch is already committed."""
        if not self.has_batch(batch_id):
            writer = df.select(*self.schema.names).write.format(self.file_format)
            writer.options(**self.options, **_SUCCESS_MARKER_OPTIONS).mode(
                "overwrite"
            ).save(self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [
            self.folder(n)
            for n in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.load(
            folders, self.file_format, self.schema, **self.options
        )


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows by key: sum the ``sums`` columns and take the rest from the highest ``version``."""

    keys: Sequence[str]
    version: str | None = None
    sums: Sequence[str] = ()
    tie_breaker: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        version = (
            struct(self.version, self.tie_breaker) if self.tie_breaker else self.version
        )
        agg_exprs = [
            (F.sum(name) if name in self.sums else max_by(name, version)).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a log with tiered compaction.

    An upsert writes only the changed keys, so its cost scales with batch size rather than table size; the
    merge rule is applied on read. Every ``fan_in`` folders of one generation are compacted into one folder
    of the next, which limits read amplification and rewrites a row at most once per generation.
    Only a single writer is supported: it lists the folders once and then tracks the active ones in memory.
    """

    GENERATIONS = 4

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rule: MergeRule,
        fan_in: int = 32,
    ) -> None:
        self._rule, self._fan_in = rule, fan_in
        self._written: list[list[int]] | None = None
        self._generations = [
            AppendTable(spark, f"{path}/generation-{level}", schema)
            for level in range(self.GENERATIONS)
        ]

    @classmethod
    def shaped_like(cls, df: DataFrame, path: str, rule: MergeRule) -> "KeyedTable":
        """Return the table at ``path`` with the schema of ``df``, writing metadata for `open` if it is new."""
        spark = df.sparkSession
        if not files.exists(spark, f"{path}/generation-0"):
            metadata = {"schema": df.schema.jsonValue(), "rule": asdict(rule)}
            files.write_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata))
        return cls(spark, path, df.schema, rule)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the existing table at ``path``. It can be read while a job is writing to it."""
        [text] = files.iter_lines(
            spark, files.require_path(spark, f"{path}/{_METADATA_FILE}", "Keyed table")
        )
        metadata = json.loads(text)
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            MergeRule(**metadata["rule"]),
        )

    def _live_batches(self) -> list[list[int]]:
        """Return each generation's batch IDs that have not been compacted into a higher generation."""
        if self._written is not None:
            return self._written
        active_ids, max_compacted_id = [], -1
        for generation in reversed(self._generations):
            active_ids.insert(
                0,
                [
                    batch_id
                    for batch_id in generation.batch_ids()
                    if batch_id > max_compacted_id
                ],
            )
            max_compacted_id = max(active_ids[0], default=max_compacted_id)
        return active_ids

    def next_batch_id(self) -> int:
        """Return the last applied batch ID plus one, or 0 for a new table."""
        return max(chain(*self._live_batches()), default=-1) + 1

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Replaying an applied batch is a no-op."""
        active_ids = self._written = self._live_batches()
        if batch_id < self.next_batch_id():
            return
        self._generations[0].append(updates_df, batch_id)
        active_ids[0].append(batch_id)
        for level, (generation, next_generation) in enumerate(
            pairwise(self._generations)
        ):
            if len(active_ids[level]) < self._fan_in:
                break
            next_generation.append(
                self._rule.apply(generation.read(active_ids[level])), batch_id
            )
            active_ids[level + 1].append(batch_id)
            active_ids[level].clear()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_ids = self._live_batches()
        dfs = [
            generation.read(ids)
            for generation, ids in zip(self._generations, active_ids)
            if ids
        ]
        df = union_all(dfs or [self._generations[0].read([])])
        return self._rule.apply(df) if sum(map(len, active_ids)) > 1 else df

    def retired_folders(self) -> list[str]:
        """List the folders superseded by compaction."""
        return [
            generation.folder(batch_id)
            for generation, active_ids in zip(self._generations, self._live_batches())
            for batch_id in generation.batch_ids()
            if batch_id not in active_ids
        ]
