"""Storage for a tokenised corpus: Re-Pair grammars of about a million token ids each, in document order.

``<path>/shards`` holds Parquet files whose names and rows are ordered by doc_id. Each row is one shard: its document
ids and token counts, and a grammar as four little-endian arrays. ``alphabet`` and ``lengths`` are 32-bit;
``rules`` and ``sequence`` use ``symbol_bytes`` per symbol. ``<path>/parts`` stores each file's starting token
offset in the corpus. Spark commits the files, so task retries leave no partial or duplicate output.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from quern.llm.batches import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    broadcast_lazy,
    text_slices,
)
from quern.llm.grammar import Grammar, compress
from quern.llm.rows import sanitized_text
from quern.llm.segments import Encoded
from quern.llm.token_ids import load_encoder
from quern.operators.arrays import pickle_module_by_value
from quern.operators.bounded import broadcast_if_small

SHARD_TOKENS = 1 << 20
_CHUNK_BYTES = 8 << 20
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "symbol_bytes int, alphabet binary, rules binary, lengths binary, sequence binary"
)
# Rows are large, so the writer must check its buffered size after every row to keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _serialize_grammar(grammar: Grammar) -> dict[str, pa.Array]:
    symbol_bytes = 2 if len(grammar.alphabet) + len(grammar.rules) <= 2**16 else 4
    return {
        "symbol_bytes": pa.array([symbol_bytes], pa.int32()),
        "alphabet": pa.array([grammar.alphabet.astype("<u4").tobytes()]),
        "rules": pa.array([grammar.rules.astype(f"<u{symbol_bytes}").tobytes()]),
        "lengths": pa.array([grammar.lengths.astype("<u4").tobytes()]),
        "sequence": pa.array([grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()]),
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        np.frombuffer(shard["alphabet"], "<u4"),
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )


def _compress_partition(
    encoder: Callable[[], Callable[[pa.Array], Encoded]],
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], _CHUNK_BYTES)
    ):
        ids, offsets = encoder()(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(doc_lengths)
        target_shard_size = -(-len(ids) // -(-len(ids) // shard_tokens))
        for doc_slice in slice_by_size(doc_lengths, target_shard_size):
            shard_token_ids = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            metadata = {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [tokens_written],
                "n_tokens": [len(shard_token_ids)],
                "doc_ids": pa.array(
                    [docs["doc_id"][doc_slice].to_pylist()], pa.list_(pa.int64())
                ),
                "doc_tokens": [doc_lengths[doc_slice].tolist()],
            }
            yield pa.record_batch(
                metadata | _serialize_grammar(compress(shard_token_ids))
            )
            tokens_written += len(shard_token_ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids to the new directory ``path``.

    Null or empty text is stored as just ``end_id``. Duplicate rows are preserved, doc_id ties are broken by a hash
    of the text, and null ids sort last. Documents are never split, so a long one makes its shard larger.
    Other columns are not stored. If the output already exists, the write fails without modifying it.
    """
    spark = docs.sparkSession
    encoder = broadcast_lazy(
        spark, partial(load_encoder, Path(tokenizer_path).read_text("utf-8"))
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = sorted_df.mapInArrow(
        partial(_compress_partition, encoder, end_id, shard_tokens), _SHARD_SCHEMA
    )
    shards_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")
    sizes_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    sizes_df.select("part", partition_offset.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def _read_partition_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast_if_small(_read_partition_offsets(spark, path)), "part")
    )
    return shards_df.withColumn("start", col("part_start") + col("offset"))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: doc_id, start (token offset), n_tokens, and ids as little-endian 32-bit integers."""

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            offsets = lengths_to_offsets(shard["doc_tokens"])
            documents = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    _deserialize_grammar(shard).expand(0, shard["n_tokens"]), offsets
                ).cast(pa.binary()),
            }
            yield pa.record_batch(documents)

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decompress_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus offsets ``[start, stop)``, as one (start, ids) row per overlapping shard.

    The files containing the range are looked up first, so the scan can skip the rest using Parquet statistics.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = (
                _deserialize_grammar(shard)
                .expand(local_start, local_stop)
                .astype(np.int32)
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids]}
            )

    partition_bounds = (
        F.max(when(col("part_start") <= offset, col("part")).otherwise(0))
        for offset in (start, stop - 1)
    )
    shards_df = _read_shards_with_offsets(spark, path).where(
        col("part").between(
            *_read_partition_offsets(spark, path).agg(*partition_bounds).first()
        )
    )
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return shards_df.where(overlaps).mapInArrow(
        decompress_range, "start bigint, ids array<int>"
    )


pickle_module_by_value(__name__)
