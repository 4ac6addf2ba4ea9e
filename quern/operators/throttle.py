"""Rate limiting: keep each key's first row, then every row at least a minimum gap after the last kept row.

Each decision depends on the previous one, but a hot key can still be split across tasks. Only the rows
at the start of a block, up to the first one a full gap in, can be its first kept row. Each block first
computes a transition from each of these entry points to the key's next ready time. Chaining these small
transition tables gives the earliest time each block may keep a row, and the blocks are then throttled
independently. All three steps are vectorized over Arrow batches: binary search finds each row's
successor, and pointer jumping follows the successor chains of all groups at once.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, unix_micros

from quern.functions.times import to_micros
from quern.operators.arrays import pickle_module_by_value
from quern.operators.blocks import BLOCK_COLUMN, with_blocks

_ALWAYS_READY = -(2**63)

Batches = Iterator[pa.RecordBatch]


def _find_first_at_or_after(
    group_ids: np.ndarray,
    times: np.ndarray,
    target_groups: np.ndarray,
    min_times: np.ndarray,
) -> np.ndarray:
    """Return the index of each target group's first row at or after its minimum time, or ``len(times)`` if none.

    Rows must be sorted by group and time. Ranking the times lets both be encoded in one integer search key.
    """
    sorted_times = np.sort(times)
    stride = len(times) + 1
    match_idx = np.searchsorted(
        group_ids * stride + sorted_times.searchsorted(times),
        target_groups * stride + sorted_times.searchsorted(min_times),
    )
    return np.where(
        np.append(group_ids, -1)[match_idx] == target_groups, match_idx, len(times)
    )


def _find_reachable_rows(start_idx: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return a mask of the rows reachable from ``start_idx`` by following ``successors``."""
    jumps = np.append(successors, len(successors))
    is_reachable = np.zeros(len(successors) + 1, bool)
    is_reachable[start_idx] = is_reachable[-1] = True
    while not is_reachable[jumps[is_reachable]].all():
        is_reachable[jumps[is_reachable]] = True
        jumps = jumps[jumps]
    return is_reachable[:-1]


def _group_numbers(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based group ID to each run of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(batch), bool)
    for key in keys:
        is_boundary[1:] |= (
            np.diff(pc.dictionary_encode(batch[key], "encode").indices.to_numpy()) != 0
        )
    return np.cumsum(is_boundary)


def _align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the input so that no group spans batches, and yield each batch with its group IDs."""
    buffer = []
    for batch in filter(len, batches):
        group_ids = _group_numbers(batch, keys)
        if last_group_start := np.searchsorted(group_ids, group_ids[-1]):
            aligned_batch = pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            yield aligned_batch, _group_numbers(aligned_batch, keys)
        buffer.append(batch[last_group_start:])
    if buffer:
        yield (aligned_batch := pa.concat_batches(buffer)), _group_numbers(
            aligned_batch, keys
        )


def _compute_block_transitions(
    keys: Sequence[str], gap: int, batches: Batches
) -> Batches:
    """Yield each block's transitions: a key that enters ready by ``_at`` exits with next ready time ``_ready``."""
    for batch, group_ids in _align_batches_to_groups(batches, [*keys, BLOCK_COLUMN]):
        times = batch["_at"].to_numpy()
        row_idx = np.arange(len(batch))
        successors = _find_first_at_or_after(group_ids, times, group_ids, times + gap)
        last_kept = np.where(successors < len(batch), successors, row_idx)
        while not np.array_equal(next_jump := last_kept[last_kept], last_kept):
            last_kept = next_jump
        entry_idx = np.flatnonzero(
            row_idx <= successors[np.searchsorted(group_ids, group_ids)]
        )
        # Consecutive entry points usually give the same ready time, so keep only the last of each run.
        ready_times = times[last_kept[entry_idx]] + gap
        entry_groups = group_ids[entry_idx]
        is_run_end = np.append(
            (ready_times[:-1] != ready_times[1:])
            | (entry_groups[:-1] != entry_groups[1:]),
            True,
        )
        yield batch.take(entry_idx[is_run_end]).append_column(
            "_ready", pa.array(ready_times[is_run_end])
        )


def _resolve_block_ready_times(keys: Sequence[str], batches: Batches) -> Batches:
    """Chain each key's transitions in order and yield the earliest time ``_at`` each block may keep a row."""
    for transitions, group_ids in _align_batches_to_groups(batches, keys):
        ready_times = transitions["_ready"].to_numpy()
        group_starts = np.searchsorted(group_ids, group_ids)
        is_reachable = _find_reachable_rows(
            group_starts,
            _find_first_at_or_after(
                group_ids, transitions["_at"].to_numpy(), group_ids, ready_times
            ),
        )
        last_reachable = np.maximum.accumulate(
            np.where(is_reachable, np.arange(len(transitions)), 0)
        )
        block_starts = np.flatnonzero(
            np.diff(_group_numbers(transitions, [*keys, BLOCK_COLUMN]), prepend=-1)
        )
        block_ready_times = np.where(
            block_starts == group_starts[block_starts],
            _ALWAYS_READY,
            ready_times[last_reachable[block_starts - 1]],
        )
        yield transitions.select([*keys, BLOCK_COLUMN]).take(
            block_starts
        ).append_column("_at", pa.array(block_ready_times))


def _throttle_blocks(gap: int, batches: Batches) -> Batches:
    """Yield the rows that pass the rate limit. Each block must start with a seed row flagged by ``_opens``."""
    carried_ready_time = _ALWAYS_READY
    for batch in batches:
        is_seed = batch["_opens"].to_numpy(zero_copy_only=False)
        all_times = batch["_at"].to_numpy()
        group_ids = np.cumsum(is_seed)[~is_seed]
        times = all_times[~is_seed]
        ready_times = np.append(carried_ready_time, all_times[is_seed])
        start_idx = _find_first_at_or_after(
            group_ids, times, np.arange(len(ready_times)), ready_times
        )
        keep_mask = _find_reachable_rows(
            start_idx, _find_first_at_or_after(group_ids, times, group_ids, times + gap)
        )
        carried_ready_time = (
            times[keep_mask & (group_ids == len(ready_times) - 1)] + gap
        ).max(initial=ready_times[-1])
        yield batch.take(np.flatnonzero(~is_seed)[keep_mask]).drop_columns(
            ["_at", "_opens"]
        )


def throttle_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Keep each key's first row, then every row at least ``gap`` after the last kept row.

    ``order_by`` is a timestamp column followed by tie-breakers. An existing block column is reused and
    preserved, and must be consistent with ``order_by``. Otherwise blocks are computed here.
    """
    if (gap_micros := to_micros(gap)) <= 0:
        raise ValueError("The gap between kept rows must be positive.")
    blocked_df = (
        df if BLOCK_COLUMN in df.columns else with_blocks(df, order_by)
    ).withColumn("_at", unix_micros(order_by[0]))
    timestamps_df = blocked_df.select(*keys, BLOCK_COLUMN, "_at")
    transitions_df = (
        timestamps_df.repartition(*keys, BLOCK_COLUMN)
        .sortWithinPartitions(*timestamps_df.columns)
        .mapInArrow(
            partial(_compute_block_transitions, keys, gap_micros),
            timestamps_df.withColumn("_ready", col("_at")).schema.toNullable(),
        )
    )
    seed_df = (
        transitions_df.repartition(*keys)
        .sortWithinPartitions(*transitions_df.columns)
        .mapInArrow(
            partial(_resolve_block_ready_times, keys), timestamps_df.schema.toNullable()
        )
    )
    return (
        blocked_df.withColumn("_opens", lit(False))
        .unionByName(seed_df.withColumn("_opens", lit(True)), allowMissingColumns=True)
        .repartition(*keys, BLOCK_COLUMN)
        .sortWithinPartitions(*keys, BLOCK_COLUMN, desc("_opens"), *order_by)
        .select(*df.columns, "_at", "_opens")
        .mapInArrow(partial(_throttle_blocks, gap_micros), df.schema.toNullable())
    )


pickle_module_by_value(__name__)
