"""Property-based tests for the array kernels that run inside Spark tasks. No Spark session is required."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quern.operators.blocks import BLOCK_COLUMN
from quern.operators.neighbours import _find_nearest_rows, find_nearest_in_subsets
from quern.operators.throttle import (
    _resolve_block_ready_times,
    _compute_block_transitions,
    _throttle_blocks,
)

deterministic_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=200
)


def reference_throttle(times, min_gap, ready_time=-np.inf):
    accepted = []
    for time in times:
        if time >= ready_time:
            accepted.append(time)
            ready_time = time + min_gap
    return accepted


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(-40, 40), min_size=1).map(sorted), min_size=1, max_size=3
    ),
    st.sets(st.integers(1, 30)),
    st.integers(1, 25),
    st.integers(1, 20),
)
def test_throttling_matches_sequential_scan_for_any_block_and_batch_boundaries(
    series, boundaries, min_gap, batch_size
):
    def run_kernel(kernel, *args):
        *kernel_args, rows = args
        batches = kernel(
            *kernel_args, iter(pa.Table.from_pylist(rows).to_batches(batch_size))
        )
        return [row for batch in batches for row in batch.to_pylist()]

    rows = [
        {
            "key": key,
            BLOCK_COLUMN: sum(boundary <= index for boundary in boundaries),
            "_at": time,
        }
        for key, times in enumerate(series)
        for index, time in enumerate(times)
    ]
    initial_states = run_kernel(
        _resolve_block_ready_times,
        ["key"],
        run_kernel(_compute_block_transitions, ["key"], min_gap, rows),
    )
    combined = [
        row | {"time": row["_at"], "_opens": index < len(initial_states)}
        for index, row in enumerate(initial_states + rows)
    ]
    actual = run_kernel(
        _throttle_blocks,
        min_gap,
        sorted(combined, key=lambda row: (row["key"], row[BLOCK_COLUMN])),
    )
    expected = [
        (key, time)
        for key, times in enumerate(series)
        for time in reference_throttle(times, min_gap)
    ]
    assert [(row["key"], row["time"]) for row in actual] == expected


@deterministic_settings
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 7),
    st.sampled_from([0.1, 25, 1e6]),
)
def test_knn_search_within_cell_matches_brute_force(seed, size, k, scale):
    points = np.random.default_rng(seed).integers(0, [2, 6, 30], (size + 20, 3)) * [
        1,
        0.1,
        scale,
    ]
    queries, candidates = points[:20], points[20:]
    distances = np.square(queries[:, None] - candidates).sum(axis=2).round(6)
    _, actual, _ = _find_nearest_rows(queries, candidates, k)
    assert (
        actual.tolist()
        == distances.argsort(axis=1, kind="stable")[:, :k].ravel().tolist()
    )


@deterministic_settings
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 7),
    st.sampled_from([0, 0.01, 4, np.inf]),
)
def test_shared_search_finds_nearest_per_subset_within_max_distance(
    seed, size, k, max_distance
):
    rng = np.random.default_rng(seed)
    queries, candidates = np.split(
        rng.integers(0, [2, 6, 30], (size + 20, 3)) * [1, 0.1, 1], [20]
    )
    subsets = [
        (rng.random(20) < 0.7, rng.random(size) < fraction)
        for fraction in (0, 0.01, 0.2, 0.8)
    ]
    distances = np.square(queries[:, None] - candidates).sum(axis=2).round(6)
    expected = set()
    for query_mask, candidate_mask in subsets:
        for row in np.flatnonzero(query_mask):
            eligible = np.flatnonzero(candidate_mask & (distances[row] <= max_distance))
            nearest = eligible[distances[row, eligible].argsort(kind="stable")[:k]]
            expected.update(
                (row, distances[row, neighbour_idx], neighbour_idx)
                for neighbour_idx in nearest
            )
    query_idx, neighbour_idx, distance = find_nearest_in_subsets(
        queries, candidates, subsets, k, 3 * k, np.full(20, max_distance)
    )
    assert list(zip(query_idx, distance, neighbour_idx)) == sorted(expected)
