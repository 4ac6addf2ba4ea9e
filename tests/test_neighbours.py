"""Test the nearest-neighbour searches against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quern.learning.knn import classify_leave_one_out
from quern.operators.near_neighbours import find_approx_neighbours, with_sort_positions
from quern.operators.neighbours import nearest_neighbours
from quern.plans.studies.queries import site_neighbours_approx
from tests.support import assert_rows, rows_of, run_sql

POINTS_SCHEMA = "part int, row_id bigint, label int, point array<double>"


@pytest.mark.parametrize("cell_rows", [60, 100_000])
def test_exact_search_handles_ties_duplicates_and_outliers(table, cell_rows):
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [rng.normal(40, 2, 1800).round(1), rng.integers(0, [9, 2], (1800, 2)) * [25, 1]]
    )
    points[::3] = points[0]
    points[1::97] *= 10
    # Partition 2 has fewer reference rows than the requested neighbour count, and partition 3 has none.
    ids = rng.permutation(1800) + 2**40
    partitions = np.array([0, 1] * 897 + [2, 2, 3] * 2)
    is_reference = (np.arange(1800) % 5 > 0) & (partitions != 3)
    rows = [
        (int(partition), int(row_id), 0, point.tolist())
        for partition, row_id, point in zip(partitions, ids, points)
    ]

    expected = []
    for partition, row_id, _, point in rows:
        is_candidate = is_reference & (partitions == partition)
        squared_distances = np.square(points[is_candidate] - point).sum(axis=1).round(6)
        expected.append(
            (
                row_id,
                ids[is_candidate][
                    np.lexsort((ids[is_candidate], squared_distances))[:5]
                ].tolist(),
            )
        )

    reference_df = table(
        POINTS_SCHEMA, *[row for row, keep in zip(rows, is_reference) if keep]
    )
    result_df = nearest_neighbours(
        table(POINTS_SCHEMA, *rows), reference_df, 5, ["part"], cell_rows
    )
    assert_rows(
        result_df.select("row_id", col("neighbours.row_id").alias("ids")), expected
    )


def test_leave_one_out_excludes_self_and_breaks_ties_by_smallest_label(table):
    schema = "row_id bigint, label string, point array<double>"
    df = table(schema, (1, "b", [0.0]), (2, "a", [1.0]), (3, None, [0.0]))
    result_df = classify_leave_one_out(df, 5).select(
        "row_id", col("neighbours.row_id").alias("ids"), "predicted"
    )
    assert_rows(result_df, [(1, [2], "a"), (2, [1], "b"), (3, [1, 2], "a")])
    assert_rows(
        classify_leave_one_out(table(schema, (1, None, [0.0])), 5).select(
            "neighbours", "predicted"
        ),
        [([], None)],
    )


def test_approx_neighbours_are_valid_and_within_distance_tolerance(spark, data_dir):
    sites = np.array(
        rows_of(run_sql(data_dir, "SELECT * EXCLUDE (verdict) FROM websites")),
        dtype=float,
    )
    sites = sites[~np.isnan(sites).any(axis=1)]
    index_by_site = {int(site): n for n, site in enumerate(sites[:, 0])}
    features = sites[:, 1:]
    squared_norms = np.square(features).sum(axis=1)
    distances = np.sqrt(
        squared_norms[:, None] + squared_norms - 2 * features @ features.T
    )
    np.fill_diagonal(distances, np.inf)

    actual = sorted(rows_of(site_neighbours_approx(spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (site, rank) for site in sorted(index_by_site) for rank in range(1, 6)
    ]
    assert actual == sorted(set(actual), key=lambda row: (row[0], row[3], row[2]))
    assert len({(site, neighbour) for site, _, neighbour, _ in actual}) == len(actual)
    assert all(
        distance == distances[index_by_site[site], index_by_site[neighbour]]
        for site, _, neighbour, distance in actual
    )
    assert sum(row[3] for row in actual) <= 1.05 * np.sort(distances)[:, :5].sum()


@pytest.mark.parametrize("size", [0, 1, 3, 100])
def test_identical_points_get_up_to_k_neighbours(table, size):
    identical_df = table(
        "row_id bigint, point array<double>", *[(n, [1.0, -1.0]) for n in range(size)]
    )
    counts_df = find_approx_neighbours(identical_df, 5, run_length=16).select(
        "row_id", F.size("neighbours")
    )
    assert_rows(counts_df, [(n, min(5, size - 1)) for n in range(size)])


def test_high_dimensional_points_are_sorted_by_all_features(table):
    features = np.random.default_rng(0).choice(
        [-1.0, 0.0, 1.0], (60, 70), p=[0.01, 0.98, 0.01]
    )
    sort_orders = [list(range(70)), list(reversed(range(70)))]
    positions_df = with_sort_positions(
        table("row_id bigint, point array<double>", *enumerate(features.tolist())),
        sort_orders,
    )
    expected = [
        (order_index, position, row_id)
        for order_index, order in enumerate(sort_orders)
        for position, row_id in enumerate(
            sorted(range(60), key=lambda row: features[row, order].tolist()), start=1
        )
    ]
    assert_rows(positions_df.select("_order", "_place", "row_id"), expected)
