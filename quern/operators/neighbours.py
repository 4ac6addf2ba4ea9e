"""Exact k-nearest-neighbour join.

A k-d tree partitions the space into cells with roughly equal numbers of reference points. Each query
first searches its home cell. The k-th distance found there is an upper bound on the search radius, so
the query then probes only the other cells within that radius. Most queries need no further probes.
"""

from collections.abc import Iterable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from quern.operators.arrays import to_struct_lists, to_matrix, pickle_module_by_value
from quern.operators.bounded import collect_bounded, array_literal
from quern.operators.cells import (
    Split,
    find_cells_in_range,
    assign_points_to_cells,
    build_kd_tree,
)
from quern.operators.relational import top_k_per_group
from quern.workspace import materialize

# Round squared distances before comparing them so that floating-point error cannot break a tie.
DISTANCE_DECIMALS = 6
CELL_ROWS = 16_384
MAX_CELLS = 32_768
SAMPLE_ROWS_PER_CELL = 64

_LEAF_ROWS = 192
_ROUNDING_SLACK = 10.0**-DISTANCE_DECIMALS


def _squared_distances(query_points: np.ndarray, ref_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, shifting the origin to limit cancellation error."""
    query_points = query_points - ref_points[0]
    ref_points = ref_points - ref_points[0]
    return np.square(query_points).sum(axis=1, keepdims=True) + (
        np.square(ref_points).sum(axis=1) - 2 * query_points @ ref_points.T
    )


def _find_nearest_rows(
    query_points: np.ndarray,
    ref_points: np.ndarray,
    k: int,
    max_distance: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, reference index, squared distance) arrays for each query's k nearest neighbours.

    Results are sorted by query and distance, with ties broken by the lower reference index. Rows beyond
    a query's ``max_distance`` may be omitted.
    """
    tree = build_kd_tree(ref_points, max(_LEAF_ROWS, 4 * k), k)
    refs_by_leaf = dict(assign_points_to_cells(tree, ref_points))
    radius_sq = np.full(len(query_points), np.inf)
    for leaf, rows in assign_points_to_cells(tree, query_points):
        if len(refs_by_leaf[leaf]) >= k:
            radius_sq[rows] = np.partition(
                _squared_distances(query_points[rows], ref_points[refs_by_leaf[leaf]]),
                k - 1,
            )[:, k - 1]
    radius_sq = np.minimum(radius_sq, max_distance)
    # The matrix products only select candidates, with a tolerance for numerical error.
    # Candidate distances are then recomputed directly.
    radius_sq += (
        2 * _ROUNDING_SLACK
        + 1e-14 * np.square(np.ptp(np.vstack([query_points, ref_points]), axis=0)).sum()
    )
    candidates = []
    for leaf, rows in find_cells_in_range(tree, query_points, radius_sq):
        query_idx, ref_idx = np.nonzero(
            _squared_distances(query_points[rows], ref_points[refs_by_leaf[leaf]])
            <= radius_sq[rows, None]
        )
        candidates.append((rows[query_idx], refs_by_leaf[leaf][ref_idx]))
    query_idx, ref_idx = map(np.concatenate, zip(*candidates))
    distance = (
        np.square(query_points[query_idx] - ref_points[ref_idx])
        .sum(axis=1)
        .round(DISTANCE_DECIMALS)
    )
    order = np.lexsort((ref_idx, distance, query_idx))
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k_idx], ref_idx[top_k_idx], distance[top_k_idx]


def find_nearest_in_subsets(
    query_points: np.ndarray,
    ref_points: np.ndarray,
    subsets: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    num_candidates: int,
    radius_sq: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the neighbours within ``radius_sq`` that are among a query's k nearest in any subset.

    Returns (query index, reference index, squared distance) arrays sorted by query and distance.

    Each subset is a (query mask, reference mask) pair. All subsets share one list of the ``num_candidates``
    nearest neighbours, and a query is searched again only if that list has too few matches.
    """
    query_idx, ref_idx, _ = _find_nearest_rows(
        query_points, ref_points, num_candidates, radius_sq
    )
    has_candidate = (
        np.arange(num_candidates)
        < np.bincount(query_idx, minlength=len(query_points))[:, None]
    )
    candidates = np.zeros(has_candidate.shape, int)
    is_selected = np.zeros_like(has_candidate)
    pair_ids = []
    candidates[has_candidate] = ref_idx
    for query_mask, ref_mask in subsets:
        is_match = ref_mask[candidates] & has_candidate & query_mask[:, None]
        match_counts = is_match.cumsum(axis=1, dtype=np.int32)
        is_selected |= is_match & (match_counts <= k)
        retry_idx = np.flatnonzero(
            query_mask & has_candidate[:, -1] & (match_counts[:, -1] < k)
        )
        subset_idx = np.flatnonzero(ref_mask)
        if len(retry_idx) and len(subset_idx):
            query_idx, ref_idx, _ = _find_nearest_rows(
                query_points[retry_idx], ref_points[subset_idx], k, radius_sq[retry_idx]
            )
            pair_ids.append(
                retry_idx[query_idx] * len(ref_points) + subset_idx[ref_idx]
            )
    pair_ids = np.sort(
        np.concatenate(
            [
                *pair_ids,
                np.nonzero(is_selected)[0] * len(ref_points) + candidates[is_selected],
            ]
        )
    )
    query_idx, ref_idx = np.divmod(
        pair_ids[np.diff(pair_ids, prepend=-1) > 0], len(ref_points)
    )
    distance = (
        np.square(query_points[query_idx] - ref_points[ref_idx])
        .sum(axis=1)
        .round(DISTANCE_DECIMALS)
    )
    order = np.lexsort((distance, query_idx))
    order = order[(distance <= radius_sq[query_idx])[order]]
    return query_idx[order], ref_idx[order], distance[order]


def with_cell_id(df: DataFrame, tree: Split | int) -> DataFrame:
    """Add a ``_cell`` column with the ID of the cell containing each ``point``."""

    @arrow_udf("int")
    def get_cell_id(points: pa.Array) -> pa.Array:
        cell_ids = np.empty(len(points), np.int32)
        for cell, rows in assign_points_to_cells(tree, to_matrix(points)):
            cell_ids[rows] = cell
        return pa.array(cell_ids)

    return df.withColumn(
        "_cell", lit(tree) if isinstance(tree, int) else get_cell_id("point")
    )


def find_other_cells_in_range(
    tree: Split | int, home_cell: int, points: np.ndarray, radius_sq: np.ndarray
) -> pa.ListArray:
    """For each point in ``home_cell``, list the other cells within its squared search radius."""
    cells_in_range = find_cells_in_range(tree, points, radius_sq + _ROUNDING_SLACK)
    rows, cell_ids = np.hstack(
        [[rows, np.full_like(rows, cell)] for cell, rows in cells_in_range]
    )
    rows, cell_ids = rows[cell_ids != home_cell], cell_ids[cell_ids != home_cell]
    return to_struct_lists(
        np.bincount(rows, minlength=len(points)),
        _cell=np.int32(cell_ids[rows.argsort()]),
    )


def cogroup_by_cell(
    query_df: DataFrame, ref_df: DataFrame, keys: Sequence[str], rows_per_cell: int
) -> PandasCogroupedOps:
    """Cogroup query and reference rows by ``keys`` and ``_cell``, adding a ``_copy`` salt to both sides.

    To handle skew, a hot cell's queries are split across several salts and its reference rows are replicated to each.
    """
    salt_counts_df = (
        query_df.groupBy(*keys, "_cell")
        .count()
        .groupBy("_cell")
        .agg(F.ceil(F.max("count") / rows_per_cell))
    )
    salt_counts = dict(collect_bounded(salt_counts_df, 8 * MAX_CELLS, "cells"))
    salt_counts_array = array_literal(
        [salt_counts.get(cell, 0) for cell in range(max(salt_counts, default=0) + 1)],
        "array<int>",
    )
    num_salts = get(salt_counts_array, col("_cell"))
    salted_query_df = query_df.withColumn("_copy", pmod(F.hash("row_id"), num_salts))
    replicated_ref_df = ref_df.withColumn(
        "_copy", explode(when(num_salts > 0, sequence(lit(0), num_salts - 1)))
    )
    # Both sides may derive from the same DataFrame, and cogroup rejects ambiguous column references.
    groups = [
        df.toDF(*df.columns).groupBy(*keys, "_cell", "_copy")
        for df in (salted_query_df, replicated_ref_df)
    ]
    return groups[0].cogroup(groups[1])


def _search_cells(
    query_df: DataFrame,
    ref_df: DataFrame,
    keys: Sequence[str],
    k: int,
    rows_per_cell: int,
    tree: Split | None = None,
) -> DataFrame:
    """Add the ``neighbours`` found in each query's cell and, if ``tree`` is given, the cells to probe next as ``_onward``."""

    def search_cell(query_table: pa.Table, ref_table: pa.Table) -> pa.Table:
        if not len(query_table):
            return pa.table({})
        points, ref_table = to_matrix(query_table["point"]), ref_table.sort_by("row_id")
        query_idx, ref_idx, distance = np.empty(0, int), np.empty(0, int), np.empty(0)
        if len(ref_table):
            query_idx, ref_idx, distance = _find_nearest_rows(
                points, to_matrix(ref_table["point"]), k
            )
        counts = np.bincount(query_idx, minlength=len(query_table))
        ref_fields = {
            name: ref_table[name].take(ref_idx).combine_chunks()
            for name in ("row_id", "label")
        }
        result = query_table.drop_columns("_copy").append_column(
            "neighbours", to_struct_lists(counts, distance=distance, **ref_fields)
        )
        if tree is None:
            return result
        radius_sq = np.where(counts < k, np.inf, 0)
        np.maximum.at(radius_sq, query_idx, distance)
        return result.append_column(
            "_onward",
            find_other_cells_in_range(
                tree, query_table["_cell"][0].as_py(), points, radius_sq
            ),
        )

    neighbours_df = ref_df.select(
        array(struct(lit(0.0).alias("distance"), "row_id", "label")).alias("neighbours")
    )
    schema = StructType([*query_df.schema, *neighbours_df.schema])
    if tree is not None:
        schema.add("_onward", DataType.fromDDL("array<struct<_cell: int>>"))
    return (
        cogroup_by_cell(query_df, ref_df, keys, rows_per_cell)
        .applyInArrow(search_cell, schema.toNullable())
        .drop("_cell")
    )


def plan_spatial_partitions(
    ref_df: DataFrame, keys: Sequence[str], rows_per_cell: int
) -> Split | int:
    """Build a k-d tree from a bounded sample so that each group has at most about ``rows_per_cell`` rows in a cell."""
    total_rows, max_group_size = (
        ref_df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    num_cells = min(ceil((max_group_size or 0) / rows_per_cell), MAX_CELLS)
    if num_cells <= 1:
        return 0
    sample_size = num_cells * SAMPLE_ROWS_PER_CELL
    sample = (
        ref_df.select("point")
        .sample(min(1.0, sample_size / total_rows), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    leaf_size = ceil(len(sample) / num_cells)
    return build_kd_tree(to_matrix(sample["point"]), leaf_size, ceil(leaf_size / 4))


def nearest_neighbours(
    query_df: DataFrame,
    ref_df: DataFrame,
    k: int,
    keys: Sequence[str] = (),
    rows_per_cell: int = CELL_ROWS,
) -> DataFrame:
    """Add a ``neighbours`` column with up to k (distance, row_id, label) structs per query, nearest first.

    Both inputs need ``row_id`` and ``point`` columns, and ``ref_df`` also needs ``label``. Distances are
    squared Euclidean, with ties broken by the lower ID. Only rows with equal ``keys`` are compared.
    """
    # Among duplicate points, only the k lowest IDs can be selected, so drop the rest.
    # The hash is the leading key only because it sorts much faster than the arrays.
    hashed_df = ref_df.select(
        *keys, "row_id", "label", "point", xxhash64(*keys, "point").alias("_hash")
    )
    ref_df = materialize(
        top_k_per_group(
            hashed_df, ["_hash", *keys, "point"], ["row_id"], k, "_nth"
        ).drop("_hash", "_nth")
    )
    tree = plan_spatial_partitions(ref_df, keys, rows_per_cell)
    ref_df = with_cell_id(ref_df, tree)
    query_df = with_cell_id(query_df, tree)
    if isinstance(tree, int):
        return _search_cells(query_df, ref_df, keys, k, rows_per_cell)

    first_pass_df = materialize(
        _search_cells(query_df, ref_df, keys, k, rows_per_cell, tree)
    )
    second_pass_df = _search_cells(
        first_pass_df.select(*keys, "row_id", "point", inline("_onward")),
        ref_df,
        keys,
        k,
        rows_per_cell,
    )
    candidates_df = second_pass_df.groupBy(*keys, "row_id").agg(
        flatten(collect_list("neighbours")).alias("_rivals")
    )
    is_complete = size("_onward") == 0
    merged_df = (
        first_pass_df.where(~is_complete)
        .join(candidates_df.hint("merge"), [*keys, "row_id"])
        .withColumn(
            "neighbours", F.slice(sort_array(concat("neighbours", "_rivals")), 1, k)
        )
    )
    return (
        first_pass_df.where(is_complete)
        .unionByName(merged_df.drop("_rivals"))
        .drop("_onward")
    )


pickle_module_by_value(__name__)
