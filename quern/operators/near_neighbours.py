"""Approximate nearest neighbours for high-dimensional encoded features, where spatial partitioning prunes poorly.

Rows are sorted by their features under several random feature orders. Each sort order is split into equal-length
runs of rows that share their leading features, and every row's neighbours are searched for within its run.
The cost per order is linear in the row count, and identical rows simply span multiple runs.
"""

import random
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    signum,
    size,
    sort_array,
)

from quern.functions.numbers import divide_toward_zero
from quern.operators.arrays import to_struct_lists, to_matrix, pickle_module_by_value
from quern.operators.bounded import array_literal
from quern.operators.relational import repartition_small_scan
from quern.operators.running import RunningAggregate, with_running_aggregates
from quern.workspace import materialize

RUN_LENGTH = 1024
# Each doubling of the data makes the rows in a run share one more feature, so more orders are needed to maintain recall.
MIN_ORDERS, ORDERS_PER_DOUBLING = 4, 0.75
# A double holds this many base-3 digits exactly.
_KEY_DIGITS = 33
_CANDIDATES_SCHEMA = (
    "row_id bigint, neighbours array<struct<distance: double, row_id: bigint>>"
)


def _sort_key(features: Column) -> Column:
    """Encode the signs of the listed features, in order, as the digits of a base-3 number."""
    return aggregate(
        features, lit(0.0), lambda key, feature: 3 * key + signum(col("point")[feature])
    )


def with_sort_positions(
    points: DataFrame, feature_orders: list[list[int]]
) -> DataFrame:
    """Emit each row once per ``_order``, with ``_place`` as its 1-based rank by those features' signs, then row_id.

    Features that do not fit in one key are handled by additional stable sorts, least significant key first.
    """
    order_ids = array_literal(list(range(len(feature_orders))), "array<int>")
    ranked_df = points.select(
        "row_id",
        "point",
        explode(order_ids).alias("_order"),
        col("row_id").alias("_place"),
    )
    key_features = list(
        zip(*(map(list, batched(order, _KEY_DIGITS)) for order in feature_orders))
    )
    for sort_pass, features in enumerate(reversed(key_features)):
        key = _sort_key(
            array_literal(list(features), "array<array<int>>")[col("_order")]
        )
        keyed_df = (
            (materialize(ranked_df) if sort_pass else ranked_df)
            .withColumnRenamed("_place", "_then")
            .withColumn("_key", key)
        )
        ranked_df = with_running_aggregates(
            keyed_df,
            ["_order"],
            ["_key", "_then"],
            {"_place": RunningAggregate(lit(1))},
        ).drop("_key", "_then")
    return ranked_df


def _find_nearest_in_run(run: pa.Table, k: int) -> pa.Table:
    run = run.sort_by("row_id")
    points = to_matrix(run["point"])
    ids = run["row_id"].to_numpy()
    # Within each row, these scores rank the same as Euclidean distance. float32 is exact for small integer codes.
    points_f32 = points.astype(np.float32)
    distance_scores = points_f32 @ -points_f32.T
    distance_scores += np.square(points_f32).sum(axis=1) / 2
    selected_indices = [np.arange(len(ids))]
    for _ in range(min(k, len(ids) - 1)):
        distance_scores[selected_indices[0], selected_indices[-1]] = np.inf
        selected_indices.append(distance_scores.argmin(axis=1))
    nearest = np.column_stack(selected_indices)[:, 1:]
    distances = np.linalg.norm(points[:, None] - points[nearest], axis=2)
    neighbours = to_struct_lists(
        np.full(len(ids), nearest.shape[1]),
        distance=distances.ravel(),
        row_id=ids[nearest].ravel(),
    )
    return pa.table({"row_id": ids, "neighbours": neighbours})


def find_approx_neighbours(
    points: DataFrame, k: int, run_length: int = RUN_LENGTH, seed: int = 0
) -> DataFrame:
    """Find k approximate nearest neighbours for each ``row_id`` and ``point``, as (distance, row_id), nearest first.

    A row is never its own neighbour. Distances are exact Euclidean distances. Longer runs improve recall.
    """
    if run_length <= k:
        raise ValueError("A run must be longer than the number of neighbours.")
    points = materialize(repartition_small_scan(points))
    num_rows, num_features = points.agg(
        count("*"), coalesce(F.max(size("point")), lit(1))
    ).first()
    num_runs = max(num_rows // run_length, 1)
    rng = random.Random(seed)
    num_orders = max(MIN_ORDERS, ceil(ORDERS_PER_DOUBLING * num_runs.bit_length()))
    ranked_df = with_sort_positions(
        points,
        [rng.sample(range(num_features), num_features) for _ in range(num_orders)],
    )
    # The last run includes the remainder, so that no run is too short to provide k neighbours.
    run_number = least(
        divide_toward_zero(col("_place") - 1, run_length), lit(num_runs - 1)
    )
    candidates_df = (
        ranked_df.select("row_id", "point", "_order", run_number.alias("_run"))
        .groupBy("_order", "_run")
        .applyInArrow(lambda run: _find_nearest_in_run(run, k), _CANDIDATES_SCHEMA)
    )
    merged_neighbours = array_distinct(sort_array(flatten(collect_list("neighbours"))))
    return candidates_df.groupBy("row_id").agg(
        F.slice(merged_neighbours, 1, k).alias("neighbours")
    )


pickle_module_by_value(__name__)
