"""Spatial partitioning with a k-d tree, used both to assign points to tasks and to index them within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from quern.operators.arrays import pickle_module_by_value


@dataclass(frozen=True)
class Split:
    """A k-d tree node. Points below ``cut`` on ``axis`` go to ``low``, the rest to ``high``. Leaves are cell ids."""

    axis: int
    cut: float
    low: "Split | int"
    high: "Split | int"


def build_kd_tree(
    points: np.ndarray,
    max_size: int,
    min_size: int,
    cell_ids: Iterator[int] | None = None,
) -> Split | int:
    """Recursively split cells of more than ``max_size`` points, never creating one with fewer than ``min_size``."""
    cell_ids = cell_ids or count()
    if len(points) <= max_size:
        return next(cell_ids)
    medians = np.median(points, axis=0)
    # With many tied values, the better threshold may be just above the median.
    thresholds = np.stack([medians, np.nextafter(medians, np.inf)])
    counts_below = (points[:, None, :] < thresholds).sum(axis=0)
    smaller_counts = np.minimum(counts_below, len(points) - counts_below)
    scores = np.where(
        smaller_counts >= min_size,
        smaller_counts * np.abs(points - medians).mean(axis=0),
        0,
    )
    candidate, axis = np.unravel_index(scores.argmax(), scores.shape)
    if not scores[candidate, axis] > 0:
        return next(cell_ids)
    is_low = points[:, axis] < thresholds[candidate, axis]
    low, high = points[is_low], points[~is_low]
    split_value = max(
        thresholds[candidate, axis], (low[:, axis].max() + high[:, axis].min()) / 2
    )
    return Split(
        int(axis),
        split_value,
        build_kd_tree(low, max_size, min_size, cell_ids),
        build_kd_tree(high, max_size, min_size, cell_ids),
    )


def assign_points_to_cells(
    tree: Split | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty cell with the row indices of its points."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) and isinstance(node, int):
            yield node, indices
        elif len(indices):
            is_low = points[indices, node.axis] < node.cut
            stack += [(node.low, indices[is_low]), (node.high, indices[~is_low])]


def find_cells_in_range(
    tree: Split | int, points: np.ndarray, squared_radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell id with the indices of the points whose squared distance to it is within their ``squared_radii``."""
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, indices, axis_distances = stack.pop()
        if len(indices) and isinstance(node, int):
            yield node, indices
        elif len(indices):
            signed_distance = points[indices, node.axis] - node.cut
            for child, distance in (
                (node.low, signed_distance),
                (node.high, -signed_distance),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, node.axis] = np.maximum(
                    axis_distances[:, node.axis], distance
                )
                in_range = (
                    np.einsum("ij,ij->i", child_distances, child_distances)
                    <= squared_radii[indices]
                )
                stack.append((child, indices[in_range], child_distances[in_range]))


pickle_module_by_value(__name__)
