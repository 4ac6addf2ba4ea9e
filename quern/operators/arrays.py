"""Moving between Arrow batches and NumPy arrays inside tasks."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(
    points: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    return np.asarray(pc.list_flatten(points), dtype).reshape(len(points), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_struct_lists(
    lengths: np.ndarray, **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    """Flat columns as one list of structs per row, where row i takes the next ``lengths[i]`` entries."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


pickle_module_by_value(__name__)
