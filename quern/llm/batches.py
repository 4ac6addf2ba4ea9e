"""Helpers for running vectorised text processing on executors in size-bounded chunks."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quern.operators.arrays import pickle_module_by_value

CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``target_size`` by at most one item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and their offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the segments of ``data`` between consecutive offsets as a zero-copy Arrow binary array."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def broadcast_lazy[T](spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast a factory of bounded size and return a getter that builds its result once per worker process."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "result" not in cache:
            # Objects built by earlier jobs on this worker can outlive their broadcast through reference cycles.
            gc.collect()
            cache["result"] = cloudpickle.loads(cache["build"])()
        return cache["result"]

    return get_or_create


def map_texts(
    text: Column,
    return_type: str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each non-null text to a value. Each task calls ``make_transform`` once and applies the result per chunk."""

    @arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for chunk in text_slices(texts, chunk_bytes):
                yield transform(texts[chunk])
            # Arrow's pool retains freed memory; release it so NumPy and the worker's next job can use it.
            pa.default_memory_pool().release_unused()

    return transform_batches(text)


pickle_module_by_value(__name__)
