"""Scratch space and checkpoints on shared storage, so intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quern.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quern-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputing results that are read several times."""
    spark = rows.sparkSession
    folder = files.qualify_path(spark, get_shared_folder(spark))
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{folder}/"):
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, copies: int = 1) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a ``with`` block and unpersist on exit.

    Each partition is replicated on up to ``copies`` executors.
    """
    storage_level = StorageLevel(
        useDisk=True,
        useMemory=True,
        useOffHeap=False,
        deserialized=True,
        replication=copies,
    )
    try:
        rows.persist(storage_level).count()
        yield rows
    finally:
        rows.unpersist()
