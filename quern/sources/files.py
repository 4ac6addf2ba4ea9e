"""File utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Globs matching the contents of a Spark output directory and of a saved model (Spark ML pipeline or table).
_OUTPUT_FILES_GLOB = "{part-[0-9]*,_SUCCESS,_temporary,.*.crc}"
MODEL_FILES_GLOB = "{metadata,stages," + _OUTPUT_FILES_GLOB.removeprefix("{")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file in a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, otherwise raise FileNotFoundError naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return path


def require_safe_to_overwrite(
    spark: SparkSession, path: str, names: str = _OUTPUT_FILES_GLOB
) -> str:
    """Return ``path`` if it does not exist or contains only previous output matching the glob ``names``.

    Otherwise raise FileExistsError, so that a mistyped output path cannot delete unrelated files.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        output_entries = fs.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(names)
        )
        if fs.getFileStatus(hadoop_path).isFile() or len(output_entries) < len(
            fs.listStatus(hadoop_path)
        ):
            raise FileExistsError(
                f"Not replacing {path}: it holds something other than an earlier output."
            )
    return path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as table metadata, to a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def iter_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the lines of a file, or of a directory's files in name order. Intended for reading headers."""
    java_io = spark._jvm.java.io
    for file_path in matching(spark, f"{path}/[^_.]*") or [path]:
        fs, hadoop_path = get_fs_and_path(spark, file_path)
        stream_reader = java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
        with closing(java_io.BufferedReader(stream_reader)) as reader:
            yield from iter(reader.readLine, None)
