"""Read and write JSON array files, the interchange format used by browsers and catalogs.

Large results are written as a directory of bounded-length arrays, with file name order preserving row order,
so no task holds more than one array at a time. Large external arrays are read in parallel by multiple tasks.
"""

from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    ltrim,
    map_filter,
    map_values,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from quern.operators.blocks import BLOCK_COLUMN
from quern.operators.bounded import create_local_dataframe
from quern.operators.running import RunningAggregate, with_running_aggregates
from quern.sources import files
from quern.workspace import materialize

ROWS_PER_FILE = 100_000
MAX_WHOLE_FILE_BYTES = 64 << 20
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def write_json_arrays(
    rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite the directory at ``path`` with files that each contain one JSON array of row objects."""

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            chain.from_iterable(batch[0].to_pylist() for batch in batches),
            rows_per_file,
        ):
            yield pa.record_batch({"value": ["[\n" + ",\n".join(chunk) + "\n]"]})

    json_objects = rows.select(to_json(struct("*"), KEEP_NULLS_OPTIONS))
    json_arrays = json_objects.mapInArrow(to_json_arrays, "value string")
    json_arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(
        files.require_safe_to_overwrite(rows.sparkSession, path)
    )
    if not files.get_total_size(rows.sparkSession, path):
        create_local_dataframe(rows.sparkSession, [("[]",)], "value string").write.mode(
            "overwrite"
        ).text(path)


def write_json_object(row: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one top-level JSON object, overwriting the directory at ``path``."""
    row.write.mode("overwrite").options(**KEEP_NULLS_OPTIONS).json(
        files.require_safe_to_overwrite(row.sparkSession, path)
    )


def _read_array_elements(
    spark: SparkSession, path: str, element_type: DataType
) -> DataFrame:
    # Use from_json because Spark's JSON reader rejects an entire array if it contains a null element.
    file_contents = spark.read.text(
        files.require_path(spark, path, "JSON input"), wholetext=True
    )
    json_text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    parsed = from_json(json_text, ArrayType(element_type), {"mode": "FAILFAST"})
    return file_contents.select(posexplode(parsed).alias("position", "element")).where(
        isnotnull("element")
    )


def _split_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """Split JSON arrays of any size into one row per object, with the raw JSON in ``text``.

    Files are split into fragments at every closing brace. Running quote counts and nesting depth identify
    which braces end a top-level element, and each element's fragments are then concatenated.
    """
    partition_cols = ["file"]
    without_escapes = regexp_replace("value", r"\\.", "")
    fragments = spark.read.text(path, lineSep="}").select(
        "value",
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        monotonically_increasing_id().alias("place"),
        transform(
            split(without_escapes, '"'),
            lambda segment: regexp_count(segment, lit("[{]")),
        ).alias("braces"),
    )
    quote_count = size("braces") - 1
    with_quote_counts = materialize(
        with_running_aggregates(
            materialize(fragments),
            partition_cols,
            ["place"],
            {"quotes": RunningAggregate(quote_count)},
        )
    )
    closes_object = col("quotes") % 2 == 0
    unquoted_brace_counts = F.filter(
        "braces", lambda _, i: (col("quotes") - quote_count + i) % 2 == 0
    )
    depth_delta = aggregate(
        unquoted_brace_counts,
        -closes_object.cast("int"),
        lambda acc, count: acc + count,
    )
    with_depth = materialize(
        with_running_aggregates(
            with_quote_counts,
            partition_cols,
            ["place"],
            {"depth": RunningAggregate(depth_delta)},
        )
    )
    ends_element = closes_object & (col("depth") == 0)
    with_element_counts = with_running_aggregates(
        with_depth,
        partition_cols,
        ["place"],
        {"ended": RunningAggregate(ends_element.cast("int"))},
    )
    element_text = array_join(
        sort_array(collect_list(struct("place", "value")))["value"], "}"
    )
    elements = with_element_counts.groupBy(
        "file", col("ended") - ends_element.cast("int")
    ).agg(element_text.alias("text"))
    return elements.where(~col("text").rlike(r"\A[^{]*\]\s*\z")).select(
        concat(regexp_replace("text", r"\A[^{]*", ""), lit("}")).alias("text")
    )


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the JSON array files at ``path``, returning one row per non-null element.

    If no file exceeds ``whole_file_bytes``, each file is parsed whole, which avoids a shuffle.
    """
    if (
        files.get_max_file_size(spark, files.require_path(spark, path, "JSON input"))
        <= whole_file_bytes
    ):
        return _read_array_elements(spark, path, StructType.fromDDL(schema)).select(
            "element.*"
        )
    return _split_json_objects(spark, path).select(
        inline(array(from_json("text", schema, {"mode": "FAILFAST"})))
    )


def read_json_arrays_any_case(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read flat objects like `read_json_arrays`, but match property names case-insensitively.

    The additional ``position`` column is the element's zero-based index in its array.
    """

    def get_property(name: str) -> Column:
        matches = map_filter("element", lambda key, _: lower(key) == name.lower())
        return try_element_at(map_values(matches), lit(-1))

    elements = _read_array_elements(spark, path, MapType(StringType(), StringType()))
    columns = [
        get_property(f.name).cast(f.dataType).alias(f.name)
        for f in StructType.fromDDL(schema)
    ]
    return elements.select("position", *columns)
