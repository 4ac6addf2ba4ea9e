"""Batch and streaming readers for named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quern.sources.csv_files import read_named_csv

# Tables with a fixed schema. Other tables, such as study datasets, use the schema stored in their files.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_epoch bigint",
    "movies": "movie_id bigint, title string, genres string",
    "catalog_entries": (
        "entry_id bigint, kind string, real_name string, ascii_name string, zip_code int, "
        "letter string, ascii_letter string"
    ),
    "vote_requests": "request_id bigint, received_at timestamp, vote_option string, target_topics array<string>",
    "vote_records": "log_offset bigint, record_key string, frame binary, logged_at timestamp",
    "total_updates": (
        "log_offset bigint, topic string, record_key string, vote_option string, vote_count int, "
        "city string, zip_code int, updated_at timestamp"
    ),
    "sensor_messages": "msg_seq bigint, device_id string, topic string, payload string, ts timestamp",
    "device_samples": (
        "sample_id bigint, device_id string, ts timestamp, light_raw int, co2_raw int, gas_raw int, "
        "sound_burst array<int>, low_pulse_us bigint, temperature_c double, humidity_pct double, "
        "motion boolean, clap boolean, probe_ohms bigint"
    ),
}

# Numeric columns of the study datasets, declared here because CSV files carry no type information.
_STUDY_NUMERIC_SCHEMAS = {
    "penguins": (
        "bird_id bigint, bill_length_mm double, bill_depth_mm double, flipper_length_mm double, body_mass_g double"
    ),
    "meal_bills": "bill_id bigint, total_bill double, tip double, party_size int",
}


def get_table_schema(
    spark: SparkSession, table_name: str, path: str
) -> StructType | str:
    """Return a table's declared schema, falling back to the schema of its Parquet files."""
    return SCHEMAS.get(table_name) or spark.read.parquet(path).schema


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table stored in the file or folder ``<data_dir>/<table_name>.parquet``."""
    return spark.read.load(
        f"{data_dir}/{table_name}.parquet", "parquet", SCHEMAS.get(table_name)
    )


def read_source(spark: SparkSession, path: str, table_name: str | None) -> DataFrame:
    """Read Parquet, or a ``.csv`` with a header using the types of ``table_name`` (other columns are strings)."""
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    schema = (
        StructType.fromDDL((SCHEMAS | _STUDY_NUMERIC_SCHEMAS)[table_name])
        if table_name
        else []
    )
    return read_named_csv(
        spark, path, {}, {field.name: field.dataType.simpleString() for field in schema}
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a named table as a stream from the beginning."""
    # The file source requires a folder or a glob; the braces turn a single file name into a glob.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return stream_files(
        spark,
        pattern,
        get_table_schema(spark, table_name, f"{data_dir}/{table_name}.parquet"),
    )
