"""Data profiling: table shape, missing values, distributions and feature-label relationships."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from quern.learning.features import is_not_missing
from quern.operators.bounded import create_local_dataframe
from quern.operators.quantiles import exact_quantiles
from quern.operators.relational import union_all

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PREVIEW_ROWS = 5


def preview(df: DataFrame, id_column: str, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by id."""
    return df.orderBy(id_column).limit(num_rows)


def overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type and missing count, along with its table's shape. Scans each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        missing_counts = array(
            *[count_if(~is_not_missing(df, name)) for name in df.columns]
        )
        column_index = col("place")
        return (
            df.agg(count("*").alias("n_rows"), missing_counts.alias("missing"))
            .select("n_rows", posexplode("missing").alias("place", "n_missing"))
            .select(
                lit(table_name).alias("table_name"),
                lit(df.columns)[column_index].alias("column_name"),
                (column_index + 1).alias("column_no"),
                lit([dtype for _, dtype in df.dtypes])[column_index].alias(
                    "column_type"
                ),
                "n_rows",
                lit(len(df.columns)).alias("n_columns"),
                "n_missing",
            )
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def describe_numeric(
    tables: Mapping[str, DataFrame], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quantiles per numeric column, ignoring missing values."""
    key_columns = ["table_name", "column_name"]
    numeric_columns = {
        name: [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        for name, df in tables.items()
    }
    unpivoted_df = union_all(
        tables[name]
        .select(
            lit(name).alias("table_name"),
            *[col(column).cast("double") for column in columns]
        )
        .unpivot("table_name", columns, "column_name", "value")
        for name, columns in numeric_columns.items()
    ).dropna()
    stats_df = unpivoted_df.groupBy(*key_columns).agg(
        count("*").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    all_keys = [
        (name, column)
        for name, columns in numeric_columns.items()
        for column in columns
    ]
    return (
        create_local_dataframe(
            unpivoted_df.sparkSession, all_keys, "table_name string, column_name string"
        )
        .join(stats_df, key_columns, "left")
        .join(
            exact_quantiles(unpivoted_df, key_columns, "value", quantiles),
            key_columns,
            "left",
        )
        .select(
            *key_columns,
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            *quantiles,
            "max_value"
        )
        .fillna({"n_values": 0})
    )


def value_counts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Count rows as ``n`` per feature, label and ``feature_value``, including nulls. For encoded categorical features."""
    unpivoted_df = df.unpivot(label, list(features), "feature", "feature_value")
    return unpivoted_df.groupBy("feature", label, "feature_value").agg(
        count("*").alias("n")
    )


def contingency_table(counts_df: DataFrame, label: str) -> DataFrame:
    """Drop nulls from `value_counts` output and add a zero count for each unobserved label-value combination."""
    non_null_df = counts_df.dropna()
    combinations_df = (
        non_null_df.groupBy("feature")
        .agg(
            collect_set(label).alias(label),
            collect_set("feature_value").alias("feature_value"),
        )
        .withColumn(label, explode(label))
        .withColumn("feature_value", explode("feature_value"))
    )
    return combinations_df.join(non_null_df, combinations_df.columns, "left").fillna(
        {"n": 0}
    )


def modes_by_label(
    counts_df: DataFrame,
    features: Sequence[str],
    label: str,
    mode_labels: Mapping[str, object],
) -> DataFrame:
    """Return each feature's distinct values and one mode column per ``mode_labels`` entry (smallest value on ties)."""
    value = col("feature_value")
    mode_exprs = [
        min_by(
            value,
            when(
                (col(label) == label_value) & value.isNotNull(),
                struct(-col("n"), value),
            ),
        ).alias(name)
        for name, label_value in mode_labels.items()
    ]
    all_features_df = create_local_dataframe(
        counts_df.sparkSession,
        [(name, 0) for name in features],
        "feature string, n bigint",
    )
    return (
        counts_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n_rows"),
            sort_array(collect_set(value)).alias("feature_values"),
            *mode_exprs
        )
    )
