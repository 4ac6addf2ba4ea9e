"""Simple linear regression on two columns using ordinary least squares."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    covar_pop,
    create_map,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
)

from quern.functions.numbers import is_present
from quern.sources import files

LINE_SCHEMA = "slope double, intercept double, x_min double, x_max double"
LINE_POINTS = 200


def select_observations(
    df: DataFrame, x_col: str, y_col: str, *extra_cols: str
) -> DataFrame:
    """Select two columns as ``x`` and ``y``, plus ``extra_cols``, dropping rows with any missing value."""
    return df.select(
        *extra_cols,
        col(x_col).cast("double").alias("x"),
        col(y_col).cast("double").alias("y")
    ).dropna()


def adjusted_r2(r2: Column, num_rows: Column, num_features: int = 1) -> Column:
    """Return R2 adjusted for the number of features, or null if there are no residual degrees of freedom."""
    return when(
        num_rows > num_features + 1,
        1 - (1 - r2) * (num_rows - 1) / (num_rows - num_features - 1),
    )


def fit_line(observations_df: DataFrame) -> DataFrame:
    """Fit a line and return one row of coefficients, metrics and x range. The fit is null unless x varies."""
    stats_df = observations_df.agg(
        count("*").alias("n_rows"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        avg("x").alias("x_mean"),
        avg("y").alias("y_mean"),
        when(F.min("x") < F.max("x"), var_pop("x")).alias("x_variance"),
        when(F.min("y") < F.max("y"), var_pop("y")).otherwise(0.0).alias("y_variance"),
        covar_pop("x", "y").alias("covariance"),
    )
    slope = try_divide("covariance", "x_variance")
    mse = F.abs(col("y_variance") - slope * col("covariance"))
    r2 = 1 - try_divide(mse, "y_variance")
    return stats_df.select(
        "n_rows",
        slope.alias("slope"),
        (col("y_mean") - slope * col("x_mean")).alias("intercept"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        adjusted_r2(r2, col("n_rows")).alias("adjusted_r2"),
        "x_min",
        "x_max",
    )


def save_line(model_df: DataFrame, path: str) -> None:
    """Write the fitted coefficients and x range, overwriting any existing model."""
    files.require_safe_to_overwrite(model_df.sparkSession, path)
    model_df.select("slope", "intercept", "x_min", "x_max").write.parquet(
        path, mode="overwrite"
    )


def load_line(spark: SparkSession, path: str) -> DataFrame:
    """Load the single-row model saved at ``path``."""
    return spark.read.schema(LINE_SCHEMA).parquet(
        files.require_path(spark, path, "Saved line")
    )


def _prediction(x: Column) -> dict[str, Column]:
    can_predict = is_present(x) & isnotnull("slope")
    return {
        "predicted": when(can_predict, col("intercept") + col("slope") * x),
        "extrapolated": when(can_predict, ~x.between(col("x_min"), col("x_max"))),
    }


def with_predictions(df: DataFrame, x_col: str, model_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` value and an ``extrapolated`` flag to a batch or streaming DataFrame."""
    model_literals = {
        name: lit(value).cast("double")
        for name, value in model_df.first().asDict().items()
    }
    predictions_df = df.withColumns(model_literals).withColumns(_prediction(col(x_col)))
    return predictions_df.select(*df.columns, "predicted", "extrapolated")


def chart_points(model_df: DataFrame, num_points: int = LINE_POINTS) -> DataFrame:
    """Predict on an evenly spaced 'line' grid over the fitted range and at three rounded 'example' values."""
    x_min, x_max = col("x_min"), col("x_max")
    grid = transform(
        sequence(lit(0), lit(num_points - 2)),
        lambda step: x_min + (x_max - x_min) * step / (num_points - 1),
    )
    decimal_min = x_min.cast("decimal(34,14)")
    decimal_max = x_max.cast("decimal(34,14)")
    examples = [
        F.round(value, 1).cast("double")
        for value in (decimal_min, (decimal_min + decimal_max) / 2, decimal_max)
    ]
    values_by_kind = create_map(
        lit("line"), array_append(grid, x_max), lit("example"), array(*examples)
    )
    return (
        model_df.where(isnotnull("slope"))
        .select("*", explode(values_by_kind).alias("point_kind", "values"))
        .select("*", posexplode("values").alias("place", "x"))
        .withColumns(_prediction(col("x")))
        .select(
            "point_kind",
            (col("place") + 1).alias("point_no"),
            "x",
            "predicted",
            "extrapolated",
        )
    )
