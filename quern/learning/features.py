"""Feature engineering: encoding, imputation, scaling and polynomial expansion."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    stddev_pop,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from quern.functions.numbers import is_present
from quern.functions.text import recode_values
from quern.operators.bounded import broadcast_if_small, collect_bounded
from quern.operators.quantiles import exact_quantiles
from quern.workspace import materialize

MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """Defines how a feature is derived from a column. Serializable, so it can be saved with the model.

    Strings are encoded using ``codes``, with ``otherwise`` for unmapped values. Any remaining missing values
    are imputed with ``fill``.
    """

    name: str
    column: str
    codes: Mapping[str, float] | None = None
    otherwise: float | None = None
    fill: float | None = None

    def value(self) -> Column:
        value = source = col(f"`{self.column.replace('`', '``')}`")
        if self.codes:
            value = when(
                source.isNotNull(),
                coalesce(recode_values(source, self.codes), lit(self.otherwise)),
            )
        numeric_value = value.cast("double")
        return when(is_present(numeric_value), numeric_value).otherwise(self.fill)


def passthrough_features(
    columns: Sequence[str], fill: float | None = None
) -> list[FeatureSpec]:
    """Create feature specs that pass numeric columns through under the same names."""
    return [FeatureSpec(column, column, fill=fill) for column in columns]


def is_not_missing(df: DataFrame, column: str) -> Column:
    """Return true where a column of any type is neither null nor NaN."""
    can_be_nan = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return is_present(column) if can_be_nan else isnotnull(column)


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique ``id_column`` if it is absent. Generated ids are checkpointed to keep them stable."""
    if id_column in df.columns:
        return df
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))


def one_hot_features(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = False,
    fill: float | None = None,
) -> list[FeatureSpec]:
    """Create a one-hot feature named ``<column>_<value>`` per category of each string column, in code point order.

    Nulls are encoded as ``fill`` in all of the column's features. ``drop_first`` omits each column's first category.
    """
    categories_df = df.unpivot([], list(columns), "column", "value").dropna().distinct()
    categories = sorted(
        collect_bounded(categories_df, MAX_INDICATORS, "distinct values to encode")
    )
    return [
        FeatureSpec(f"{column}_{value}", column, {value: 1}, otherwise=0, fill=fill)
        for column in columns
        for value in [row.value for row in categories if row.column == column][
            1 if drop_first else 0 :
        ]
    ]


def assemble_features(specs: Sequence[FeatureSpec]) -> Column:
    """Assemble the features into a single array of doubles."""
    return array(*[spec.value() for spec in specs])


def exact_median(df: DataFrame, column: str) -> float | None:
    """Compute the exact median of a column, ignoring null and NaN values."""
    non_missing_df = df.where(is_present(column)).select(column)
    return exact_quantiles(non_missing_df, [], column, {"median": 0.5}).first()[
        "median"
    ]


def with_median_fill(df: DataFrame, column: str) -> DataFrame:
    """Impute the column's missing values with its exact median."""
    return df.withColumn(
        column, FeatureSpec(column, column, fill=exact_median(df, column)).value()
    )


def with_z_scores(df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
    """Add z-score columns using the population standard deviation. Constant columns yield 0.

    ``output_names`` maps each input column to the name of its z-score column.
    """
    stddev_exprs = [
        when(F.min(column) < F.max(column), stddev_pop(column))
        for column in output_names
    ]
    means, stddevs = df.agg(
        array(*map(avg, output_names)), array(*stddev_exprs)
    ).first()
    return df.withColumns(
        {
            name: (col(column) - mean) / stddev if stddev else lit(0.0)
            for (column, name), mean, stddev in zip(
                output_names.items(), means, stddevs
            )
        }
    )


def with_class_weights(df: DataFrame, label_column: str) -> DataFrame:
    """Drop unlabelled rows, then add ``class_size`` and a ``weight`` that balances the classes."""
    labelled_df = df.where(isnotnull(label_column))
    class_counts_df = materialize(
        labelled_df.groupBy(label_column).agg(count("*").alias("class_size"))
    )
    weights_df = class_counts_df.withColumn(
        "weight", avg("class_size").over(Window.partitionBy()) / col("class_size")
    )
    return labelled_df.join(broadcast_if_small(weights_df), label_column).select(
        *df.columns, "class_size", "weight"
    )


def polynomial_term_indices(
    num_features: int, degree: int, interaction_only: bool
) -> list[tuple[int, ...]]:
    """Return the feature indices of each polynomial term: linear terms, then pairwise interactions, then squares."""
    if degree not in (1, 2):
        raise ValueError("The polynomial degree must be 1 or 2.")
    terms = [(index,) for index in range(num_features)]
    if degree == 2:
        terms += combinations(range(num_features), 2)
        terms += (
            []
            if interaction_only
            else [(index, index) for index in range(num_features)]
        )
    return terms


def polynomial_term_names(
    features: Sequence[str], degree: int = 2, interaction_only: bool = False
) -> list[str]:
    """Return polynomial term names, such as 'a', 'a b' and 'a^2', in `polynomial_term_indices` order."""
    factor_names = [
        [features[index] for index in term]
        for term in polynomial_term_indices(len(features), degree, interaction_only)
    ]
    return [
        " ".join(names) if len(set(names)) == len(names) else f"{names[0]}^2"
        for names in factor_names
    ]


def interaction_terms(features: Column) -> Column:
    """Return the feature values followed by all pairwise products, normalizing negative zero to 0.0."""

    def multiply_by_remaining(value: Column, index: Column) -> Column:
        return transform(
            F.slice(features, index + 1, size(features)),
            lambda other: value * other + 0.0,
        )

    return flatten(transform(array_prepend(features, 1.0), multiply_by_remaining))


def square_terms(features: Column) -> Column:
    """Square each value in a feature array."""
    return transform(features, lambda value: value * value)
