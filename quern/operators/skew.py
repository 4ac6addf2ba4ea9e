"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from quern.operators.blocks import block_count
from quern.operators.relational import unique_column_name


def compute_salt(df: DataFrame, spread_by: Column | str) -> Column:
    """Return a deterministic salt that spreads a key's rows over as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(spread_by), lit(block_count(df.sparkSession)))


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: Column | str,
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to a lookup table of any size with one row per join key.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no replication cost.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, compute_salt(df, spread_by))
    salted_lookup_df = (
        salted_df.select(*join_keys, salt_col).distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, salt_col], "left").drop(
        salt_col
    )
