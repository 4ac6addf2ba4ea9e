"""Exact-size random splits that depend only on the seed and the row ids.

Rows are shuffled once by numbering them in order of stratum, then hash. Every split is derived from
that ``position``: round-robin assignment keeps both the overall split sizes and the per-stratum counts
within one row of their targets. A seed sweep instead uses a separate hash order for each seed, and
computes only the hash threshold between the splits.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quern.operators.blocks import BLOCK_COLUMN, block_count
from quern.operators.bounded import array_literal
from quern.operators.running import RunningAggregate, with_running_aggregates

POSITION = "position"
TEST_SHARE = Fraction(1, 5)
_MAX_HASH = 2**63 - 1


def with_positions(
    df: DataFrame,
    id_column: str,
    seed: int,
    strata: Sequence[Column | str] = (),
    output_column: str = POSITION,
) -> DataFrame:
    """Add a zero-based row number, ordered by stratum and randomly within each stratum."""
    row_hash = xxhash64(lit(f"{output_column}:{seed}"), col(id_column).cast("bigint"))
    # The high bits of the hash give order-preserving blocks without scanning the data.
    block = struct(
        *strata, shiftright(row_hash, 64 - block_count(df.sparkSession).bit_length())
    )
    hashed_df = df.withColumns({"_draw": row_hash, BLOCK_COLUMN: block})
    numbered_df = with_running_aggregates(
        hashed_df, [], ["_draw", id_column], {output_column: RunningAggregate(lit(1))}
    )
    return numbered_df.select(
        *df.columns, (col(output_column) - 1).alias(output_column)
    )


def is_held_out(fraction: Fraction = TEST_SHARE) -> Column:
    """Return a predicate selecting ``fraction`` of the rows, rounded up overall and either way per stratum."""
    return (
        col(POSITION) * fraction.numerator % fraction.denominator < fraction.numerator
    )


def assign_fold(num_folds: int, position: Column | str = POSITION) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return pmod(position, lit(num_folds)).cast("int")


def seeded_hash(seed: Column, row_id: Column) -> Column:
    """Hash a row id with a seed. Distinct row ids never collide under the same seed."""
    return xxhash64(seed.cast("bigint"), row_id)


def holdout_thresholds(
    df: DataFrame,
    seeds: range,
    class_sizes: Sequence[int],
    fraction: Fraction = TEST_SHARE,
) -> list[list[int]]:
    """Return, per seed and ``label``, the `seeded_hash` with exactly as many rows below it as `is_held_out` selects.

    Hashes are uniform, so for n rows the threshold is within 5 / sqrt(n) of its expected value, as a fraction of the
    hash range, except with probability e**-50. Hashes below that interval are only counted; those in it are sorted.
    """

    def lookup_by_label(values: list[int]) -> Column:
        return array_literal(values, "array<bigint>")[col("label")]

    def interval_bound(sign: int) -> Column:
        bounds = [fraction + sign * 5 / sqrt(max(size, 1)) for size in class_sizes]
        return lookup_by_label(
            [
                min(max(int((bound - 0.5) * 2**64), -_MAX_HASH), _MAX_HASH)
                for bound in bounds
            ]
        )

    holdout_sizes = [
        ceil(end * fraction) - ceil((end - size) * fraction)
        for size, end in zip(class_sizes, accumulate(class_sizes))
    ]
    thresholds_df = (
        df.withColumn("seed", explode(sequence(lit(seeds[0]), lit(seeds[-1]))))
        .select("seed", "label", seeded_hash(col("seed"), col("row_id")).alias("draw"))
        .where(col("draw") <= interval_bound(1))
        .groupBy("seed", "label", greatest("draw", interval_bound(-1)).alias("draw"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy("seed", "label").orderBy("draw")),
        )
        .where(col("reached") > lookup_by_label(holdout_sizes))
        .groupBy("seed", "label")
        .agg(F.min("draw"))
    )
    thresholds = {
        (seed, label): threshold for seed, label, threshold in thresholds_df.collect()
    }
    return [
        [thresholds.get((seed, label), _MAX_HASH) for label in range(len(class_sizes))]
        for seed in seeds
    ]


def with_subset_ranks(
    df: DataFrame, id_column: str, seed: int, num_folds: int, num_rows: int
) -> DataFrame:
    """Add ``rank_in_fold``, a random zero-based rank within each fold, as required by `rank_outside_fold`."""
    fold = assign_fold(num_folds)
    fold_start = fold * lit(num_rows // num_folds).cast("bigint") + least(
        fold, lit(num_rows % num_folds)
    )
    ranked_df = with_positions(df, id_column, seed, [fold], "rank_in_fold")
    return ranked_df.withColumn("rank_in_fold", col("rank_in_fold") - fold_start)


def rank_outside_fold(holdout_fold: Column, num_folds: int, row: Column) -> Column:
    """Return a random zero-based rank that interleaves the training folds, or null for rows in the holdout fold."""
    fold = assign_fold(num_folds, row[POSITION])
    return when(
        fold != holdout_fold,
        row["rank_in_fold"] * (num_folds - 1)
        + fold
        - (fold > holdout_fold).cast("int"),
    )
