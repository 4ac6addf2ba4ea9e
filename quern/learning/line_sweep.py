"""Fit a simple linear regression on many random train/test splits in one pass over the data.

The coefficients and metrics are derived from six sums (sufficient statistics). Rows are randomly assigned once
to blocks whose sizes, except for the last, are multiples of five. Each seed samples its own fifth of the rows in
each block, so the test set is exactly one fifth of all rows, rounded up. Each task computes its block's train and
test sums for a group of seeds, so only partial aggregates are shuffled.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quern.functions.numbers import divide_toward_zero
from quern.learning.splits import POSITION, TEST_SHARE, with_positions
from quern.operators.arrays import pickle_module_by_value
from quern.operators.relational import top_k
from quern.workspace import materialize

BLOCK_ROWS = 4000 * TEST_SHARE.denominator
MAX_SEEDS_PER_GROUP = 50_000
SUMS = ("n", "x", "y", "xx", "xy", "yy")

# R2 thresholds as (train, test). A split underfits if both scores are at or below their thresholds, and
# overfits if the train score is at or above its threshold while the test score is at or below its own.
UNDERFIT_R2 = (0.6, 0.2)
OVERFIT_R2 = (0.9, 0.6)
TOP_SEEDS = 3

# A variance this small relative to the mean square is treated as rounding error in a constant column.
_VARIANCE_TOLERANCE = 1e-12


def holdout_indices(seed: int, block: int, size: int) -> np.ndarray:
    """Return the test row indices for a seed within a block of ``size`` rows."""
    return np.random.default_rng([seed, block]).choice(
        size, ceil(size * TEST_SHARE), replace=False, shuffle=False
    )


def _train_test_sums(
    x: np.ndarray, y: np.ndarray, block: int, seeds: range
) -> pa.Table:
    terms = np.column_stack([np.ones(len(x)), x, y, x * x, x * y, y * y])
    sums = np.empty((len(seeds), 2, len(SUMS)))
    split_masks = np.empty((2, len(x)))
    for seed, seed_sums in zip(seeds, sums):
        split_masks[1] = 0
        split_masks[1, holdout_indices(seed, block, len(x))] = 1
        np.subtract(1, split_masks[1], out=split_masks[0])
        np.matmul(split_masks, terms, out=seed_sums)
    train, test = (
        pa.StructArray.from_arrays(list(sums[:, split_idx].T), SUMS)
        for split_idx in (0, 1)
    )
    return pa.table({"seed": pa.array(seeds, pa.int32()), "train": train, "test": test})


def _variance(sums: Column, axis: str) -> Column:
    mean_square = try_divide(sums[axis * 2], sums["n"])
    variance = mean_square - try_divide(sums[axis], sums["n"]) ** 2
    return when(variance > _VARIANCE_TOLERANCE * mean_square, variance).otherwise(0.0)


def _moments(sums: Column) -> Column:
    x, y, xy = (try_divide(sums[name], sums["n"]) for name in ("x", "y", "xy"))
    return struct(
        sums["n"].cast("bigint").alias("n"),
        x.alias("x"),
        y.alias("y"),
        _variance(sums, "x").alias("xx"),
        (xy - x * y).alias("xy"),
        _variance(sums, "y").alias("yy"),
    )


@dataclass(frozen=True)
class Observations:
    """Observations randomly assigned to a ``block``, with the means used to centre them before summing."""

    rows: DataFrame
    blocks: int
    x_mean: float
    y_mean: float

    @classmethod
    def deal(cls, observations_df: DataFrame, id_column: str) -> "Observations":
        num_rows, x_mean, y_mean = observations_df.agg(
            count("*"), zeroifnull(avg("x")), zeroifnull(avg("y"))
        ).first()
        num_blocks = max(num_rows // BLOCK_ROWS, 1)
        block = least(
            divide_toward_zero(col(POSITION), BLOCK_ROWS), lit(num_blocks - 1)
        )
        blocks_df = with_positions(observations_df, id_column, seed=0).select(
            "x", "y", POSITION, block.alias("block")
        )
        return cls(materialize(blocks_df), num_blocks, x_mean, y_mean)

    def training_rows(self, seed: int) -> DataFrame:
        """Return the training set for a seed."""

        def drop_holdout(rows: pa.Table) -> pa.Table:
            train_indices = np.delete(
                np.arange(len(rows)),
                holdout_indices(seed, rows["block"][0].as_py(), len(rows)),
            )
            return rows.sort_by(POSITION).select(["x", "y"]).take(train_indices)

        return self.rows.groupBy("block").applyInArrow(
            drop_holdout, "x double, y double"
        )

    def _sums_by_seed(self, num_seeds: int) -> DataFrame:
        spark = self.rows.sparkSession
        x_mean = self.x_mean
        y_mean = self.y_mean
        # With few blocks, replicate each across several seed groups so that small datasets still use all cores.
        num_groups = max(
            ceil(spark.sparkContext.defaultParallelism / self.blocks),
            ceil(num_seeds / MAX_SEEDS_PER_GROUP),
        )

        def compute_partial_sums(rows: pa.Table) -> pa.Table:
            rows, (block, seed_group) = rows.sort_by(POSITION), divmod(
                rows["unit"][0].as_py(), num_groups
            )
            x = rows["x"].to_numpy() - x_mean
            y = rows["y"].to_numpy() - y_mean
            return _train_test_sums(
                x, y, block, range(seed_group, num_seeds, num_groups)
            )

        first_unit = col("block").cast("int") * num_groups
        sums_type = f"struct<{', '.join(f'{n}: double' for n in SUMS)}>"
        replicated_df = self.rows.select(
            "x",
            "y",
            POSITION,
            explode(sequence(first_unit, first_unit + num_groups - 1)),
        )
        num_partitions = min(
            self.blocks * num_groups, 64 * spark.sparkContext.defaultParallelism
        )
        by_unit = (
            replicated_df.toDF("x", "y", POSITION, "unit")
            .repartitionById(num_partitions, "unit")
            .groupBy("unit")
        )
        partial_sums_df = by_unit.applyInArrow(
            compute_partial_sums, f"seed int, train {sums_type}, test {sums_type}"
        )
        all_seeds_df = spark.range(0, num_seeds, numPartitions=1).select(
            col("id").cast("int").alias("seed")
        )

        def sum_fields(name: str) -> Column:
            return struct(
                *[zeroifnull(F.sum(f"{name}.{field}")).alias(field) for field in SUMS]
            ).alias(name)

        return (
            partial_sums_df.unionByName(all_seeds_df, True)
            .groupBy("seed")
            .agg(sum_fields("train"), sum_fields("test"))
        )

    def sweep(self, num_seeds: int) -> DataFrame:
        """Return the coefficients and train/test MSE and R2 for each seed from 0. Undefined values are null."""
        splits = {name: col(name) for name in ("train", "test")}
        train, slope = splits["train"], col("slope")

        def mse(split: Column) -> Column:
            bias = split["y"] - train["y"] - slope * (split["x"] - train["x"])
            return (
                F.abs(
                    split["yy"] - 2 * slope * split["xy"] + slope * slope * split["xx"]
                )
                + bias * bias
            )

        return (
            self._sums_by_seed(num_seeds)
            .withColumns({name: _moments(split) for name, split in splits.items()})
            .withColumn("slope", try_divide(train["xy"], train["xx"]))
            .select(
                "seed",
                *[split["n"].alias(f"n_{name}") for name, split in splits.items()],
                slope,
                (train["y"] + self.y_mean - slope * (train["x"] + self.x_mean)).alias(
                    "intercept"
                ),
                *[mse(split).alias(f"mse_{name}") for name, split in splits.items()],
                *[
                    (1 - try_divide(mse(split), split["yy"])).alias(f"r2_{name}")
                    for name, split in splits.items()
                ],
            )
        )


def with_seed_rankings(sweep_df: DataFrame) -> DataFrame:
    """Rank the top three seeds by the lower of their train and test R2, and label up to two as ``extreme``.

    These are the worst 'underfit' split (or the worst overall, as 'fallback') and the worst 'overfit' split.
    """
    sweep_df = materialize(sweep_df)
    r2_train = col("r2_train")
    r2_test = col("r2_test")
    seed = col("seed")
    min_r2 = least(r2_train, r2_test)
    r2_gap = F.abs(r2_train - r2_test)
    is_underfit = (r2_train <= UNDERFIT_R2[0]) & (r2_test <= UNDERFIT_R2[1])
    is_overfit = (r2_train >= OVERFIT_R2[0]) & (r2_test <= OVERFIT_R2[1])
    scored_df = sweep_df.dropna(subset=["r2_train", "r2_test"])

    def take_first_seed(candidates_df: DataFrame, *sort_keys: Column) -> list[int]:
        return [
            row.seed
            for row in candidates_df.orderBy(*sort_keys, r2_gap.desc(), seed).take(1)
        ]

    is_worst_fit = seed.isin(take_first_seed(scored_df, is_underfit.desc(), min_r2))
    is_worst_overfit = seed.isin(
        take_first_seed(scored_df.where(is_overfit & ~is_worst_fit))
    )
    extreme = (
        when(is_worst_fit & is_underfit, "underfit")
        .when(is_worst_fit, "fallback")
        .when(is_worst_overfit, "overfit")
    )
    top_seeds_df = top_k(
        scored_df, [min_r2.desc(), r2_gap, seed], TOP_SEEDS, "sweet_rank"
    ).select("seed", "sweet_rank")
    return sweep_df.join(top_seeds_df, "seed", "left").withColumn("extreme", extreme)


pickle_module_by_value(__name__)
