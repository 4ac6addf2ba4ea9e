"""Linear regression study: measure how sensitive the fit metrics are to the random train/test split."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from quern.learning.features import with_row_ids
from quern.learning.line import (
    adjusted_r2,
    chart_points,
    fit_line,
    load_line,
    select_observations,
    save_line,
)
from quern.learning.line_sweep import Observations, with_seed_rankings
from quern.learning.validation import require_seed_count
from quern.plans.studies.outputs import write_outputs
from quern.sources.csv_files import read_named_csv

log = logging.getLogger(__name__)

SWEEP_SEEDS = 5000


def run_line_sweep(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    x: str,
    y: str,
    seeds: int = SWEEP_SEEDS,
    id_column: str = "row_id",
) -> DataFrame:
    """Regress y on x for many random splits, save the best split's model, and return one row per seed.

    If the file has no ``id_column``, the splits depend on its row order.
    """
    require_seed_count(seeds)
    df = read_named_csv(
        spark, csv_path, {x: "double", y: "double"}, {id_column: "bigint"}
    )
    observations = Observations.deal(
        select_observations(with_row_ids(df, id_column), x, y, id_column), id_column
    )
    sweep = with_seed_rankings(observations.sweep(seeds))

    best_split = (
        sweep.where(col("sweet_rank") == 1)
        .limit(1)
        .withColumns(
            {
                "rmse_train": sqrt("mse_train"),
                "rmse_test": sqrt("mse_test"),
                "adjusted_r2_train": adjusted_r2(col("r2_train"), col("n_train")),
            }
        )
    )
    best_row = best_split.first()
    if best_row is None:
        log.warning("No split gave a line that can be scored, so no model is saved.")
        return sweep
    log.info("Best split: %s", best_row.asDict())
    model_path = f"{output_dir}/models/line"
    save_line(fit_line(observations.training_rows(best_row.seed)), model_path)
    points = chart_points(load_line(spark, model_path))
    tables = {
        "best_split": best_split,
        "example_predictions": points.where(col("point_kind") == "example"),
        "fitted_line": points.where(col("point_kind") == "line"),
    }
    write_outputs(spark, output_dir, tables, {})
    return sweep
