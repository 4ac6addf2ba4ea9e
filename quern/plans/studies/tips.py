"""Tip study: predict whether a bill's tip exceeds the big-tip threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quern.learning.examples import BINARY, Examples
from quern.learning.features import (
    FeatureSpec,
    assemble_features,
    passthrough_features,
    one_hot_features,
    with_row_ids,
)
from quern.learning.models import fit_forest, fit_logistic
from quern.learning.settings import FULL_DEPTH, ForestSetting, LogisticSetting
from quern.learning.splits import is_held_out
from quern.plans.studies.outputs import by_model, evaluation_tables, write_outputs
from quern.session import run_concurrently
from quern.workspace import materialize

BILL_ID = "bill_id"
NUMERIC_COLUMNS = ("total_bill", "party_size")
CATEGORICAL_COLUMNS = ("sex", "smoker", "day_name", "meal")
# Tips strictly above this amount are labelled as big.
BIG_TIP_THRESHOLD = 3
SEED, TREES = 42, 2000


def _is_big_tip() -> Column:
    return (col("tip") > BIG_TIP_THRESHOLD).cast("int")


def _encode_bills(bills: DataFrame) -> tuple[DataFrame, list[FeatureSpec]]:
    """Return the valid bills and their feature specs, which exclude the tip to avoid label leakage."""
    valid_bills = with_row_ids(bills.dropna(subset=["tip", *NUMERIC_COLUMNS]), BILL_ID)
    return valid_bills, passthrough_features(NUMERIC_COLUMNS) + one_hot_features(
        valid_bills, CATEGORICAL_COLUMNS, fill=0
    )


def feature_matrix(bills: DataFrame) -> DataFrame:
    """Return each valid bill's label and features, one-hot encoded without dropping a category."""
    valid_bills, specs = _encode_bills(bills)
    return valid_bills.select(
        BILL_ID,
        _is_big_tip().alias("big_tip"),
        lit([spec.name for spec in specs]).alias("feature_names"),
        assemble_features(specs).alias("features"),
    )


def run_big_tip_study(
    bills: DataFrame,
    output_dir: str,
    trees: int = TREES,
    max_depth: int = FULL_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit, evaluate and save logistic regression and random forest models; return their scores for each valid bill."""
    spark = bills.sparkSession
    valid_bills, specs = _encode_bills(bills)
    examples = Examples.of(valid_bills, BILL_ID, _is_big_tip(), specs, BINARY, seed)
    training = examples.where(~is_held_out())
    logistic, forest = run_concurrently(
        spark,
        lambda: fit_logistic(training, LogisticSetting(), standardize=False),
        lambda: fit_forest(training, ForestSetting(trees, max_depth), seed),
    )
    models = {"logistic": logistic, "forest": forest}
    predictions = materialize(
        by_model(
            {name: model.predict(examples) for name, model in models.items()}
        ).select(
            "model",
            col("row_id").alias(BILL_ID),
            col("label").alias("big_tip"),
            is_held_out().alias("is_test"),
            "score",
            "predicted",
        )
    )
    tables = evaluation_tables(predictions.withColumnRenamed("big_tip", "actual"))
    tables |= {
        "coefficients": logistic.coefficients(),
        "importances": forest.importances(),
    }
    write_outputs(spark, output_dir, tables, models)
    return predictions
