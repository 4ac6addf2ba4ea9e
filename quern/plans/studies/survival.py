"""Survival study: predict passenger survival from class, sex, age, relatives aboard and fare."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from quern.functions.text import recode_values
from quern.learning.examples import Examples
from quern.learning.features import (
    FeatureSpec,
    passthrough_features,
    exact_median,
    with_median_fill,
    with_row_ids,
)
from quern.learning.models import fit_forest
from quern.learning.settings import FULL_DEPTH, ForestSetting
from quern.learning.splits import is_held_out
from quern.plans.studies.outputs import by_model, evaluation_tables, write_outputs
from quern.sources.csv_files import read_named_csv
from quern.workspace import materialize

log = logging.getLogger(__name__)

PASSENGER_ID = "passenger_id"
CSV_COLUMNS = {
    "survived": "int",
    "pclass": "int",
    "sex": "string",
    "age": "double",
    "sib_sp": "int",
    "parch": "int",
    "fare": "double",
}
SEX_CODES = {"female": 0, "male": 1}
FEATURE_COLUMNS = ("pclass", "sex_code", "age", "sib_sp", "parch", "fare")
# Fill value for features still missing after imputation. It is below every valid value, so a tree split can isolate it.
MISSING_SENTINEL = -1
CLASS_NAMES = ["Did Not Survive", "Survived"]
SEED, TREES = 42, 10_000


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Drop unlabelled passengers, encode sex and impute missing ages with the median."""
    labelled = passengers.where(isnotnull("survived")).withColumn(
        "sex_code", recode_values("sex", SEX_CODES)
    )
    return with_median_fill(labelled, "age").select(
        PASSENGER_ID, "survived", *FEATURE_COLUMNS
    )


def passenger_examples(passengers: DataFrame, seed: int | None = None) -> Examples:
    """Build labelled examples, storing the `clean_passengers` preprocessing as feature specs for models to reuse."""
    labelled = with_row_ids(passengers, PASSENGER_ID).where(isnotnull("survived"))
    overrides = {
        "sex_code": FeatureSpec("sex_code", "sex", SEX_CODES, fill=MISSING_SENTINEL),
        "age": FeatureSpec(
            "age",
            "age",
            fill=(
                MISSING_SENTINEL
                if (median := exact_median(labelled, "age")) is None
                else median
            ),
        ),
    }
    specs = [
        overrides.get(spec.name, spec)
        for spec in passthrough_features(FEATURE_COLUMNS, fill=MISSING_SENTINEL)
    ]
    label = lit(CLASS_NAMES)[col("survived")]
    return Examples.of(
        labelled, PASSENGER_ID, label, specs, CLASS_NAMES, seed, stratified=False
    )


def run_survival_study(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    trees: int = TREES,
    max_depth: int = FULL_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit and evaluate a random forest on an 80/20 train/test split, and return all predictions."""
    passengers = read_named_csv(spark, csv_path, CSV_COLUMNS, {PASSENGER_ID: "bigint"})
    examples = passenger_examples(passengers, seed)
    forest = fit_forest(
        examples.where(~is_held_out()), ForestSetting(trees, max_depth), seed
    )
    predictions = materialize(
        forest.predict(examples).withColumn("is_test", is_held_out())
    )

    passenger_id = col("row_id").alias(PASSENGER_ID)
    sample = (
        predictions.where("is_test")
        .orderBy("row_id")
        .limit(1)
        .join(examples.rows, "row_id")
    )
    feature_values = [
        col("point")[index].alias(name) for index, name in enumerate(FEATURE_COLUMNS)
    ]
    sample_prediction = sample.select(passenger_id, *feature_values, "predicted")
    log.info(
        "A held-out passenger and the prediction: %s",
        sample_prediction.first().asDict(),
    )
    tables = evaluation_tables(
        by_model({"forest": predictions.withColumnRenamed("label", "actual")})
    )
    write_outputs(
        spark,
        output_dir,
        tables | {"sample_passenger": sample_prediction},
        {"forest": forest},
    )
    return predictions.select(
        passenger_id, col("label").alias("survived"), "is_test", "predicted"
    )
