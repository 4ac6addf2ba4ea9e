"""Batch inference on unlabelled rows using only a saved classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, get, lit, map_from_arrays

from quern.learning.examples import Signature
from quern.learning.features import assemble_features, with_row_ids
from quern.learning.forests import StoredForest
from quern.learning.knn import NeighbourModel
from quern.learning.models import Fitted, Model


def load_classifier(spark: SparkSession, path: str) -> Model | NeighbourModel:
    """Load the classifier that a study saved at ``path``, inferring its type from the metadata."""
    _, metadata = Signature.load(spark, path)
    return (
        NeighbourModel
        if "k" in metadata
        else StoredForest if "edges" in metadata else Fitted
    ).load(spark, path)


def classify_table(
    table: DataFrame, model: Model | NeighbourModel, id_column: str
) -> DataFrame:
    """Return each row's id, preprocessed ``inputs`` and ``predicted`` class name.

    The prediction is null if the row is missing an input that the model cannot impute.
    """
    inputs = model.signature.inputs
    classes = model.signature.classes
    if missing_columns := sorted(
        {feature.column for feature in inputs} - set(table.columns)
    ):
        raise ValueError(f"The model needs the column(s) {', '.join(missing_columns)}.")
    row_id = col(id_column).cast("bigint").alias("row_id")
    feature_array = assemble_features(inputs).alias("point")
    features_df = with_row_ids(table, id_column).select(row_id, feature_array)
    is_complete = forall("point", lambda value: value.isNotNull())
    return (
        model.classify(features_df.where(is_complete))
        .unionByName(features_df.where(~is_complete), True)
        .select(
            col("row_id").alias(id_column),
            map_from_arrays(lit([feature.name for feature in inputs]), "point").alias(
                "inputs"
            ),
            get(lit(list(classes)), col("predicted")).alias("predicted"),
        )
    )


def run_scoring(
    table: DataFrame, model_path: str, output_dir: str, id_column: str = "row_id"
) -> DataFrame:
    """Classify a table with a saved model, write the result to a new ``predictions`` directory and read it back."""
    predictions_df = classify_table(
        table, load_classifier(table.sparkSession, model_path), id_column
    )
    predictions_df.write.parquet(f"{output_dir}/predictions")
    return table.sparkSession.read.schema(predictions_df.schema).parquet(
        f"{output_dir}/predictions"
    )
