"""Scoring a stream with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quern.learning.line import load_line, with_predictions
from quern.streaming.job import StreamJob, require_stream


def run_tip_scoring(bills: DataFrame, model_path: str, job: StreamJob) -> DataFrame:
    """Append tip predictions from a saved linear model, flagging bill totals outside the training range."""
    source_df = require_stream(bills, ["bill_id", "total_bill"])
    scored_df = with_predictions(
        source_df, "total_bill", load_line(source_df.sparkSession, model_path)
    )
    predictions_df = scored_df.select(
        "bill_id", col("predicted").alias("predicted_tip"), "extrapolated"
    )
    return job.append(predictions_df, "predictions")
