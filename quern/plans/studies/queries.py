"""Queries that run the studies and their individual steps over a data directory.

They read the ``websites``, ``penguins``, ``meal_bills`` and ``passengers`` tables, use search budgets
small enough for interactive runs, and write their side outputs to scratch directories.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from quern.learning import features, line, profile, splits
from quern.learning.examples import Examples
from quern.learning.knn import NeighbourModel
from quern.learning.models import fit, fit_forest, fit_logistic, ranked_coefficients
from quern.learning.scoring import run_scoring
from quern.learning.settings import ForestSetting, LogisticSetting
from quern.operators.relational import repartition_small_scan
from quern.plans.studies import species, survival, tips
from quern.plans.studies.website_data import (
    SITE_ID,
    VERDICT,
    is_legitimate,
    find_similar_sites,
    site_examples,
    site_feature_columns,
)
from quern.session import map_concurrently
from quern.sources.tables import read_table
from quern.workspace import create_scratch_folder

log = logging.getLogger(__name__)

ID_COLUMNS = {
    "websites": SITE_ID,
    "penguins": "bird_id",
    "meal_bills": "bill_id",
    "passengers": "passenger_id",
}
# Heuristic baseline for model comparison: the sign of the sum of these three features.
RULE_FEATURES = ("ssl_final_state", "url_of_anchor", "web_traffic")
ELASTIC_NET = LogisticSetting(
    c=0.01, penalty="elasticnet", l1_ratio=0.5, balanced=True, degree=2
)
GRID_START = LogisticSetting(c=0.0002)


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the four tables, and log their first rows."""

    def read_and_log_preview(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        first_rows = profile.preview(df, ID_COLUMNS[name]).collect()
        log.info("First rows of %s:\n%s", name, "\n".join(map(str, first_rows)))
        return df

    return profile.overview(
        dict(zip(ID_COLUMNS, map_concurrently(spark, read_and_log_preview, ID_COLUMNS)))
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric penguin, bill and passenger columns, excluding ids."""
    table_names = ("penguins", "meal_bills", "passengers")
    return profile.describe_numeric(
        {
            name: read_table(spark, data_dir, name).drop(ID_COLUMNS[name])
            for name in table_names
        }
    )


def feature_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contingency table of every website feature against the label."""
    sites = read_table(spark, data_dir, "websites")
    counts = profile.value_counts(sites, site_feature_columns(sites), VERDICT)
    return profile.contingency_table(counts, VERDICT).withColumnRenamed("n", "n_sites")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each website's degree-two terms. Each column's metadata lists its terms under ``names``."""
    sites = repartition_small_scan(read_table(spark, data_dir, "websites")).dropna()
    feature_columns = site_feature_columns(sites)
    term_names = features.polynomial_term_names(feature_columns)
    feature_vector = col("point")
    return sites.withColumn(
        "point", array(*feature_columns).cast("array<double>")
    ).select(
        SITE_ID,
        features.interaction_terms(feature_vector).alias(
            "terms", metadata={"names": term_names[: -len(feature_columns)]}
        ),
        features.square_terms(feature_vector).alias(
            "squares", metadata={"names": term_names[-len(feature_columns) :]}
        ),
    )


def site_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for every website."""
    return find_similar_sites(read_table(spark, data_dir, "websites"))


def _load_site_examples(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> Examples:
    return site_examples(read_table(spark, data_dir, "websites"), seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = species.SEED
) -> DataFrame:
    """Assign the penguins to five folds, stratified by species."""
    birds = (
        read_table(spark, data_dir, "penguins").select("bird_id", "species").dropna()
    )
    shuffled = splits.with_positions(birds, "bird_id", seed, ["species"])
    return shuffled.select(
        *birds.columns, splits.assign_fold(species.FOLDS).alias("fold")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four penguin measurements to z-scores."""
    birds = read_table(spark, data_dir, "penguins").dropna(subset=species.MEASURES)
    z_score_columns = {
        measure: measure.rpartition("_")[0] + "_z" for measure in species.MEASURES
    }
    return features.with_z_scores(birds, z_score_columns).select(
        "bird_id", *z_score_columns.values()
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each penguin so that every species has the same total weight."""
    return features.with_class_weights(
        read_table(spark, data_dir, "penguins").select("bird_id", "species"), "species"
    )


def _load_clean_birds(spark: SparkSession, data_dir: str) -> species.Birds:
    return species.Birds.clean(read_table(spark, data_dir, "penguins"))


def species_dataset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and encoded penguins to a CSV snapshot and read it back."""
    return _load_clean_birds(spark, data_dir).snapshot(
        f"{create_scratch_folder(spark, 'species')}/dataset"
    )


def species_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bird's five nearest labelled neighbours and their majority vote."""
    return species.classify_by_neighbours(read_table(spark, data_dir, "penguins"))


def species_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold species predictions from the decision tree and k-NN models."""
    return species.out_of_fold_predictions(
        _load_clean_birds(spark, data_dir).examples(species.SEED)
    )


def species_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves for the decision tree and k-NN species models."""
    return species.learning_curves(
        _load_clean_birds(spark, data_dir).examples(species.SEED)
    )


def species_study_job(spark: SparkSession, data_dir: str, seeds: int = 20) -> DataFrame:
    """Run the species study end to end."""
    penguins = read_table(spark, data_dir, "penguins")
    return species.run_species_study(
        penguins, create_scratch_folder(spark, "species-study"), seeds
    )


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the big-tip label and encoded features for every valid bill."""
    return tips.feature_matrix(read_table(spark, data_dir, "meal_bills"))


def big_tip_study_job(
    spark: SparkSession, data_dir: str, trees: int = 100
) -> DataFrame:
    """Run the tip study end to end."""
    return tips.run_big_tip_study(
        read_table(spark, data_dir, "meal_bills"),
        create_scratch_folder(spark, "tip-study"),
        trees,
    )


def tip_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of tip on total bill and return it with its training range."""
    return line.fit_line(
        line.select_observations(
            read_table(spark, data_dir, "meal_bills"), "total_bill", "tip"
        )
    )


def line_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip regression with its error metrics, R2 and adjusted R2."""
    return tip_line(spark, data_dir).drop("x_min", "x_max")


def fitted_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart points and example predictions for the tip regression."""
    return line.chart_points(tip_line(spark, data_dir))


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled passengers with sex encoded and missing ages imputed."""
    return survival.clean_passengers(read_table(spark, data_dir, "passengers"))


def passenger_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = survival.SEED
) -> DataFrame:
    """Assign the labelled passengers to an unstratified 80/20 train/test split."""
    labelled = (
        read_table(spark, data_dir, "passengers")
        .select("passenger_id", "survived")
        .dropna()
    )
    shuffled = splits.with_positions(labelled, "passenger_id", seed)
    return shuffled.select(*labelled.columns, splits.is_held_out().alias("is_test"))
