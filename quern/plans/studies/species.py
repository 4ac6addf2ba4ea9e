"""Penguin species classification study: compare a shallow decision tree with k-NN (k=5)."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    stddev_pop,
    when,
)

from quern.learning.examples import Examples, make_cv_trials
from quern.learning.features import (
    FeatureSpec,
    assemble_features,
    passthrough_features,
    one_hot_features,
    with_row_ids,
)
from quern.learning.knn import (
    NeighbourModel,
    classify_leave_one_out,
    majority_label,
    find_trial_neighbours,
)
from quern.learning.models import fit_forest
from quern.learning.settings import NeighbourSetting, Setting, single_tree_setting
from quern.learning.splits import assign_fold
from quern.learning.trees import Tree, shuffle_importance
from quern.learning.validation import (
    learning_curve,
    require_seed_count,
    seed_accuracies,
    seed_trials,
    trial_accuracies,
)
from quern.operators.relational import top_k_per_group
from quern.plans.studies.outputs import by_model, evaluation_tables, write_outputs
from quern.session import map_concurrently, run_concurrently
from quern.sources.csv_files import read_csv, write_csv
from quern.workspace import materialize

log = logging.getLogger(__name__)

BIRD_ID = "bird_id"
MEASURES = ("bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g")
TREE = single_tree_setting(max_depth=5)
KNN = NeighbourSetting(k=5)
MODELS = {"tree": TREE, "knn": KNN}
SEED, SWEEP_SEEDS, BEST_SEEDS = 43, 5000, 3
FOLDS, CURVE_STEPS = 5, 8


@dataclass(frozen=True)
class Birds:
    """Penguin rows and their features: four unscaled measurements and one-hot islands (first category dropped)."""

    rows: DataFrame
    inputs: list[FeatureSpec]

    @classmethod
    def encode(cls, birds: DataFrame) -> "Birds":
        return cls(
            with_row_ids(birds, BIRD_ID),
            passthrough_features(MEASURES)
            + one_hot_features(birds, ["island"], drop_first=True),
        )

    @classmethod
    def clean(cls, penguins: DataFrame) -> "Birds":
        """Drop rows with a missing value in any column and encode the rest."""
        return cls.encode(penguins.dropna())

    def examples(self, seed: int | None = None) -> Examples:
        return Examples.of(self.rows, BIRD_ID, col("species"), self.inputs, seed=seed)

    def snapshot(self, path: str) -> DataFrame:
        """Overwrite a CSV with one column per feature, then read it back with the features as arrays."""
        feature_names = [feature.name for feature in self.inputs]
        # Spark column names are case-insensitive, so prefix colliding headers with their index.
        name_counts = Counter(name.lower() for name in feature_names)
        headers = [
            name if name_counts[name.lower()] == 1 else f"{index}_{name}"
            for index, name in enumerate(feature_names)
        ]
        feature_columns = [
            feature.value().alias(header)
            for feature, header in zip(self.inputs, headers)
        ]
        wide_df = self.rows.select(BIRD_ID, *feature_columns, "species")
        write_csv(wide_df, path)
        # Island names may contain any character, so select the features by position.
        positional_names = [f"input_{index}" for index in range(len(self.inputs))]
        saved_df = read_csv(wide_df.sparkSession, path, wide_df.schema).toDF(
            BIRD_ID, *positional_names, "species"
        )
        return saved_df.select(
            BIRD_ID,
            "species",
            lit(feature_names).alias("feature_names"),
            array(*positional_names).alias("features"),
        )


def classify_by_neighbours(penguins: DataFrame, k: int = KNN.k) -> DataFrame:
    """Return the leave-one-out labelled neighbours and majority-vote species for each bird with complete features."""
    birds = Birds.encode(penguins.dropna(subset=["island", *MEASURES]))
    points = birds.rows.select(
        col(BIRD_ID).alias("row_id"),
        col("species").alias("label"),
        assemble_features(birds.inputs).alias("point"),
    )
    return classify_leave_one_out(points, k).select(
        col("row_id").alias(BIRD_ID),
        col("label").alias("species"),
        col("neighbours.row_id").alias("neighbour_ids"),
        "predicted",
    )


def _score_both_models(
    spark: SparkSession, score_fn: Callable[[Setting], DataFrame]
) -> DataFrame:
    results = map_concurrently(
        spark, lambda setting: materialize(score_fn(setting)), MODELS.values()
    )
    return by_model(dict(zip(MODELS, results)))


def _aggregate_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """Return the mean and standard deviation of fold accuracy, exactly one row for each of the two models."""
    return fold_scores.groupBy("model").agg(
        avg("test_accuracy").alias("mean_accuracy"),
        stddev_pop("test_accuracy").alias("std_accuracy"),
    )


def out_of_fold_predictions(examples: Examples) -> DataFrame:
    """Return each model's out-of-fold predictions with the mean and standard deviation of its fold accuracy."""
    spark = examples.rows.sparkSession
    fold = assign_fold(FOLDS)

    def fit_and_predict_fold(test_fold: int) -> Column:
        tree = Tree.of(fit_forest(examples.where(fold != test_fold), TREE, SEED))
        return when(fold == test_fold, tree.prediction())

    def predict_with_tree() -> DataFrame:
        predicted = coalesce(
            *map_concurrently(spark, fit_and_predict_fold, range(FOLDS))
        )
        return examples.rows.select(
            "row_id", "label", fold.alias("fold"), predicted.alias("predicted")
        )

    def predict_with_knn() -> DataFrame:
        neighbours = find_trial_neighbours(
            examples, make_cv_trials(FOLDS), KNN.k, test_only=True
        )
        predicted = majority_label(col("neighbours"))
        return neighbours.select(
            "row_id", "label", col("trial").alias("fold"), predicted.alias("predicted")
        )

    predictions = materialize(
        by_model(
            dict(
                zip(
                    MODELS, run_concurrently(spark, predict_with_tree, predict_with_knn)
                )
            )
        )
    )
    is_correct = (col("label") == col("predicted")).cast("int")
    fold_scores = predictions.groupBy("model", "fold").agg(
        avg(is_correct).alias("test_accuracy")
    )
    return predictions.join(
        broadcast(_aggregate_fold_scores(fold_scores)), "model"
    ).select(
        "model",
        col("row_id").alias(BIRD_ID),
        examples.class_name("label").alias("species"),
        "fold",
        examples.class_name("predicted").alias("predicted"),
        "mean_accuracy",
        "std_accuracy",
    )


def learning_curves(examples: Examples) -> DataFrame:
    """Compute both models' accuracy at increasing training set sizes."""
    spark = examples.rows.sparkSession
    return _score_both_models(
        spark,
        lambda setting: learning_curve(examples, setting, CURVE_STEPS, FOLDS, SEED),
    )


def _rank_sweep_results(sweep: DataFrame) -> DataFrame:
    order_by = [desc("test_accuracy"), desc("train_accuracy"), "seed"]
    top_seeds = top_k_per_group(
        sweep, ["model"], order_by, BEST_SEEDS, "top_rank"
    ).select("model", "seed", "top_rank")
    mean_accuracy = avg("test_accuracy").over(Window.partitionBy("model"))
    return sweep.withColumn("mean_test_accuracy", mean_accuracy).join(
        top_seeds, ["model", "seed"], "left"
    )


def _save_best_models(
    examples: Examples, best_seeds: dict[str, int], output_dir: str
) -> None:
    is_test = {
        name: seed_trials(examples, seed, 1).is_test(lit(0), examples.row)
        for name, seed in best_seeds.items()
    }
    tree = fit_forest(examples.where(~is_test["tree"]), TREE, best_seeds["tree"])
    knn = NeighbourModel(
        examples.rows.where(~is_test["knn"]), examples.signature, KNN.k
    )
    models = {"tree": tree, "knn": knn}
    predictions = {
        name: model.predict(examples).select(
            is_test[name].alias("is_test"),
            examples.class_name("label").alias("actual"),
            examples.class_name("predicted").alias("predicted"),
        )
        for name, model in models.items()
    }
    permutation_importances = shuffle_importance(
        Tree.of(tree), examples, best_seeds["tree"]
    )
    tables = evaluation_tables(by_model(predictions)) | {
        "impurity_importances": tree.importances(),
        "permutation_importances": permutation_importances.drop("drops").orderBy(
            desc("mean_drop"), "feature"
        ),
    }
    write_outputs(examples.rows.sparkSession, output_dir, tables, models)


def _run_seed_sweep(examples: Examples, seeds: int, output_dir: str) -> DataFrame:
    spark = examples.rows.sparkSession
    sweep = _rank_sweep_results(
        _score_both_models(
            spark, lambda setting: seed_accuracies(examples, setting, seeds)
        )
    )
    best_seeds = dict(
        sweep.where(col("top_rank") == 1).select("model", "seed").collect()
    )
    log.info("Best seed of each model: %s", best_seeds)
    _save_best_models(examples, best_seeds, output_dir)
    return sweep


def _fold_accuracies(examples: Examples) -> DataFrame:
    spark = examples.rows.sparkSession
    folds = make_cv_trials(FOLDS)
    return _aggregate_fold_scores(
        _score_both_models(
            spark, lambda setting: trial_accuracies(examples, setting, folds)
        )
    )


def run_species_study(
    penguins: DataFrame, output_dir: str, seeds: int = SWEEP_SEEDS
) -> DataFrame:
    """Evaluate a decision tree and a k-NN model on many random splits, and save each from its best split.

    Returns one row per model and seed. Writes the dataset, evaluations and learning curves to ``output_dir``.
    """
    require_seed_count(seeds)
    birds = Birds.clean(penguins)
    examples = birds.examples(SEED)
    sweep, *_ = run_concurrently(
        penguins.sparkSession,
        lambda: _run_seed_sweep(examples, seeds, output_dir),
        lambda: write_csv(_fold_accuracies(examples), f"{output_dir}/cross_validation"),
        lambda: write_csv(
            learning_curves(examples).orderBy("model", "size_no"),
            f"{output_dir}/learning_curves",
        ),
        lambda: birds.snapshot(f"{output_dir}/dataset"),
    )
    return sweep
