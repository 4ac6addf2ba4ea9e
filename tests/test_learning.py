"""Tests for data splits, metrics and model training, validated against NumPy reference implementations."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import bround, col, expr, lit, struct, transform, when

from quern.learning import features, knn, splits
from quern.learning.examples import BINARY, Examples, TrialSplits
from quern.learning.models import (
    INTERCEPT,
    Fitted,
    fit_forest,
    fit_logistic,
    ranked_coefficients,
)
from quern.learning.settings import ForestSetting, LogisticSetting, NeighbourSetting
from tests.support import (
    assert_rows,
    fit_reference_logistic,
    get_physical_plan,
    rows_of,
)


def make_examples(table, points, labels):
    feature_names = "abcdef"[: points.shape[1]]
    schema = ", ".join(
        ["id bigint, y int", *(f"{name} double" for name in feature_names)]
    )
    df = table(schema, *zip(range(len(labels)), labels.tolist(), *points.T.tolist()))
    return Examples.of(
        df, "id", col("y"), features.passthrough_features(feature_names), BINARY, seed=1
    )


@pytest.fixture(scope="module")
def noisy():
    """Generate categorical, continuous and constant features, with imbalanced labels that depend on an interaction."""
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [rng.integers(-1, 2, (900, 3)), rng.normal(9, 2, 900), np.full(900, 1)]
    )
    signal = points[:, 0] + 2 * points[:, 1] * points[:, 2] + (points[:, 3] - 9) / 2 - 1
    return points, (signal + rng.logistic(size=900) > 0).astype(int)


@pytest.fixture(scope="module")
def examples(table, noisy):
    return make_examples(table, *noisy)


@pytest.fixture(scope="module")
def corner(table):
    """Generate examples that two decision tree splits classify perfectly; feature c is irrelevant."""
    points = np.random.default_rng(1).integers(0, 4, (400, 3)).astype(float)
    return make_examples(
        table, points, ((points[:, 0] > 1) & (points[:, 1] > 0)).astype(int)
    )


def test_positions_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(1003).withColumn(
        "kind", expr("if(id < 700, 'a', if(id < 999, 'b', 'c'))")
    )

    def collect_assignments(source_df, seed):
        positioned_df = splits.with_positions(source_df, "id", seed, ["kind"])
        return sorted(
            rows_of(
                positioned_df.select(
                    "*",
                    splits.assign_fold(5).alias("fold"),
                    splits.is_held_out().alias("test"),
                )
            )
        )

    result = collect_assignments(df, 1)
    assert (
        result
        == collect_assignments(df.repartition(7), 1)
        != collect_assignments(df, 2)
    )
    assert sorted(row[2] for row in result) == list(range(1003))
    assert abs(np.corrcoef([row[2] for row in result[:700]], range(700))[0, 1]) < 0.15
    stratum_sizes = Counter(row[1] for row in result)
    fold_counts = Counter((row[1], row[3]) for row in result)
    assert all(
        abs(fold_counts[stratum, fold] - size / 5) < 1
        for stratum, size in stratum_sizes.items()
        for fold in range(5)
    )
    assert Counter(row[1] for row in result if row[4]) == {"a": 140, "b": 60, "c": 1}


def collect_holdout_masks(examples, trials):
    flags = transform(
        trials.numbers(), lambda trial: trials.is_test(trial, examples.row)
    ).alias("flags")
    return np.array(
        [mask for _, mask in sorted(rows_of(examples.rows.select("row_id", flags)))]
    )


def test_holdout_thresholds_are_exact_for_large_tiny_and_empty_classes(spark):
    df = spark.range(50_001).selectExpr("id AS row_id", "if(id = 0, 2, 0) AS label")
    [thresholds] = splits.holdout_thresholds(df, range(7, 8), [50_000, 0, 1])
    holdout_df = df.where(
        splits.seeded_hash(lit(7), col("row_id")) < lit(thresholds)[col("label")]
    )
    assert_rows(holdout_df.groupBy("label").count(), [(0, 10_000), (2, 1)])


def test_ranks_outside_fold_are_contiguous(spark):
    df = splits.with_subset_ranks(
        splits.with_positions(spark.range(103), "id", 0), "id", 0, 5, 103
    )
    rank_columns = [
        splits.rank_outside_fold(lit(fold), 5, struct(*df.columns)).alias(str(fold))
        for fold in range(5)
    ]
    ranks = rows_of(df.select(*rank_columns))
    assert [sorted(r for r in column if r is not None) for column in zip(*ranks)] == [
        list(range(size)) for size in (82, 82, 82, 83, 83)
    ]


def test_interaction_terms_match_name_order_and_have_no_negative_zero(table):
    [(terms,)] = rows_of(
        table("x array<double>", ([-2.0, 0.0, 3.0],)).select(
            features.interaction_terms(col("x"))
        )
    )
    assert features.polynomial_term_names("abc") == [
        "a",
        "b",
        "c",
        "a b",
        "a c",
        "b c",
        "a^2",
        "b^2",
        "c^2",
    ]
    assert repr(terms) == "[-2.0, 0.0, 3.0, 0.0, -6.0, 0.0]"


LOGISTIC_SETTINGS = [
    LogisticSetting(c=0.01),
    LogisticSetting(c=0.05, penalty="l1", degree=2),
    LogisticSetting(
        c=0.02,
        penalty="elasticnet",
        l1_ratio=0.3,
        balanced=True,
        degree=2,
        interaction_only=False,
    ),
    LogisticSetting(
        c=0.02,
        penalty="elasticnet",
        l1_ratio=0.9,
        balanced=True,
        degree=2,
        interaction_only=False,
    ),
]


def test_saved_logistic_model_matches_reference_solution(
    spark, examples, noisy, tmp_path
):
    fit_logistic(examples, LOGISTIC_SETTINGS[2]).save(str(tmp_path))
    loaded = Fitted.load(spark, str(tmp_path))
    weights, probabilities = fit_reference_logistic(*noisy, LOGISTIC_SETTINGS[2])
    coefficients = dict(rows_of(loaded.coefficients().select("term", "coefficient")))
    assert [coefficients[term] for term in (INTERCEPT, *loaded.terms)] == pytest.approx(
        weights, abs=0.005
    )
    scores = [
        score
        for _, score in sorted(
            rows_of(loaded.predict(examples).select("row_id", "score"))
        )
    ]
    assert scores == pytest.approx(probabilities, abs=0.005)


def test_shared_neighbour_lists_match_per_trial_search(examples, noisy):
    def is_test(trial, row):
        return when(row["row_id"] % (2 + 40 * trial) == 0, False).when(
            row["row_id"] % 3 > 0, True
        )

    points = noisy[0]
    actual = rows_of(knn.find_trial_neighbours(examples, TrialSplits(2, is_test), 3))
    assert len(actual) == (450 + 300) + (22 + 600)
    for row_id, _, trial, _, neighbours in actual:
        train_ids = np.arange(0, 900, 2 + 40 * trial)
        distances = np.square(points[train_ids] - points[row_id]).sum(axis=1).round(6)
        assert [neighbour["row_id"] for neighbour in neighbours] == train_ids[
            distances.argsort(kind="stable")[:3]
        ].tolist()


def test_chart_ranks_exclude_zero_coefficients_and_intercept(spark):
    coefficients = [
        ("a", -3.0),
        ("b", 1.0),
        ("c", 0.0),
        ("d", 2.0),
        ("e", -1.0),
        (INTERCEPT, 9.0),
    ]
    assert_rows(
        ranked_coefficients(spark, coefficients).select(
            "term", "abs_rank", "chart_rank"
        ),
        [
            ("a", 1, 3),
            ("d", 2, 1),
            ("b", 3, 2),
            ("e", 4, 4),
            ("c", 5, None),
            (INTERCEPT, None, None),
        ],
    )


def test_forest_setting_reports_effective_min_leaf_and_max_depth():
    assert [
        ForestSetting(min_split=8, min_leaf=min_leaf).min_leaf for min_leaf in (1, 4, 6)
    ] == [4, 4, 6]
    assert ForestSetting().max_depth == 30


@pytest.fixture
def tasks_of_fits(monkeypatch):
    """Set the per-task budget to 50,000 bytes and record the input partition count of each fit."""
    partition_counts, original_fit = [], Pipeline.fit

    def fit_and_record(pipeline, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(pipeline, df)

    monkeypatch.setattr(Pipeline, "fit", fit_and_record)
    monkeypatch.setattr("quern.learning.examples.TASK_BYTES", 50_000)
    return partition_counts


def test_partition_count_scales_with_term_count(examples, tasks_of_fits):
    for degree in (1, 2):
        fit_logistic(examples, LogisticSetting(c=0.01, degree=degree))
    assert tasks_of_fits == [1, 3]


def test_partition_count_scales_with_tree_count(examples, tasks_of_fits):
    for num_trees in (2, 25):
        fit_forest(examples, ForestSetting(num_trees, max_depth=2), 0)
    assert tasks_of_fits == [1, 4]


def test_fits_on_same_data_reuse_feature_scaling(examples, noisy, monkeypatch):
    fit_logistic(examples, LOGISTIC_SETTINGS[2], centre=False)
    monkeypatch.setattr(Summarizer, "variance", None)
    monkeypatch.setattr(StandardScaler, "fit", None)
    predictions = fit_logistic(examples, LOGISTIC_SETTINGS[3], centre=False).predict(
        examples
    )
    scores = [
        score for _, score in sorted(rows_of(predictions.select("row_id", "score")))
    ]
    assert scores == pytest.approx(
        fit_reference_logistic(*noisy, LOGISTIC_SETTINGS[3])[1], abs=0.005
    )


def test_trial_splits_are_evaluated_once_per_row_not_per_neighbour(table):
    examples_1d = make_examples(table, np.arange(70.0)[:, None], np.arange(70) % 2)
    neighbours_df = knn.find_trial_neighbours(
        examples_1d,
        TrialSplits(70, lambda trial, row: bround(row["row_id"]) == trial),
        1,
    )
    nearest = {
        (row_id, trial, is_test): neighbour["row_id"]
        for row_id, _, trial, is_test, [neighbour] in rows_of(neighbours_df)
    }
    assert nearest == {
        (n, trial, n == trial): abs(n - (n == trial))
        for n in range(70)
        for trial in range(70)
    }
    assert "bround" not in get_physical_plan(neighbours_df)


@pytest.mark.parametrize("test_only", [False, True])
def test_knn_outcome_counts_across_cells_match_brute_force(
    table, monkeypatch, test_only
):
    rng = np.random.default_rng(4)
    ids = np.arange(900)
    strides = [2, 7, 90, 450, 1000]
    points = rng.integers(0, [9, 30], (900, 2)) * [1, 0.1]
    labels = rng.integers(0, 2, 900)
    points[::3], points[1::97] = points[0], points[1::97] * 10
    trials = TrialSplits(
        5,
        lambda n, row: when(
            row["row_id"] % 11 > 0, (row["row_id"] + 1) % lit(strides)[n] > 0
        ),
    )

    expected = Counter()
    for trial, stride in enumerate(strides):
        train_ids = ids[(ids % 11 > 0) & ((ids + 1) % stride == 0)]
        for row_id in np.setdiff1d(ids[ids % 11 > 0], train_ids if test_only else []):
            distances = (
                np.square(points[train_ids] - points[row_id]).sum(axis=1).round(6)
            )
            neighbour_labels = labels[train_ids[distances.argsort(kind="stable")]]
            for setting_idx, k in enumerate((1, 4)):
                predicted = (
                    np.bincount(neighbour_labels[:k]).argmax()
                    if len(neighbour_labels)
                    else None
                )
                expected[
                    setting_idx,
                    trial,
                    row_id not in train_ids,
                    labels[row_id],
                    predicted,
                ] += 1

    monkeypatch.setattr(knn, "CELL_ROWS", 100)
    settings = [NeighbourSetting(1), NeighbourSetting(4)]
    outcomes = knn.count_knn_outcomes(
        make_examples(table, points, labels), settings, trials, test_only
    )
    assert {row[:-1]: row[-1] for row in rows_of(outcomes)} == expected


def test_sparse_trials_do_not_materialize_rows_per_trial(examples, monkeypatch):
    materialized_dfs = []
    original_materialize = knn.materialize
    monkeypatch.setattr(
        knn,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    trials = TrialSplits(20, lambda trial, row: row["row_id"] % 20 != trial)
    outcomes = knn.count_knn_outcomes(examples, [NeighbourSetting()], trials)
    assert_rows(outcomes.groupBy("is_test").sum("n"), [(False, 900), (True, 19 * 900)])
    assert max(df.count() for df in materialized_dfs) <= examples.size
