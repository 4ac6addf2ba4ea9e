"""Tests for random forests stored as node tables, validated against Spark ML predictions."""

import time
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from quern.learning import forests
from quern.learning.models import fit_forest
from quern.learning.scoring import load_classifier
from quern.learning.settings import ForestSetting
from tests.support import assert_rows, rows_of
from tests.test_learning import make_examples


@pytest.fixture
def groves(monkeypatch):
    """Force every forest to train as subforests, and record the row count and model of each Spark ML fit."""
    fits = []
    original_fit = RandomForestClassifier.fit

    def fit_and_record(estimator, df):
        model = original_fit(estimator, df)
        fits.append((df.count(), model))
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_record)
    for name, value in dict(
        WHOLE_FOREST_NODES=0, GROVE_NODES=64, TASK_NODES=40, TASK_CELLS=200
    ).items():
        monkeypatch.setattr(forests, name, value)
    return fits


def make_noisy_examples(table, cardinality):
    rng = np.random.default_rng(0)
    points = rng.integers(0, cardinality, (600, 3)) / (cardinality - 1)
    return make_examples(
        table, points, (points[:, 0] + rng.normal(0, 0.2, 600) > 0.5).astype(int)
    )


@pytest.mark.parametrize("values", [3, 100])
def test_saved_node_table_matches_spark_ml_scores(
    spark, table, groves, tmp_path, values
):
    examples = make_noisy_examples(table, values)
    fit_forest(examples, ForestSetting(5, max_depth=4), 0).save(str(tmp_path))
    forest = load_classifier(spark, str(tmp_path))
    models = [model for _, model in groves]
    binned_df = examples.rows.orderBy("row_id").select(
        array_to_vector(forests._cell(forest.edges)).alias("features")
    )
    scores = (
        sum(
            np.array(
                [row.rawPrediction[1] for row in model.transform(binned_df).collect()]
            )
            for model in models
        )
        / 5
    )
    actual = forest.predict(examples).orderBy("row_id").collect()
    assert [row.score for row in actual] == pytest.approx(scores, abs=1e-9)
    assert all(row.predicted == (row.score > 0.5) for row in actual)
    importances = sum(
        tree.featureImportances.toArray() for model in models for tree in model.trees
    )
    assert [
        importance for _, importance, _ in sorted(rows_of(forest.importances()))
    ] == pytest.approx(importances / importances.sum())


def test_binning_separates_rare_categories_and_uses_quantiles_for_continuous_features(
    table,
):
    points = np.column_stack(
        [np.arange(640.0), np.r_[np.zeros(638), 1, np.inf], np.ones(640)]
    )
    edges = forests.bin_edges(make_examples(table, points, np.arange(640) % 2))
    assert edges == [[20 * step - 0.5 for step in range(1, 32)], [0.5, 1.0], []]
    outlier_df = table("point array<double>", ([-np.inf, np.inf, 7.0],))
    assert rows_of(outlier_df.select(forests._cell(edges).alias("cell"))) == [
        ([1, 3, 1],)
    ]


def test_identically_binned_rows_are_aggregated_with_deterministic_weights(
    table, groves
):
    examples = make_noisy_examples(table, 3)
    setting = ForestSetting(3, max_depth=3, min_leaf=40, max_features="all")
    predictions = fit_forest(examples, setting, 0).predict(examples)
    assert len(groves) == 3 and all(row_count <= 2 * 3**3 for row_count, _ in groves)
    assert predictions.where("label = predicted").count() > 0.75 * examples.size
    repartitioned = replace(examples, rows=examples.rows.repartition(5))
    assert_rows(
        fit_forest(repartitioned, setting, 0).predict(examples), rows_of(predictions)
    )
    root_only_forest = fit_forest(examples, replace(setting, min_leaf=400), 0)
    assert root_only_forest.nodes.count() == 3 and {
        importance for _, importance, _ in rows_of(root_only_forest.importances())
    } == {0}


def test_large_forest_is_trained_as_subforests_of_distinct_trees(table, groves):
    forest = fit_forest(
        make_noisy_examples(table, 100), ForestSetting(5, max_depth=4), 0
    )
    assert sorted(model.getNumTrees for _, model in groves) == [1, 2, 2]
    roots = dict(rows_of(forest.nodes.where("node = 0").select("tree", "decrease")))
    assert sorted(roots) == list(range(5)) and len(set(roots.values())) == 5


@pytest.mark.parametrize("values", [3, 100])
def test_forests_sharing_subforests_match_independent_fits(
    table, groves, monkeypatch, values
):
    monkeypatch.setattr(forests, "_WAVE_TREES", 2)
    examples = make_noisy_examples(table, values)
    settings = [
        ForestSetting(3, 2),
        ForestSetting(2, 2, min_leaf=150),
        ForestSetting(4, 2),
        ForestSetting(2, 2),
    ]
    shared_fits = list(forests.fit_stored_forests(examples, settings, 0))
    assert sum(model.getNumTrees for _, model in groves) == 3 + 2 + 2 + 0
    for setting, forest in zip(settings[2:], shared_fits[2:], strict=True):
        independent_fit = forests.fit_stored_forest(examples, setting, 0)
        assert sorted(rows_of(forest.nodes)) == sorted(rows_of(independent_fit.nodes))


def measure_peak_concurrency(spark, estimated_nodes, actual_nodes):
    """Return the peak numbers of concurrent fits and concurrent saves, using mock subforests."""
    active_steps = []
    peak_concurrency = {"grow": 0, "save": 0}

    def simulate_step(step):
        active_steps.append(step)
        peak_concurrency[step] = max(peak_concurrency[step], active_steps.count(step))
        time.sleep(0.3)
        active_steps.remove(step)

    def fit_subforest(first_tree):
        simulate_step("grow")
        subforest = Mock(totalNumNodes=actual_nodes)
        subforest.write().session().save.side_effect = lambda path: simulate_step(
            "save"
        )
        return subforest

    forests._fit_and_save_subforests(
        spark, "groves", fit_subforest, range(6), estimated_nodes
    )
    return peak_concurrency


def test_subforests_respect_heap_budget_and_are_saved_sequentially(spark, monkeypatch):
    assert measure_peak_concurrency(spark, 10, 10)["save"] == 1
    monkeypatch.setattr(forests, "_heap_bytes", lambda _: 500 << 20)
    assert measure_peak_concurrency(spark, 80_000, 80_000) == {"grow": 1, "save": 1}


def test_actual_subforest_size_determines_fit_concurrency(spark, monkeypatch):
    monkeypatch.setattr(
        forests, "models_in_memory", lambda _, num_nodes: max(1, 400_000 // num_nodes)
    )
    assert measure_peak_concurrency(spark, 300_000, 50_000)["grow"] == min(
        4, spark.sparkContext.defaultParallelism
    )
    assert measure_peak_concurrency(spark, 50_000, 300_000)["grow"] == 1


def test_single_partition_training_data_is_cached_with_replication(
    spark, table, monkeypatch
):
    examples = make_noisy_examples(table, 3)
    storage_levels = []
    df_class = type(examples.rows)
    original_unpersist = df_class.unpersist
    monkeypatch.setattr(
        df_class,
        "unpersist",
        lambda df: storage_levels.append(df.storageLevel) or original_unpersist(df),
    )
    forests.fit_stored_forest(examples, ForestSetting(2, max_depth=1), 0)
    assert [level.replication for level in storage_levels] == [
        min(3, spark.sparkContext.defaultParallelism)
    ]
