import logging
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from quern.learning.features import polynomial_term_names
from quern.learning.knn import NeighbourModel
from quern.learning.models import Fitted, fit_forest
from quern.learning.scoring import classify_table, run_scoring
from quern.learning.settings import ForestSetting
from quern.plans.studies import queries, species, sql
from quern.plans.studies.species import Birds, run_species_study
from quern.plans.studies.survival import passenger_examples, run_survival_study
from quern.plans.studies.tips import run_big_tip_study
from quern.plans.studies.website_data import convert_arff, run_feature_profile
from quern.sources.csv_files import write_csv
from quern.sources.tables import read_table
from tests.support import (
    assert_rows,
    read_csv_rows,
    fit_reference_logistic,
    rows_of,
    run_sql,
)


def compute_test_accuracy(predictions, label_col, *group_cols):
    accuracy = avg((col(label_col) == col("predicted")).cast("int"))
    return rows_of(predictions.where("is_test").groupBy(*group_cols).agg(accuracy))


def read_reported_test_accuracy(output_dir):
    return {
        row["model"]: float(row["accuracy"])
        for row in read_csv_rows(output_dir / "accuracy")
        if row["side"] == "test"
    }


@pytest.mark.parametrize(("report", "parts"), [(queries.stratified_folds, range(5))])
def test_stratified_folds_split_each_class_evenly(spark, data_dir, report, parts):
    ids, classes, folds = zip(*rows_of(report(spark, data_dir)))
    counts = Counter(zip(classes, folds))
    assert len(set(ids)) == len(ids)
    assert all(
        abs(counts[label, fold] - size / 5) < 1
        for label, size in Counter(classes).items()
        for fold in parts
    )


def test_column_overview_logs_rows_with_lowest_ids(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "quern"):
        queries.column_overview(spark, small_dir)
    for name, key in queries.ID_COLUMNS.items():
        [preview] = [
            message
            for message in caplog.messages
            if message.startswith(f"First rows of {name}")
        ]
        expected = rows_of(
            run_sql(
                small_dir,
                f"SELECT 'Row({key}=' || {key} FROM {name} ORDER BY {key} LIMIT 5",
            )
        )
        assert [
            (line.partition(",")[0],) for line in preview.splitlines()[1:]
        ] == expected


def load_website_arrays(data_dir):
    sites = run_sql(
        data_dir,
        "SELECT * EXCLUDE (site_id) FROM websites WHERE COLUMNS(*) IS NOT NULL",
    )
    values = np.array(rows_of(sites), dtype=float)
    return sites.column_names[:-1], values[:, :-1], (values[:, -1] == 1).astype(int)


def cross_validate_f1(data_dir, params):
    _, features, labels = load_website_arrays(data_dir)
    folds = np.argsort(np.argsort(labels, kind="stable")) % 10
    scores = []
    for is_test in (folds == fold for fold in range(10)):
        _, probabilities = fit_reference_logistic(
            np.vstack([features[~is_test], features[is_test]]), labels[~is_test], params
        )
        predicted = probabilities[-is_test.sum() :] > 0.5
        scores.append(
            2
            * (predicted & labels[is_test]).sum()
            / (predicted.sum() + labels[is_test].sum())
        )
    return np.mean(scores)


def test_learning_curves_improve_with_training_size(spark, data_dir):
    curves = queries.species_learning_curves(spark, data_dir).collect()
    val_scores = {(row.model, row.size_no): row.valid_mean for row in curves}
    assert (
        len(val_scores) == 16
        and val_scores["tree", 8] > 0.9
        and val_scores["knn", 8] > max(val_scores["knn", 1], 0.67)
    )


def test_island_one_hot_encoding_is_case_sensitive(table, tmp_path):
    schema = "bird_id bigint, species string, island string, " + ", ".join(
        f"{m} double" for m in species.MEASURES
    )
    birds = table(
        schema,
        *[
            (n, "s", island, 1.0, 2.0, 3.0, 4.0)
            for n, island in enumerate(["A", "Ny", "ny"])
        ],
    )
    saved_row = Birds.clean(birds).snapshot(str(tmp_path)).where("bird_id = 2").first()
    assert list(zip(saved_row.feature_names, saved_row.features))[4:] == [
        ("island_Ny", 0),
        ("island_ny", 1),
    ]


def test_model_save_and_load_preserves_predictions(spark, small_dir, tmp_path):
    passengers = read_table(spark, small_dir, "passengers")
    model_path = str(tmp_path / "forest")
    forest = fit_forest(passenger_examples(passengers), ForestSetting(5), 0)
    unlabelled = passengers.drop("survived")
    forest.save(model_path)
    expected = rows_of(classify_table(unlabelled, forest, "passenger_id"))
    assert_rows(
        run_scoring(unlabelled, model_path, str(tmp_path), "passenger_id"), expected
    )
    with pytest.raises(ValueError, match="needs the column.* fare, sex"):
        run_scoring(unlabelled.drop("sex", "fare"), model_path, str(tmp_path))


def test_holdout_split_reserves_20_percent_rounded_up(spark, small_dir):
    sizes = dict(
        rows_of(
            queries.passenger_holdout_split(spark, small_dir).groupBy("is_test").count()
        )
    )
    assert sizes[False] == sum(sizes.values()) * 4 // 5


def test_knn_cross_validation_uses_neighbours_from_other_folds(spark, data_dir):
    ids, labels, _, features = map(
        np.array, zip(*sorted(rows_of(run_sql(data_dir, sql.SPECIES_DATASET))))
    )
    result = (
        queries.species_cross_validation(spark, data_dir).orderBy("bird_id").collect()
    )
    rows_by_model = {
        model: [row for row in result if row.model == model]
        for model in ("tree", "knn")
    }
    folds = np.array([row.fold for row in rows_by_model["tree"]])
    for i, row in enumerate(rows_by_model["knn"]):
        distances = np.where(
            folds == row.fold,
            np.inf,
            np.square(features - features[i]).sum(axis=1).round(6),
        )
        votes = Counter(labels[np.lexsort((ids, distances))[:5]])
        assert (row.fold, row.predicted) == (
            folds[i],
            min(votes, key=lambda label: (-votes[label], label)),
        )
    for rows in rows_by_model.values():
        accuracies = [
            np.mean([row.predicted == row.species for row in rows if row.fold == fold])
            for fold in range(5)
        ]
        assert (rows[0].mean_accuracy, rows[0].std_accuracy) == pytest.approx(
            (np.mean(accuracies), np.std(accuracies))
        )
    assert rows_by_model["tree"][0].mean_accuracy > 0.9


def test_feature_profile_prefers_converted_csv_over_arff(spark, tmp_path):
    csv_path, arff_path, output_dir = (
        str(tmp_path / name) for name in ("sites.csv", "sites.arff", "out")
    )
    header = "@relation r\n@attribute port {-1,0,1}\n@attribute verdict {-1,1}\n@data\n"
    with pytest.raises(FileNotFoundError, match="Neither"):
        run_feature_profile(spark, csv_path, arff_path, output_dir)
    (tmp_path / "sites.arff").write_text(header + "1,1\n0,1\n?,1\n?,1\n-1,?\n")
    with pytest.raises(ValueError, match="result not present"):
        run_feature_profile(spark, csv_path, arff_path, output_dir, verdict="result")
    expected = [("port", 5, [-1, 0, 1], 0, None)]
    assert_rows(run_feature_profile(spark, csv_path, arff_path, output_dir), expected)

    convert_arff(spark, arff_path, csv_path)
    (tmp_path / "sites.arff").write_text(header)
    assert_rows(run_feature_profile(spark, csv_path, arff_path, output_dir), expected)
    assert [row["n"] for row in read_csv_rows(tmp_path / "out/counts_by_verdict")] == [
        "1",
        "1",
    ]


def test_species_study(spark, data_dir, tmp_path):
    seed_results = run_species_study(
        read_table(spark, data_dir, "penguins"), str(tmp_path), seeds=6
    ).collect()
    n_rows = len(read_csv_rows(tmp_path / "dataset"))
    for model, min_accuracy in (("tree", 0.9), ("knn", 0.67)):
        rows = [row for row in seed_results if row.model == model]
        rows.sort(key=lambda row: (-row.test_accuracy, -row.train_accuracy, row.seed))
        assert [row.top_rank for row in rows] == [1, 2, 3, None, None, None]
        assert {(row.n_train, row.n_test) for row in rows} == {
            (n_rows * 4 // 5, n_rows - n_rows * 4 // 5)
        }
        assert (
            min_accuracy
            < rows[0].mean_test_accuracy
            == pytest.approx(np.mean([row.test_accuracy for row in rows]))
        )
        assert read_reported_test_accuracy(tmp_path)[model] == pytest.approx(
            rows[0].test_accuracy, abs=0.03
        )
        curve = [
            row
            for row in read_csv_rows(tmp_path / "learning_curves")
            if row["model"] == model
        ]
        assert [int(row["train_size"]) for row in curve] == [
            n_rows * 4 // 5 * (9 * n - 2) // 70 for n in range(1, 9)
        ]
        assert float(curve[-1]["valid_mean"]) > float(curve[0]["valid_mean"])
    expected_counts = {
        "cross_validation": 2,
        "confusion": 18,
        "impurity_importances": 6,
        "permutation_importances": 6,
    }
    assert {
        name: len(read_csv_rows(tmp_path / name)) for name in expected_counts
    } == expected_counts
    assert (
        NeighbourModel.load(spark, str(tmp_path / "models/knn")).known.count()
        == n_rows * 4 // 5
    )


def test_tip_study(spark, data_dir, tmp_path):
    predictions = run_big_tip_study(
        read_table(spark, data_dir, "meal_bills"), str(tmp_path), trees=100
    )
    for _, holdout in (
        predictions.where("is_test").toArrow().to_pandas().groupby("model")
    ):
        positive_scores, negative_scores = (
            holdout.score[holdout.big_tip == label].to_numpy() for label in (1, 0)
        )
        assert (
            1 + np.sign(positive_scores[:, None] - negative_scores).mean()
        ) / 2 >= 0.75
    assert (
        min(dict(compute_test_accuracy(predictions, "big_tip", "model")).values())
        > 0.72
    )
    assert read_csv_rows(tmp_path / "importances")[0]["feature"] == "total_bill"
    abs_coefficients = [
        abs(float(row["coefficient"]))
        for row in read_csv_rows(tmp_path / "coefficients")[:-1]
    ]
    assert abs_coefficients == sorted(abs_coefficients, reverse=True)
    assert not {"tip", "bill_id"} & set(
        Fitted.load(spark, str(tmp_path / "models/forest")).terms
    )


def test_survival_study_is_deterministic_regardless_of_row_order(
    spark, data_dir, tmp_path
):
    def run_study(passengers):
        write_csv(passengers, str(tmp_path / "in.csv"))
        return run_survival_study(
            spark, str(tmp_path / "in.csv"), str(tmp_path), trees=10, max_depth=5
        )

    passengers = read_table(spark, data_dir, "passengers")
    predictions = run_study(passengers)
    n_labelled = passengers.where("survived IS NOT NULL").count()
    assert dict(rows_of(predictions.groupBy("is_test").count())) == {
        False: n_labelled * 4 // 5,
        True: n_labelled - n_labelled * 4 // 5,
    }
    assert compute_test_accuracy(predictions, "survived")[0][0] > 0.75
    assert len(read_csv_rows(tmp_path / "sample_passenger")) == 1
    assert_rows(run_study(passengers.repartition(3)), rows_of(predictions))
