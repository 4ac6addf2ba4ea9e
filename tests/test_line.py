import math

import numpy as np
import pytest

from quern.learning.line import chart_points, fit_line, with_predictions
from quern.learning.line_sweep import Observations, holdout_indices, with_seed_rankings
from quern.plans.studies.line_fit import run_line_sweep
from tests.support import assert_rows, read_csv_rows, rows_of

POINTS_SCHEMA = "id bigint, x double, y double"


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, None, None, None, None, None, None)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], (3, None, None, None, None, None, None)),
        ([(0.0, 1.0), (1.0, 3.0)], (2, 2.0, 1.0, 0.0, 0.0, 1.0, None)),
        ([(0.0, 0.1), (1.0, 0.1), (5.0, 0.1)], (3, 0.0, 0.1, 0.0, 0.0, None, None)),
    ],
)
def test_undefined_fit_statistics_are_null(table, points, expected):
    assert_rows(
        fit_line(table("x double, y double", *points)).drop("x_min", "x_max"),
        [expected],
    )


def test_predictions_flag_extrapolation(table):
    model_df = fit_line(table("x double, y double", (0.04, 0.04), (0.26, 0.26)))
    examples_df = (
        chart_points(model_df)
        .where("point_kind = 'example'")
        .select("x", "extrapolated")
    )
    assert_rows(examples_df, [(0.0, True), (0.2, False), (0.3, True)])
    scored_df = with_predictions(
        table("x double", (0.26,), (1.0,), (math.nan,), (None,)), "x", model_df
    )
    assert_rows(
        scored_df.drop("x"), [(0.26, False), (1.0, True), (None, None), (None, None)]
    )


@pytest.mark.parametrize("size", [31, 42_347])
def test_sweep_matches_numpy_fit_for_each_seed(table, size):
    rng = np.random.default_rng(size)
    x = 1e4 + rng.normal(size=size)
    y = 3 * x + rng.normal(size=size)
    observations = Observations.deal(
        table(POINTS_SCHEMA, *zip(range(size), x.tolist(), y.tolist())), "id"
    )
    expected = []
    for seed in range(2):
        is_train = np.isin(
            x, [row[0] for row in rows_of(observations.training_rows(seed))]
        )
        slope, intercept = np.polyfit(x[is_train], y[is_train], 1)
        mse_values = [
            np.mean((y - intercept - slope * x)[mask] ** 2)
            for mask in (is_train, ~is_train)
        ]
        r2_scores = [
            1 - mse / y[mask].var()
            for mse, mask in zip(mse_values, (is_train, ~is_train))
        ]
        expected.append(
            pytest.approx(
                (
                    seed,
                    is_train.sum(),
                    math.ceil(size / 5),
                    slope,
                    intercept,
                    *mse_values,
                    *r2_scores,
                )
            )
        )
    assert sorted(rows_of(observations.sweep(2))) == expected


def test_mse_spread_across_seeds_matches_independent_splits(table):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(2, 20_000))
    sweep_df = Observations.deal(
        table(POINTS_SCHEMA, *zip(range(20_000), x.tolist(), y.tolist())), "id"
    ).sweep(1000)
    mse_values = [mse for (mse,) in rows_of(sweep_df.select("mse_test"))]
    assert len(set(mse_values)) == 1000
    assert np.std(mse_values) == pytest.approx(
        np.std(y**2) * math.sqrt(0.8 / 4000), rel=0.1
    )


def test_holdout_membership_across_seeds_is_unique_per_row():
    is_holdout = np.zeros((20_000, 128), bool)
    for seed in range(128):
        is_holdout[holdout_indices(seed, 0, 20_000), seed] = True
    assert len(np.unique(is_holdout, axis=0)) == 20_000 and is_holdout.any(axis=1).all()


def test_slope_is_null_when_training_x_is_constant(table):
    points_df = table(
        POINTS_SCHEMA, *[(n, 0.3 if n else 7.0, float(n)) for n in range(5)]
    )
    outcomes = {
        (row.slope is None, row.r2_test)
        for row in Observations.deal(points_df, "id").sweep(40).collect()
    }
    assert outcomes == {(True, None), (False, None)}


@pytest.mark.parametrize(
    ("last", "picks"),
    [
        ((0.5, 0.2), ["overfit", None, "underfit"]),
        ((0.61, 0.2), ["fallback", "overfit", None]),
    ],
)
def test_ranks_seeds_and_labels_extreme_fits(table, last, picks):
    r2_scores = [
        (0.8, 0.7),
        (0.7, 0.7),
        (0.7, 0.7),
        (0.99, None),
        (0.95, 0.1),
        (0.9, 0.6),
        last,
    ]
    sweep_df = table(
        "seed int, r2_train double, r2_test double",
        *[(seed, *pair) for seed, pair in enumerate(r2_scores)],
    )
    expected = [(0, 3, None), (1, 1, None), (2, 2, None), (3, None, None)]
    expected += [(seed, None, label) for seed, label in enumerate(picks, start=4)]
    assert_rows(
        with_seed_rankings(sweep_df).select("seed", "sweet_rank", "extreme"), expected
    )


def test_sweep_job_saves_best_split(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Years,Pay\n"
        + "".join(f"{n},{2 * n + n * n % 7}\n" for n in range(30))
        + "4,\n"
    )
    sweep_df = run_line_sweep(
        spark, str(tmp_path / "in.csv"), str(tmp_path), "Years", "Pay", seeds=50
    )
    best = sweep_df.where("sweet_rank = 1").first()
    assert (sweep_df.count(), best.n_train, best.n_test) == (50, 24, 6)
    model_df = spark.read.parquet(str(tmp_path / "models/line"))
    assert_rows(model_df.select("slope", "intercept"), [(best.slope, best.intercept)])
    [report] = read_csv_rows(tmp_path / "best_split")
    assert float(report["adjusted_r2_train"]) == pytest.approx(
        1 - (1 - best.r2_train) * 23 / 22
    )
    assert [
        len(read_csv_rows(tmp_path / name))
        for name in ("fitted_line", "example_predictions")
    ] == [200, 3]
    with pytest.raises(ValueError, match="1,000,000"):
        run_line_sweep(
            spark,
            str(tmp_path / "in.csv"),
            str(tmp_path),
            "Years",
            "Pay",
            seeds=1_000_001,
        )
