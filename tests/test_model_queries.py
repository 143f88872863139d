"""End-to-end tests of the model queries, evaluated by accuracy on synthetic holdout races."""

import pytest

from startgate.ml import families
from startgate.queries import models, streams
from tests import builders
from tests.builders import make_race_file, collect_dicts


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = builders.make_race_history(82)
    edge_case_rows = [
        *make_race_file(
            "odd names",
            ["", "two\nlines", "", "Zoë"],
            date="January 5, 2023",
            country=None,
            rank="",
        )
        * 2,
        *make_race_file("rejected", ["Athlete 00", None]),
    ]
    return builders.write_data_dir(
        tmp_path_factory.mktemp("races"),
        raw_results=rows[:1600] + edge_case_rows,
        start_lists=rows[1600:] + edge_case_rows[-2:],
        new_results=rows[1580:],
        race_pages=builders.make_site(rows[:800]),
    )


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    """Reduce the ensemble sizes, since the small test dataset needs only a few trees."""
    monkeypatch.setitem(families.DEFAULT_HYPERPARAMS["rf"], "n_trees", 20)
    monkeypatch.setitem(families.DEFAULT_HYPERPARAMS["gb"], "n_trees", 4)
    monkeypatch.setitem(models.WORKING_SETTINGS["gb"], "n_trees", 4)


def f1(predictions, prediction_col: str) -> float:
    return (
        2
        * (predictions.podium * predictions[prediction_col]).sum()
        / (predictions.podium.sum() + predictions[prediction_col].sum())
    )


@pytest.mark.parametrize(
    ("family", "settings"), [("forest", {}), ("boosted", {}), ("lasso", {"c": 0.01})]
)
def test_podium_classifier(spark, data_dir, family, settings):
    predictions = getattr(models, f"{family}_podium_classifier")(
        spark, data_dir, **settings
    ).toPandas()
    mean_probability = predictions.groupby("podium").probability.mean()
    assert len(predictions) == 180 and mean_probability[1] > 3 * mean_probability[0]


@pytest.mark.parametrize("family", ["forest", "boosted", "lasso"])
def test_points_regressor(spark, data_dir, family):
    predictions = getattr(models, f"{family}_points_regressor")(
        spark, data_dir
    ).toPandas()
    assert (
        len(predictions) == 180
        and ((predictions.wcp - predictions.predicted_wcp) ** 2).mean()
        < 0.4 * predictions.wcp.var()
    )


@pytest.mark.parametrize(
    ("query", "grid"),
    [
        (models.tune_forest_classifier, {"max_depth": [1, 3], "min_leaf": [5]}),
        (
            models.tune_boosted_classifier,
            {"learning_rate": [1], "max_depth": [2], "n_trees": [1, 3]},
        ),
        (models.tune_lasso_classifier, {"c": [0.0001, 0.01]}),
    ],
)
def test_grid_search(spark, data_dir, query, grid):
    trials = query(spark, data_dir, grid).toPandas()
    assert (
        list(trials.columns[: len(grid)]) == list(grid)
        and list(trials.n_train_rows) == [1423] * 2
    )
    assert list(trials.mean_accuracy[trials.is_best]) == [trials.mean_accuracy.max()]
    assert trials.mean_accuracy.max() > 0.88


def test_regressor_accepts_any_non_null_numeric_target_that_is_not_a_feature(
    spark, data_dir
):
    predictions = models.boosted_points_regressor(
        spark, data_dir, "racemonth"
    ).toPandas()
    assert list(predictions.predicted_racemonth > 9.5) == list(
        predictions.racemonth == 10
    )
    for target, error_message in {
        "age": "not a model input",
        "name": "must be a number",
        "total_rank": "missing",
    }.items():
        with pytest.raises(ValueError, match=error_message):
            models.lasso_points_regressor(spark, data_dir, target)


def test_retraining_compares_old_and_new_models_on_same_holdout(spark, data_dir):
    metrics = (
        models.retrain_after_delivery(spark, data_dir)
        .toPandas()
        .set_index(["generation", "model"])
        .sort_index()
    )
    old, new = metrics.loc["old"], metrics.loc["new"]
    assert (set(old.n_train_rows), set(new.n_train_rows), set(metrics.n_rows)) == (
        {1423},
        {1463},
        {180},
    )
    assert (
        list(new.is_live) == list(~old.is_live) == list(new.hits >= old.hits)
        and metrics.f1.min() > 0.5
    )


def test_season_projection_sums_earned_and_expected_points(spark, data_dir):
    projection = models.project_season_standings(spark, data_dir).toPandas()
    assert set(projection.season) == {2024} and projection.n_remaining.sum() == 40
    assert projection.expected_wcp.sum() / 40 == pytest.approx(
        projection.wcp.sum() / 40, rel=0.25
    )
    ordered = projection.assign(
        total=-projection.wcp - projection.expected_wcp
    ).sort_values(["total", "name"])
    assert list(ordered.groupby("gender").cumcount() + 1) == list(
        ordered.projected_position
    )


def test_hyperparameter_selection(spark, data_dir):
    (classifier,) = collect_dicts(
        models.train_podium_models(spark, data_dir, {"rf": {"max_depth": [1, 3]}})
    )
    assert classifier["cv_accuracy"] > 0.88 and classifier["n_train_races"] == 72
    (regressor,) = collect_dicts(
        models.tune_points_regressors(spark, data_dir, {"lasso": {"alpha": [1, 1000]}})
    )
    assert (
        regressor["alpha"] == 1
        and min(regressor["cv_r2"], regressor["holdout_r2"]) > 0.6
    )


def test_regularization_path_and_boosting_curve(spark, data_dir):
    path = models.lasso_penalty_path(spark, data_dir, [0.0001, 0.01]).toPandas()
    nonzero_counts = path[path.weight != 0].groupby("c").size()
    assert nonzero_counts[0.0001] == 1 < nonzero_counts[0.01]
    losses = (
        models.boosting_stage_curve(spark, data_dir, [1, 6])
        .toPandas()
        .set_index(["split", "n_trees"])
        .log_loss
    )
    assert losses["holdout", 6] < losses["holdout", 1]


def test_holdout_predictions(spark, data_dir):
    predictions = models.predict_holdout(spark, data_dir).toPandas()
    assert (
        min(
            f1(predictions, f"predicted_podium_{family}")
            for family in families.FAMILIES
        )
        > 0.5
    )


def test_all_stages_from_pages(spark, data_dir):
    predictions = models.run_all_stages(spark, data_dir).toPandas()
    assert (
        len(predictions) == 3 * 80
        and min(
            f1(group, "predicted_podium") for _, group in predictions.groupby("model")
        )
        > 0.5
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.compare_podium_models, 3),
        (models.model_report_since_date, 3),
        (models.measure_form_leakage, 2),
        (models.backtest_by_season, 2),
    ],
)
def test_metrics(spark, data_dir, query, n_rows):
    metrics = query(spark, data_dir).toPandas()
    assert len(metrics) == n_rows and metrics.f1.min() > 0.5


def test_forecast_board(spark, data_dir):
    predictions = collect_dicts(models.race_forecast_board(spark, data_dir))
    assert (
        len(predictions) == 3 * 2 * 3
        and sum(row["name"] in row["actual_podium"] for row in predictions) > 9
    )


def test_batch_and_streaming_predictions_match_for_upcoming_races(spark, data_dir):
    batch_rows = collect_dicts(models.predict_upcoming_podiums(spark, data_dir))
    batch_podiums = {
        (row["race_id"], row["predicted_rank"], row["name"])
        for row in batch_rows
        if row["predicted_podium"]
    }
    assert len(batch_rows) == 40 and all(
        name < "Athlete 15" for _, _, name in batch_podiums
    )
    stream_rows = collect_dicts(streams.stream_score_start_lists(spark, data_dir))
    assert {
        (row["race_id"], row["predicted_rank"], row["name"]) for row in stream_rows
    } == batch_podiums


def test_single_race_yields_no_predictions(spark, tmp_path):
    df = models.forest_podium_classifier(
        spark,
        builders.write_data_dir(tmp_path, raw_results=make_race_file("only", "AB")),
    )
    assert df.columns == ["race_id", "name", "podium", "probability"] and df.isEmpty()
