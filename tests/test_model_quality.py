"""Quality tests for the full-size models, evaluated on held-out races from the sample data."""

from functools import partial

import pytest

from startgate.concurrency import run_concurrently
from startgate.queries import models
from tests.comparing import run_named_sql

MODEL_FAMILIES = ("forest", "boosted", "lasso")


@pytest.fixture(scope="module")
def answers(spark, medium_data):
    """Run all model queries concurrently, since each fit uses only one core at this data size."""
    query_names = [
        "boosting_stage_curve",
        "measure_form_leakage",
        "compare_podium_models",
        *(
            f"{family}_{task}"
            for family in MODEL_FAMILIES
            for task in ("podium_classifier", "points_regressor")
        ),
    ]

    def run_query(name: str):
        return getattr(models, name)(spark, medium_data).toPandas()

    return dict(
        zip(
            query_names,
            run_concurrently(spark, [partial(run_query, name) for name in query_names]),
        )
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_roc_auc(answers, family):
    predictions = answers[f"{family}_podium_classifier"]
    n_podium = predictions.podium.sum()
    podium_ranks = predictions.probability.rank()[predictions.podium == 1]
    assert (podium_ranks.mean() - (n_podium + 1) / 2) / (
        len(predictions) - n_podium
    ) >= 0.85


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_r_squared(answers, family):
    predictions = answers[f"{family}_points_regressor"]
    assert (
        1
        - ((predictions.wcp - predictions.predicted_wcp) ** 2).mean()
        / predictions.wcp.var(ddof=0)
        >= 0.35
    )


def test_top_three_f1(answers):
    assert (
        len(answers["compare_podium_models"]) == 3
        and answers["compare_podium_models"].f1.min() >= 0.3
    )


def test_target_leakage_in_form_inflates_auc(answers):
    auc = answers["measure_form_leakage"].set_index("form_mode").auc
    assert auc["with_own_race"] > auc["before_race"] > 0.8


def test_training_loss_is_non_increasing_up_to_max_trees(answers):
    curve = (
        answers["boosting_stage_curve"].query("split == 'train'").sort_values("n_trees")
    )
    assert curve.n_trees.max() == 500 and curve.log_loss.is_monotonic_decreasing


def test_old_and_retrained_models_meet_f1_threshold_and_best_is_live(
    spark, medium_data
):
    report = {
        (row.model, row.generation): row
        for row in models.retrain_after_delivery(spark, medium_data).collect()
    }
    assert len(report) == 6 and min(row.f1 for row in report.values()) >= 0.3
    assert len({(row.n_rows, row.n_actual) for row in report.values()}) == 1
    for name in ("rf", "gb", "lasso"):
        old = report[name, "old"]
        new = report[name, "new"]
        assert (old.is_live, new.is_live) == (new.hits < old.hits, new.hits >= old.hits)


def test_projected_points_are_near_historical_mean_and_higher_for_top_athletes(
    spark, medium_data
):
    def expected_points_per_start(df):
        return df.expected_wcp.sum() / df.n_remaining.sum()

    standings = models.project_season_standings(spark, medium_data).toPandas()
    historical_mean = (
        run_named_sql("deduplicate_results", medium_data).to_pandas().wcp.mean()
    )
    assert expected_points_per_start(standings) == pytest.approx(
        historical_mean, rel=0.25
    )
    assert expected_points_per_start(
        standings[standings.wcp >= 100]
    ) >= 2 * expected_points_per_start(standings[standings.wcp < 100])
