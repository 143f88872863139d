"""Tests for fitting models in a Spark session that has already used an Observation."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from startgate.ml import training
from startgate.ml.families import PODIUM, POINTS
from tests.large_tables import INPUTS, make_starters_df


@pytest.mark.parametrize("target", [PODIUM, POINTS])
def test_unsaved_lasso_model_scores_after_observation(spark, target):
    df = make_starters_df(spark, 200)
    df.observe(Observation(), count("*")).collect()
    model = training.fit_model(df, "lasso", target, {target.penalty: 0.1}, INPUTS)
    assert training.score(model, df).toPandas().probability.notna().sum() == 200
