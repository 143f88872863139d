"""Tests for lasso regression on large tables."""

import numpy as np

from startgate.ml import training
from startgate.ml.families import POINTS
from tests.large_tables import INPUTS, counting_work, make_starters_df


def test_large_lasso_regression_avoids_shuffling_rows(spark, configure):
    df = make_starters_df(spark)
    models = {"small": training.fit_model(df, "lasso", POINTS, inputs=INPUTS)}
    configure(training.MAX_MLLIB_ROWS_SETTING, 0)
    with counting_work(spark) as metrics:
        models["large"] = training.fit_model(df, "lasso", POINTS, inputs=INPUTS)
    scored = training.score_models(models, df).toPandas()
    assert metrics.shuffled < len(scored) / 10
    np.testing.assert_allclose(scored.large, scored.small, atol=1e-6)
