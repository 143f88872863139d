"""Tests for gradient boosting on blocks of binned rows, compared with Spark ML's implementation."""

import numpy as np
import pytest
from pyspark.ml import Estimator

from startgate.ml import blocks, training, trees
from startgate.ml.families import PODIUM, POINTS
from tests.large_tables import INPUTS, counting_work, make_starters_df


@pytest.mark.parametrize("target", [PODIUM, POINTS])
def test_block_boosting_matches_spark_ml_predictions(
    spark, configure, monkeypatch, target
):
    df = make_starters_df(spark)
    params = {"n_trees": 8}
    models = {"stock": training.fit_model(df, "gb", target, params, INPUTS)}
    configure(training.MAX_MLLIB_ROWS_SETTING, 0)
    monkeypatch.setattr(Estimator, "fit", None)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(trees, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(trees, "TREES_PER_LINEAGE", 4)
    monkeypatch.setitem(training.BLOCK_ROWS_PER_TASK, "gb", (1_500, 1_500))
    models["large"] = training.fit_model(df, "gb", target, params, INPUTS)

    scored = training.score_models(models, df).toPandas()
    np.testing.assert_allclose(scored.large, scored.stock, atol=1e-9)


def test_boosting_packs_blocks_without_shuffling_rows(spark, configure):
    df = make_starters_df(spark, 30_000)
    params = {"n_trees": 2}
    configure(training.MAX_MLLIB_ROWS_SETTING, 0)
    with counting_work(spark) as metrics:
        models = {"stored": training.fit_model(df, "gb", PODIUM, params, INPUTS)}
    models["reordered"] = training.fit_model(
        df.repartition(3, "age"), "gb", PODIUM, params, INPUTS
    )

    scored = training.score_models(models, df).toPandas()
    assert metrics.shuffled < len(scored) / 2
    np.testing.assert_allclose(scored.reordered, scored.stored, atol=1e-9)
