"""Tests for random forests on blocks of binned rows, compared with Spark ML's implementation."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from startgate.ml import blocks, training
from startgate.ml.families import PODIUM, POINTS
from tests.large_tables import INPUTS, make_starters_df

FOREST_PARAMS = {"n_trees": 100, "max_depth": 4, "min_leaf": 20}


@pytest.mark.parametrize("target", [PODIUM, POINTS])
def test_block_forest_approximates_spark_ml_without_storing_bootstrap_weights(
    spark, configure, monkeypatch, tmp_path, target
):
    df = make_starters_df(spark)
    models = {"stock": training.fit_model(df, "rf", target, FOREST_PARAMS, INPUTS)}
    configure(training.MAX_MLLIB_ROWS_SETTING, 0)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1_000)
    monkeypatch.setitem(training.BLOCK_ROWS_PER_TASK, "rf", (1_500, 1_500))
    training.fit_model(df, "rf", target, FOREST_PARAMS, INPUTS).save(
        str(tmp_path / "model")
    )
    models["large"] = PipelineModel.load(str(tmp_path / "model"))
    models["reordered"] = training.fit_model(
        df.repartition(3, "age"), "rf", target, FOREST_PARAMS, INPUTS
    )

    scored = training.score_models(models, df).toPandas()
    mse = [
        ((scored[name] - scored[target.column]) ** 2).mean()
        for name in ("large", "stock")
    ]
    assert (
        mse[0] == pytest.approx(mse[1], rel=0.15)
        and np.corrcoef(scored.large, scored.stock)[0, 1] > 0.99
    )
    assert list(scored.large) == list(scored.reordered)
    nodes = (
        spark.read.parquet(f"{tmp_path}/model/stages/*Forest*/data")
        .select("nodeData.*")
        .toPandas()
    )
    bootstrap_sizes = nodes.rawCount[nodes.id == 0]
    assert len(bootstrap_sizes) == 100 and nodes.rawCount.min() >= 20
    assert bootstrap_sizes.mean() == pytest.approx(
        3_000, rel=0.01
    ) and bootstrap_sizes.std() == pytest.approx(3_000**0.5, rel=0.3)
