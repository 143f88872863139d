"""Tests for feature encoding, training, tuning and scoring, on synthetic races whose results depend on skill."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from startgate.ml import encoding
from startgate.ml.encoding import Encoding, InputColumns, EmptyTrainingSetError
from startgate.operators import cleaning, splits
from startgate.plans import features
from startgate.sources.scratch import materialize
from startgate.sources.warehouse import Warehouse
from tests import builders
from tests.builders import make_df

SMALL_MODEL_PARAMS = {"rf": {"n_trees": 20, "min_leaf": 5}, "gb": {"n_trees": 5}}
MINIMAL_INPUTS = InputColumns(
    numeric=("wcp_last_5", "wcp_last_1"), categorical=("discipline",), binary=("top20",)
)


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    """Return a warehouse populated with features for 100 races of 20 starters each."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("models"))
    features.build_features(
        warehouse,
        cleaning.build_clean_rows(make_df(spark, builders.make_race_history(100))),
    )
    return warehouse


def test_encoding_matches_hand_computed_values(spark):
    schema = "x double, constant int, kind string, flag int"
    train_df = spark.createDataFrame(
        [(-1.0, 7, "it's\\", 1), (-5.0, 7, "Z", 0)], schema
    )
    fitted_encoding = Encoding.learn(
        train_df, InputColumns(("x", "constant"), ("kind",), ("flag",))
    )
    test_df = spark.createDataFrame(
        [(1.0, 9, "it's\\", 1), (-3.0, 7, "unseen", 0), (-3.0, 7, None, 0)], schema
    )
    encoded = (
        PipelineModel([*fitted_encoding.stages(), encoding.polynomial_stage()])
        .transform(test_df)
        .collect()
    )
    assert [list(row.encoded) for row in encoded] == [[2, 2, 0, 1, 1], [0] * 5, [0] * 5]
    inputs = [1, *encoded[0].encoded]
    assert list(encoded[0].terms) == [
        inputs[i] * inputs[j] for i, j in encoding.term_factors(fitted_encoding.width)
    ]
    with pytest.raises(EmptyTrainingSetError):
        Encoding.learn(train_df.limit(0), InputColumns(("x",), ("kind",), ()))
