"""Tests that fitting an encoding uses aggregations that support Spark code generation."""

import pytest

from startgate.ml.encoding import Encoding
from tests.large_tables import INPUTS, make_starters_df


def test_encoding_avoids_collect_set_over_all_training_rows(spark, monkeypatch):
    df, agg_exprs = make_starters_df(spark), []
    original_agg, pandas_df = df.agg, df.toPandas()
    monkeypatch.setattr(
        df, "agg", lambda *columns: agg_exprs.extend(columns) or original_agg(*columns)
    )
    encoding = Encoding.learn(df, INPUTS)
    assert agg_exprs and "collect_set" not in str(agg_exprs)
    assert (encoding.n_rows, encoding.categories) == (3_000, {"kind": ["a", "b", "c"]})
    assert (encoding.means["age"], encoding.stds["age"]) == pytest.approx(
        (pandas_df.age.mean(), pandas_df.age.std(ddof=0))
    )
