"""Tests that form features sort and shuffle only the data they need, using synthetic races."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, translate

from startgate import schemas
from startgate.ml.encoding import fill_missing_team_means
from startgate.operators import cleaning, form
from startgate.queries.model_inputs import with_model_inputs
from startgate.sources import spread
from startgate.sources.scratch import materialize
from tests.builders import make_df, make_race_history
from tests.comparing import assert_same_rows
from tests.large_tables import counting_work


@pytest.fixture(scope="module")
def results(spark):
    return materialize(cleaning.parse_raw_rows(make_df(spark, make_race_history(60))))


def test_athlete_history_partitions_are_sized_by_row_count(results, configure):
    starts_df = results.filter("podium = 1")
    expected = form.with_athlete_form_as_of(results).filter("podium = 1").toArrow()
    configure("spark.sql.shuffle.partitions", 1)
    configure(spread.MIN_TASK_ROWS_SETTING, 600)
    actual_df = form.with_athlete_form_as_of(starts_df, results)
    assert actual_df.rdd.getNumPartitions() == 2
    assert_same_rows(actual_df, expected)


def test_materialized_results_are_sorted_by_name_and_race_id(results):
    materialized_rows = cleaning.materialize_results(
        results.union(results).coalesce(1), "name", "race_id"
    ).collect()
    assert materialized_rows == sorted(results.select("name", "race_id").collect())


def test_materialized_results_store_packed_flags(spark, results):
    materialized_df = cleaning.materialize_results(results, *results.columns)
    assert not set(spark.read.parquet(*materialized_df.inputFiles()).columns) & set(
        schemas.FLAGS
    )
    assert materialized_df.dtypes == results.dtypes
    assert_same_rows(materialized_df, results)


def test_race_id_is_shuffled_only_when_not_derivable_from_other_columns(
    spark, results, monkeypatch
):
    monkeypatch.setattr(spread, "even_tasks", lambda df, keys: 20)
    custom_id_df = results.withColumn("race_id", translate("race_id", "_", "/"))
    shuffle_bytes = []
    for df in (results, custom_id_df):
        with counting_work(spark) as metrics:
            materialized_df = cleaning.materialize_results(df, *df.columns)
        assert_same_rows(materialized_df, df)
        shuffle_bytes.append(metrics.n_bytes)
    assert shuffle_bytes[0] < 0.97 * shuffle_bytes[1]

    null_id_df = results.withColumn("race_id", lit(None).cast("string"))
    assert {
        row.race_id
        for row in cleaning.materialize_results(null_id_df, "race_id", "name").collect()
    } == {None}


def test_flags_are_packed_before_running_form_sort(results, monkeypatch):
    expected_df = fill_missing_team_means(form.with_running_form(results))
    monkeypatch.setattr(
        form,
        "with_running_form",
        running_form_spy := Mock(wraps=form.with_running_form),
    )
    actual_df = with_model_inputs(results)
    assert not set(running_form_spy.call_args.args[0].columns) & set(schemas.FLAGS)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
