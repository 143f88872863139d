"""Tests that packing flags into one integer is lossless and reduces shuffle size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from startgate import schemas
from startgate.operators import cleaning, flags
from startgate.plans import features
from startgate.sources import spread
from startgate.sources.scratch import materialize
from tests.builders import make_df, make_race_history
from tests.comparing import assert_same_rows
from tests.large_tables import counting_work


@pytest.fixture(scope="module")
def raw(spark):
    """Return synthetic raw results with athletes from every nation that has a flag column."""
    nation = lit(list(schemas.NATIONS))[pmod(F.hash("name"), lit(len(schemas.NATIONS)))]
    return materialize(
        make_df(spark, make_race_history(200, starters=40)).withColumn(
            "country", nation
        )
    )


@pytest.fixture
def typed(raw, configure):
    configure(spread.MIN_TASK_ROWS_SETTING, 4_000)
    return cleaning.parse_raw_rows(raw)


def measure_shuffle_bytes(df) -> int:
    with counting_work(df.sparkSession) as metrics:
        materialize(df)
    return metrics.n_bytes


def test_pack_unpack_round_trips_any_flag_value(spark):
    positions = range(len(schemas.FLAGS))
    values = [
        [value if n == position else n % 2 for n in positions]
        for position in positions
        for value in (0, 1, 2, -1, None)
    ]
    df = spark.createDataFrame(
        values, schemas.select_fields(schemas.CLEAN, *schemas.FLAGS)
    )
    unpacked_df = flags.unpack_flags(flags.pack_flags(df))
    assert unpacked_df.dtypes == df.dtypes and unpacked_df.collect() == df.collect()


def test_build_features_shuffles_fewer_bytes_than_unpacked_rows(typed, warehouse):
    with counting_work(typed.sparkSession) as metrics:
        features_df = features.build_features(warehouse, typed)
    assert metrics.n_bytes < measure_shuffle_bytes(typed.repartition(2, "name"))
    assert_same_rows(features_df.select(*typed.columns), typed)


def test_materialize_results_shuffles_fewer_bytes_than_unpacked_rows(typed):
    with counting_work(typed.sparkSession) as metrics:
        materialized_df = cleaning.materialize_results(typed, *typed.columns)
    assert metrics.n_bytes < 0.95 * measure_shuffle_bytes(typed.repartition(2, "name"))
    assert_same_rows(materialized_df, typed)


def test_deduplication_shuffles_fewer_bytes_than_unpacked_rows(raw, typed):
    with counting_work(raw.sparkSession) as metrics:
        deduplicated_df = materialize(cleaning.build_clean_rows(raw.union(raw)))
    assert metrics.n_bytes < 0.95 * measure_shuffle_bytes(
        typed.union(typed).repartitionByRange(4, *schemas.LINE_KEY)
    )
    assert_same_rows(deduplicated_df, typed)
