"""Tests for executor memory usage when fitting on a large table, using synthetic starters."""

import pickle

import pytest
from pyspark import RDD

from startgate.ml import curvature, newton, training
from startgate.ml.encoding import Encoding
from tests.large_tables import INPUTS, make_starters_df


@pytest.mark.parametrize(
    ("name", "settings"),
    [("rf", {"n_trees": 3, "max_depth": 2}), ("lasso", {"c": 0.01})],
)
def test_fit_with_few_passes_persists_blocks_to_disk_only(
    spark, configure, monkeypatch, name, settings
):
    block_sizes = []
    original_unpersist = RDD.unpersist

    def measure_and_unpersist(rdd: RDD) -> RDD:
        get_block_status = spark.sparkContext._jsc.sc().env().blockManager().getStatus
        for partition_id in range(rdd.getNumPartitions()):
            status = get_block_status(
                spark._jvm.org.apache.spark.storage.RDDBlockId(rdd.id(), partition_id)
            ).get()
            block_sizes.append((status.memSize(), status.diskSize()))
        return original_unpersist(rdd)

    configure(training.MAX_MLLIB_ROWS_SETTING, 0)
    monkeypatch.setattr(RDD, "unpersist", measure_and_unpersist)
    training.fit_model(make_starters_df(spark), name, settings=settings, inputs=INPUTS)
    assert block_sizes and all(
        disk_bytes and not memory_bytes for memory_bytes, disk_bytes in block_sizes
    )


def test_lasso_rows_are_serialized_in_small_records(spark):
    df = make_starters_df(spark, 10 * curvature.CHUNK_ROWS)
    records = newton.pack_row_blocks(
        Encoding.learn(df, INPUTS).columns(df.coalesce(1), "podium"), 3, 2
    ).collect()
    assert (
        max(len(pickle.dumps(record)) for record in records) < 40 * curvature.CHUNK_ROWS
    )
    assert [len(labels) for *_, labels in records] == [curvature.CHUNK_ROWS] * 10
    assert (
        sum(labels.sum() for *_, labels in records) == df.filter("podium = 1").count()
    )
