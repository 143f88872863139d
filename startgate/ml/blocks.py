"""Shared helpers for the large-scale estimators: packing training rows into blocks and building Spark ML models."""

import json
import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from startgate.sources.scratch import create_scratch_dir, scratch_scope

BLOCK_ROWS = 150_000
# A forest or lasso training pass takes far longer than reading its blocks, so persist them to disk to save heap.
BLOCK_STORAGE_LEVEL = StorageLevel.DISK_ONLY
# A prime stride assigns the first blocks of consecutive partitions to different tasks.
_STRIDE = 7_919


def build_block_rdd(
    rows: DataFrame, pack_fn: Callable[[list[np.ndarray]], Iterable], n_tasks: int
) -> RDD:
    """Build an RDD of ``(block_id, chunk)`` pairs by applying ``pack_fn`` to the columns of each block of rows.

    Columns must be numeric and non-null. A block's chunks go to the same task, but as separate records,
    because every buffer they pass through grows to fit the largest record.
    """
    block_size, stride = BLOCK_ROWS, _STRIDE

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            while sum(map(len, buffered)) >= block_size:
                table = pa.Table.from_batches(buffered)
                yield table[:block_size]
                buffered = table[block_size:].to_batches()
        if sum(map(len, buffered)):
            yield pa.Table.from_batches(buffered)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, table in enumerate(iter_blocks(batches)):
            if any(column.null_count for column in table.columns):
                raise ValueError("A training row lacks an input or its target")
            task = pa.array([(partition_id * stride + index) % n_tasks], pa.int32())
            for chunk in pack_fn([column.to_numpy() for column in table.columns]):
                yield pa.record_batch(
                    {
                        "task": task,
                        "piece": [pickle.dumps(((partition_id, index), chunk))],
                    }
                )

    repartitioned = rows.mapInArrow(
        pack_partition, "task int, piece binary"
    ).repartitionById(n_tasks, "task")
    return repartitioned.rdd.map(lambda row: pickle.loads(row.piece))


def build_model_metadata(
    spark: SparkSession,
    kind: type[Model],
    uid: str,
    params: Mapping[str, object],
    **extra: int,
) -> str:
    """Return the metadata JSON that Spark ML saves with a model."""
    return json.dumps(
        {
            "class": f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}",
            "timestamp": int(time.time() * 1_000),
            "sparkVersion": spark.version,
            "uid": uid,
            "paramMap": params,
            "defaultParamMap": {},
            **extra,
        }
    )


def build_spark_ml_model(
    spark: SparkSession,
    kind: type[Model],
    estimator: Estimator,
    tables: Mapping[str, DataFrame],
    **extra: int,
) -> Model:
    """Write ``tables`` and the estimator's params in Spark ML's persistence format, then load them as a model."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = build_model_metadata(spark, kind, estimator.uid, params, **extra)
    with scratch_scope():
        model_dir = create_scratch_dir(spark)
        spark.range(0, 1, 1, 1).select(lit(metadata)).write.text(
            f"{model_dir}/metadata"
        )
        for name, table in tables.items():
            table.write.parquet(f"{model_dir}/{name}")
        return kind.read().session(spark).load(model_dir)


def create_single_partition_df(
    spark: SparkSession, rows: list[tuple], schema: object
) -> DataFrame:
    """Create a single-partition DataFrame from local rows of model data."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 1), schema, verifySchema=False
    )
