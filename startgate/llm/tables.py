"""Shared Spark helpers for the corpus operators: session config, intermediate tables and size-aware joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from startgate.sources.scratch import materialize

SESSION_CONFIG = {
    # Text lengths vary too much for a row limit to bound the size of the Arrow batches sent to Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Split skewed join keys across tasks even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Row limit for broadcasting a narrow, fixed-width table to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tune_session(spark: SparkSession) -> None:
    """Apply the session config that limits task size. It affects query plans but not results."""
    for name, value in SESSION_CONFIG.items():
        spark.conf.set(name, value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small, materialized, fixed-width table. Larger ones fall back to a shuffle join."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` so that each key's rows are contiguous within one partition."""
    return rows.repartition(key).sortWithinPartitions(key)
