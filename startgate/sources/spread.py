"""Repartition large tables in a single shuffle, into partitions small enough to sort in memory.

Spark sizes input partitions by compressed bytes, and race rows compress about 40x, so a task that sorts or
aggregates its scan spills most of it. These helpers size partitions by row count and run that work after the shuffle.
"""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startgate.sources.scratch import COMPRESSION, materialize, create_scratch_dir

MIN_TASK_ROWS_SETTING = "spark.startgate.minTaskRows"
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 300_000
SAMPLES_PER_TASK = 100


def compute_task_count(
    spark: SparkSession, n_rows: int, max_task_rows: int = MAX_TASK_ROWS
) -> int:
    """Return a task count: up to one per core given enough rows, or more to stay within ``max_task_rows``."""
    max_useful_tasks = n_rows // int(
        spark.conf.get(MIN_TASK_ROWS_SETTING, str(MIN_TASK_ROWS))
    )
    return max(
        min(max_useful_tasks, spark.sparkContext.defaultParallelism),
        math.ceil(n_rows / max_task_rows),
        1,
    )


def even_tasks(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the partition count for repartitioning by ``keys``, or None if one is enough or a key is skewed.

    Skew is estimated from a sample, which affects only the partitioning and never the results.
    """
    n_rows = rows.count()
    n_tasks = compute_task_count(rows.sparkSession, n_rows)
    if n_tasks == 1:
        return None
    sample_fraction = min(1.0, SAMPLES_PER_TASK * n_tasks / n_rows)
    key_counts_df = (
        rows.select(*keys).sample(sample_fraction, seed=1).groupBy(*keys).count()
    )
    max_rows_per_key = (
        key_counts_df.agg(F.max("count")).first()[0] or 0
    ) / sample_fraction
    return n_tasks if max_rows_per_key <= n_rows / n_tasks else None


def materialize_bucketed(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Materialize ``transform(rows)`` bucketed by ``key``, or unbucketed if the input is small or skewed.

    With bucketing, neither ``transform`` nor downstream readers need another shuffle for groupings that include the key.
    If ``rows`` is expensive to recompute, pass a stored DataFrame with the same keys as ``basis`` to size the buckets.
    """
    spark = rows.sparkSession
    n_tasks = even_tasks(rows if basis is None else basis, [key])
    transformed_df = transform(rows.repartition(n_tasks, key) if n_tasks else rows)
    if not n_tasks or key not in transformed_df.columns:
        return materialize(transformed_df)
    table_name = f"startgate_{uuid.uuid4().hex}"
    location = f"{create_scratch_dir(spark)}/rows"
    transformed_df.write.bucketBy(n_tasks, key).saveAsTable(
        table_name, "parquet", path=location, compression=COMPRESSION
    )
    try:
        return spark.table(table_name)
    finally:
        # This drops only the catalog entry. The DataFrame keeps its files and bucketing metadata.
        spark.sql(f"DROP TABLE {table_name}")
