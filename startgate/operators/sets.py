"""Set operations on whole rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from startgate.sources.spread import even_tasks


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_rows(df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows, hash-partitioning by the whole row or range-partitioning by ``order`` if given.

    After a join on ``source_id``, a plain ``distinct`` would reuse the join's partitioning. A very large
    file would stay in one task, and Spark would skip skew-join splitting to preserve that partitioning.

    With ``order``, deduplication reuses the range shuffle, which keeps adjacent rows together for better
    compression. A separate deduplication shuffle runs first only if the duplicates would overload a task.
    """
    if order and (n_tasks := even_tasks(df, order)):
        return df.repartitionByRange(n_tasks, *order).distinct()
    deduplicated = df.select(struct("*").alias("row")).distinct().select("row.*")
    return deduplicated.repartitionByRange(*order) if order else deduplicated
