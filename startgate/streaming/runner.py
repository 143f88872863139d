"""Shared streaming helpers for reading landing directories, processing micro-batches and refreshing derived tables."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from startgate.operators.sets import distinct_rows
from startgate.sources import files
from startgate.sources.scratch import materialize, scratch_scope
from startgate.sources.store import Table
from startgate.sources.warehouse import Warehouse


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    location = str(location)
    if files.is_file(spark, location):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = location.rpartition("/")
        location = (
            parent_dir
            + separator
            + "{"
            + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", file_name)
            + "}"
        )
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(location)


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints to the warehouse."""

    def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    checkpoint_location = f"{warehouse.location('streams')}/{job_name}"
    return stream_df.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", checkpoint_location
    )


def merge_batch(batch_df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into ``table``, dropping duplicates, and return the affected keys and all their rows."""
    keys_df = materialize(batch_df.select(*table.key).distinct())
    merged_df = distinct_rows(
        batch_df.unionByName(table.lookup(keys_df).select(*batch_df.columns)),
        table.order,
    )
    return keys_df, table.upsert(merged_df, keys_df, in_ranges=True)


def refresh_derived_table(
    target: Table,
    source: Table,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh ``target`` by applying ``transform`` to ``source``, recomputing only the keys in ``affected_df``.

    ``affected_df`` must contain every target key that may have changed. The first run builds the full table.
    """
    if target.exists():
        keys_df = materialize(affected_df.select(*target.key).distinct()).dropna()
        target.upsert(transform(source.lookup(keys_df)), keys_df)
    else:
        target.replace(transform(source.read()))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
