"""Export a table as globally sorted Parquet files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from startgate.operators.windows import SortOrder, with_row_number
from startgate.sources.scratch import materialize
from startgate.sources.store import VersionStore

# By default, write one file per core, within these row count bounds.
MIN_FILE_ROWS, MAX_FILE_ROWS = 25_000, 10_000_000
# Spark pads part file numbers to five digits; beyond that, file names would no longer sort correctly.
MAX_FILES = 100_000


def export_sorted(
    df: DataFrame, location: str, order: SortOrder, rows_per_file: int | None = None
) -> str:
    """Write sorted rows with a 1-based ``position`` to a new folder under ``location`` and return its path.

    Reading the Parquet files in name order yields rows in ``position`` order. Earlier exports are not modified.
    """
    materialized = materialize(df)
    n_rows = materialized.count()
    rows_per_core = math.ceil(n_rows / df.sparkSession.sparkContext.defaultParallelism)
    rows_per_file = rows_per_file or min(
        max(rows_per_core, MIN_FILE_ROWS), MAX_FILE_ROWS
    )
    rows_per_file = max(rows_per_file, math.ceil(n_rows / MAX_FILES))
    partition_id = floor((col("position") - 1) / rows_per_file).cast("int")
    numbered = with_row_number(materialized, [], order, "position").select(
        "position", *df.columns
    )
    partitioned = numbered.repartitionById(
        max(1, math.ceil(n_rows / rows_per_file)), partition_id
    )

    version_store = VersionStore(df.sparkSession, location, ["rows"])
    with version_store.writing() as version:
        output_dir = version_store.folder("rows", version)
        partitioned.sortWithinPartitions("position").write.parquet(output_dir)
    return output_dir
