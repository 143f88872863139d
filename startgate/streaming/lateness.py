"""Monitor the arrival delay of race files, since incremental crawls miss older races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, datediff
from pyspark.sql.streaming import DataStreamWriter

from startgate import schemas
from startgate.functions import parsing
from startgate.sources.warehouse import Warehouse
from startgate.streaming.runner import (
    merge_batch,
    foreach_batch_writer,
    refresh_derived_table,
)


def compute_arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Return each raw row's UTC ``landing_day`` and its delay in days since the race date."""
    landing_day = parsing.to_utc_date(col("landed_at"))
    delay_days = datediff(landing_day, parsing.parse_race_date(col("date")))
    return raw_df.select(
        *schemas.LINE_KEY,
        landing_day.alias("landing_day"),
        delay_days.alias("delay_days")
    )


def daily_arrivals(landings_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated landings into daily row counts, file counts and delay statistics."""
    return landings_df.groupBy("landing_day").agg(
        count("*").alias("n_rows"),
        count_distinct("source_id").alias("n_files"),
        count_if(col("delay_days").isNull()).alias("n_undated"),
        F.max("delay_days").alias("max_delay_days"),
        avg("delay_days").alias("mean_delay_days"),
    )


def track_daily_arrivals(
    stream_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update ``daily_arrivals``, using ``landings`` to deduplicate rows across batches."""
    landings_table = warehouse["landings"]

    def process_batch(batch_df: DataFrame) -> None:
        _, affected_df = merge_batch(batch_df, landings_table)
        refresh_derived_table(
            warehouse["daily_arrivals"], landings_table, affected_df, daily_arrivals
        )

    return foreach_batch_writer(
        compute_arrival_delays(stream_df), warehouse, "watch_arrivals", process_batch
    )
