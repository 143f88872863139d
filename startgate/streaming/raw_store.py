"""Streaming ingestion of race files into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from startgate.operators import crawl, deliveries
from startgate.operators.sets import union_by_name
from startgate.sources.scratch import materialize
from startgate.sources.warehouse import Warehouse
from startgate.streaming.runner import foreach_batch_writer


def ingest_pages(pages_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest fetch of each race page into ``raw``, using the URL as ``source_id``.

    ``current_pages`` tracks the latest fetch even for URLs that yield no rows, so a late-arriving
    older fetch cannot reinsert a cancelled race.
    """
    current_pages_table = warehouse["current_pages"]

    def process_batch(batch_df: DataFrame) -> None:
        fetches_df = materialize(batch_df.select(*current_pages_table.schema.names))
        candidates_df = fetches_df.unionByName(
            current_pages_table.lookup(fetches_df.select("url").distinct())
        )
        latest_fetches_df = materialize(
            crawl.get_latest_fetches(candidates_df).join(
                fetches_df, "page_id", "left_semi"
            )
        )
        # Range partitioning on write samples the input, so materialize to avoid parsing the pages twice.
        parsed_df = materialize(
            crawl.build_race_files_by_url(batch_df, latest_fetches_df)
        )
        warehouse["raw"].upsert(
            parsed_df, keys=latest_fetches_df.withColumnRenamed("url", "source_id")
        )
        current_pages_table.upsert(latest_fetches_df)

    return foreach_batch_writer(pages_df, warehouse, "ingest_pages", process_batch)


def upsert_deliveries(
    deliveries_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the latest delivered version of each file into ``raw``, regardless of arrival order.

    Existing rows with a null ``landed_at`` did not come from a delivery, so any delivered version supersedes them.
    """
    raw_table = warehouse["raw"]

    def process_batch(batch_df: DataFrame) -> None:
        file_ids_df = materialize(deliveries.file_ids(batch_df))
        latest_df = deliveries.get_latest_versions(
            union_by_name(batch_df, raw_table.lookup(file_ids_df)), raw_table.order
        )
        raw_table.upsert(latest_df, file_ids_df, in_ranges=True)

    return foreach_batch_writer(
        deliveries_df, warehouse, "upsert_deliveries", process_batch
    )
