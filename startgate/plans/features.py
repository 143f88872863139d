"""Build the feature table and update it as race files arrive or change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from startgate.operators import cleaning, deliveries, feature_updates, flags, form
from startgate.plans import clean, ingest
from startgate.sources.scratch import materialize
from startgate.sources.warehouse import Warehouse


def build_features(
    warehouse: Warehouse, clean_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite the feature table with one result per race and athlete, including running form features.

    Reads ``clean_df`` if given, otherwise the clean table. The previous feature table is never an input.
    """
    packed = flags.pack_flags(
        warehouse["clean"].read() if clean_df is None else clean_df
    )
    results = cleaning.materialize_results(packed, *packed.columns)
    return warehouse["features"].replace(
        flags.unpack_flags(form.with_running_form(results))
    )


def update_features(file_ids: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update the feature table from the clean table for the given files, and return the changes.

    Only changed rows are written, and the result is identical to a full rebuild.
    """
    feature_table = warehouse["features"]
    clean_df = warehouse["clean"].read()
    stale_file_ids = (
        file_ids if feature_table.exists() else deliveries.file_ids(clean_df)
    )
    changes = feature_updates.feature_changes(
        feature_table.read(), clean_df, stale_file_ids
    )
    if not changes.isEmpty():
        feature_table.upsert(changes.filter(col("change") != "delete"), keys=changes)
    return changes


def add_delivery(delivery: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest and clean a delivery's new files, rebuild the features, and return the added clean rows.

    Files are matched by name, and stored files are never overwritten. Files that an interrupted run
    stored but did not clean are cleaned now.
    """
    raw_table = warehouse["raw"]
    pending_files = materialize(
        deliveries.get_pending_files(delivery, warehouse["done"].read())
    )
    new_files = materialize(
        deliveries.get_pending_files(pending_files, raw_table.lookup(pending_files))
    )
    if not new_files.isEmpty():
        ingest.store_delivery(
            delivery.join(new_files, "source_id", "left_semi"), warehouse
        )
    added_rows = clean.clean_new(raw_table.lookup(pending_files), warehouse)
    build_features(warehouse)
    return added_rows


def merge_delivery(delivery: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert and clean every delivered file, including corrections, and return the feature table's changes."""
    files = ingest.store_delivery(delivery, warehouse)
    file_ids = materialize(deliveries.file_ids(files))
    clean.clean_files(
        files,
        file_ids,
        warehouse["clean"],
        warehouse["quarantine"],
        repeats=False,
        others=False,
    )
    changes = update_features(file_ids, warehouse)
    clean.mark_done(file_ids, warehouse)
    return changes


def refresh_from_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Crawl new events, clean their races and rebuild the features, typically after a race weekend."""
    existing_results = warehouse[
        "features" if warehouse["features"].exists() else "clean"
    ].read()
    ingest.ingest_new_races(pages, warehouse, existing_results)
    clean.clean_new(warehouse["raw"].read(), warehouse)
    return build_features(warehouse)
