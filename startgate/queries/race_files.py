"""Queries over raw race files: validation, cleaning, deduplication and new deliveries."""

from pyspark.sql import DataFrame, SparkSession

from startgate import schemas
from startgate.operators import cleaning, deliveries, profiles, validation
from startgate.plans import clean, ingest
from startgate.queries import common
from startgate.sources.inputs import read_input
from startgate.sources.scratch import materialize
from startgate.sources.warehouse import Warehouse


def validate_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race file's validation status, with the reason for any rejection."""
    return validation.validate_files(common.raw_results(spark, data_dir))


def quarantine_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rows of the rejected race files unchanged, and return them with the rejection reason."""
    raw_df = common.raw_results(spark, data_dir)
    quarantined_df = validation.get_quarantined_rows(
        raw_df, validation.find_rejected_files(raw_df)
    )
    return Warehouse.temporary(spark)["quarantine"].replace(quarantined_df)


def clean_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table: typed results with points, the podium label and per-start flags."""
    return clean.clean_all(
        common.raw_results(spark, data_dir), Warehouse.temporary(spark)
    )


def clean_new_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume cleaning from the processed-files log and return the rows added."""
    warehouse = Warehouse.temporary(spark)
    warehouse["done"].replace(read_input(spark, data_dir, "done_files"))
    return clean.clean_new(common.raw_results(spark, data_dir), warehouse)


def deduplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one clean result per race and athlete, with its season."""
    return common.load_results(spark, data_dir)


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate results and flag those with conflicting ranks."""
    return cleaning.find_duplicate_results(common.load_typed_rows(spark, data_dir))


def nation_flags_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nation flags by matching the scraped country code case-insensitively."""
    return cleaning.case_insensitive_nation_flags(common.load_results(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows by processing outcome, and the races, athletes and seasons in the results."""
    return profiles.dataset_summary(common.raw_results(spark, data_dir))


def reconcile_done_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each known race file as pending, processed, rewritten since processing, or missing."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("raw_results", "new_results", "done_files")
    )
    return deliveries.reconcile_files(*tables)


def union_race_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and newly delivered rows by column name."""
    delivery_df = read_input(spark, data_dir, "new_results")
    return deliveries.union_deliveries(
        stored=common.raw_results(spark, data_dir), new=delivery_df
    ).drop("landed_at")


def changed_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivered files with the stored ones to find which are new, unchanged or modified."""
    return deliveries.count_file_changes(
        common.raw_results(spark, data_dir), read_input(spark, data_dir, "new_results")
    )


def upsert_raw_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new delivery and return the raw store with each file's origin: kept, replaced or added."""
    existing_df = common.raw_results(spark, data_dir)
    delivery_df = read_input(spark, data_dir, "new_results")
    warehouse = common.create_raw_warehouse(spark, data_dir)
    ingest.store_delivery(delivery_df, warehouse)
    merged_df = warehouse["raw"].read().select(*schemas.RAW.names)
    return merged_df.join(
        materialize(deliveries.classify_file_origins(existing_df, delivery_df)),
        "source_id",
        "left",
    ).fillna({"origin": "kept"})
