"""Compare a new delivery of race files with the raw store and the log of processed files.

A *version* of a delivered file is the set of its rows that share a ``landed_at`` timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from startgate import schemas
from startgate.operators.cleaning import add_missing_raw_columns
from startgate.operators.sets import distinct_rows, union_by_name
from startgate.sources.scratch import materialize


def file_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``source_id`` values."""
    return df.select("source_id").distinct()


def union_deliveries(**deliveries: DataFrame) -> DataFrame:
    """Union deliveries whose schemas may differ, labelling each row with its ``delivery``."""
    labelled_dfs = (
        df.select(lit(name).alias("delivery"), "*") for name, df in deliveries.items()
    )
    return union_by_name(*labelled_dfs)


def get_latest_versions(
    delivery_df: DataFrame, range_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of each file's latest version in the raw store's schema.

    The output is range-partitioned by ``range_columns``, if given.
    """
    latest_versions_df = materialize(
        delivery_df.groupBy("source_id").agg(F.max("landed_at").alias("landed_at"))
    )
    latest_rows_df = delivery_df.join(
        latest_versions_df, ["source_id", "landed_at"], "left_semi"
    )
    return distinct_rows(
        add_missing_raw_columns(latest_rows_df).select(*schemas.LANDED_RAW.names),
        range_columns,
    )


def classify_file_origins(stored_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Label each delivered file as ``replaced`` if it is already stored, and as ``added`` otherwise."""
    stored_ids_df = file_ids(stored_df).withColumn("origin", lit("replaced"))
    return (
        file_ids(delivery_df)
        .join(stored_ids_df, "source_id", "left")
        .fillna({"origin": "added"})
    )


def count_file_changes(stored_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Count the lines added, removed and changed by the latest version of each delivered file."""
    version_counts_df = materialize(
        delivery_df.groupBy("source_id").agg(
            count_distinct("landed_at").alias("n_versions")
        )
    )
    content = struct(
        *(
            c
            for c in schemas.TEXT_COLUMNS
            if c in stored_df.columns and c in delivery_df.columns
        )
    )
    new_df = get_latest_versions(delivery_df).select(
        *schemas.LINE_KEY, content.alias("new")
    )
    old_df = stored_df.join(version_counts_df, "source_id", "left_semi").select(
        *schemas.LINE_KEY, content.alias("old")
    )

    joined_df = new_df.join(distinct_rows(old_df), list(schemas.LINE_KEY), "full")
    change_counts_df = joined_df.groupBy("source_id").agg(
        count("old").alias("n_stored"),
        count_if(col("old").isNull()).alias("n_added"),
        count_if(col("new").isNull()).alias("n_removed"),
        count_if(col("old") != col("new")).alias("n_changed"),
    )
    change_columns = ("n_added", "n_removed", "n_changed")
    status = (
        when(col("n_stored") == 0, "new")
        .when(greatest(*change_columns) == 0, "unchanged")
        .otherwise("changed")
    )
    return change_counts_df.join(version_counts_df, "source_id").select(
        "source_id", status.alias("status"), "n_versions", *change_columns
    )


def get_pending_files(raw_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the ``source_id`` of every file that is not in the log of processed files."""
    return file_ids(raw_df).join(file_ids(processed_df), "source_id", "left_anti")


def reconcile_files(
    stored_df: DataFrame, delivery_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Classify every known file as ``gone``, ``pending``, ``rewritten`` since it was processed, or ``done``."""

    def get_latest_landed_at(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("source_id").agg(F.max("landed_at").alias(alias))

    log_summary_df = processed_df.groupBy("source_id").agg(
        F.max("done_at").alias("done_at"), count_distinct("done_at").alias("n_marks")
    )
    all_files_df = (
        get_latest_landed_at(stored_df, "stored_at")
        .join(get_latest_landed_at(delivery_df, "delivered_at"), "source_id", "full")
        .join(log_summary_df, "source_id", "full")
    )
    landed_at = greatest("stored_at", "delivered_at")
    status = (
        when(landed_at.isNull(), "gone")
        .when(col("done_at").isNull(), "pending")
        .when(landed_at > col("done_at"), "rewritten")
        .otherwise("done")
    )
    return all_files_df.select(
        "source_id",
        status.alias("status"),
        col("stored_at").isNotNull().alias("in_store"),
        col("delivered_at").isNotNull().alias("in_delivery"),
        coalesce("n_marks", lit(0)).alias("n_marks"),
    )
