"""Stream raw race files into the clean table and its downstream tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from startgate import schemas
from startgate.concurrency import run_concurrently
from startgate.operators import cleaning, form, standings
from startgate.plans import features
from startgate.plans.clean import clean_files
from startgate.sources.store import Table
from startgate.sources.warehouse import Warehouse
from startgate.streaming.runner import (
    merge_batch,
    foreach_batch_writer,
    refresh_derived_table,
)


@dataclass(frozen=True)
class BatchFiles:
    """The files affected by a micro-batch.

    ``typed`` holds all their rows received so far, including rejected ones, so it covers any earlier output.
    """

    file_ids: DataFrame
    typed: DataFrame


def ingest_batch(
    batch_df: DataFrame, raw_table: Table, clean_table: Table, quarantine_table: Table
) -> BatchFiles:
    """Merge incoming rows into the raw table and revalidate the affected files."""
    file_ids_df, merged_df = merge_batch(batch_df, raw_table)
    clean_files(
        merged_df,
        file_ids_df,
        clean_table,
        quarantine_table,
        repeats=False,
        others=False,
    )
    return BatchFiles(
        file_ids_df, cleaning.with_season(cleaning.parse_raw_rows(merged_df))
    )


def update_features(batch_files: BatchFiles, warehouse: Warehouse) -> None:
    """Update ``features`` to match a full rebuild; a late-arriving race corrects the form of subsequent races."""
    if warehouse["features"].exists():
        features.update_features(batch_files.file_ids, warehouse)
    else:
        features.build_features(warehouse)


def update_athlete_form(batch_files: BatchFiles, warehouse: Warehouse) -> None:
    """Update ``athlete_form`` with the current form per athlete and discipline."""

    def compute_form(clean_df: DataFrame) -> DataFrame:
        return form.compute_current_form(
            cleaning.materialize_results(clean_df, *form.HISTORY_COLUMNS)
        )

    refresh_derived_table(
        warehouse["athlete_form"], warehouse["clean"], batch_files.typed, compute_form
    )


def update_leaderboards(batch_files: BatchFiles, warehouse: Warehouse) -> None:
    """Update ``leaderboards``. Totals can decrease, so ``athlete_points`` stores them for every athlete."""

    def compute_points(clean_df: DataFrame) -> DataFrame:
        return standings.athlete_points(
            cleaning.materialize_results(clean_df, "season", "gender", "name", "wcp")
        )

    refresh_derived_table(
        warehouse["athlete_points"],
        warehouse["clean"],
        batch_files.typed,
        compute_points,
    )
    refresh_derived_table(
        warehouse["leaderboards"],
        warehouse["athlete_points"],
        batch_files.typed,
        standings.leaders,
    )


TABLE_UPDATERS: dict[str, Callable[[BatchFiles, Warehouse], None]] = {
    "features": update_features,
    "athlete_form": update_athlete_form,
    "leaderboards": update_leaderboards,
}


def clean_arrivals(
    stream_df: DataFrame, warehouse: Warehouse, derived_tables: Sequence[str] = ()
) -> DataStreamWriter:
    """Update ``raw``, ``clean`` and ``quarantine``, plus any ``derived_tables`` from ``TABLE_UPDATERS``.

    A file's rows may span batches; one invalid row removes the whole file from the clean table.
    Duplicate rows are allowed but modified rows are not; use ``features.merge_delivery`` for rewritten files.
    """
    if unknown_tables := set(derived_tables) - set(TABLE_UPDATERS):
        raise ValueError(f"No stream keeps {', '.join(sorted(unknown_tables))}")

    def process_batch(batch_df: DataFrame) -> None:
        batch_files = ingest_batch(
            batch_df, warehouse["raw"], warehouse["clean"], warehouse["quarantine"]
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(TABLE_UPDATERS[name], batch_files, warehouse)
                for name in derived_tables
            ],
        )

    return foreach_batch_writer(
        stream_df.select(*schemas.RAW.names), warehouse, "clean_arrivals", process_batch
    )
