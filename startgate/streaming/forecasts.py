"""Score start lists as they are published."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from startgate import schemas
from startgate.ml.families import BOOSTING
from startgate.operators import cleaning, ranking
from startgate.plans import upcoming
from startgate.sources.warehouse import Warehouse
from startgate.streaming.results import ingest_batch
from startgate.streaming.runner import foreach_batch_writer, refresh_derived_table


def score_start_lists(
    start_lists_df: DataFrame,
    results_df: DataFrame,
    warehouse: Warehouse,
    model_name: str = BOOSTING,
) -> DataStreamWriter:
    """Upsert the three highest-probability starters of each race into ``picks``.

    Uses the model saved by ``upcoming.fit_model``, with form features computed from the stored results
    in ``results_df``. The whole race is rescored whenever one of its start lists changes.
    """
    model = upcoming.models_of(warehouse).load(model_name)

    def compute_picks(clean_lists_df: DataFrame) -> DataFrame:
        scored_df = upcoming.score_starters(
            model,
            upcoming.starter_inputs(cleaning.deduplicate(clean_lists_df), results_df),
        )
        starter_counts_df = scored_df.groupBy("race_id").agg(
            count("*").alias("n_starters")
        )
        return ranking.top_picks(scored_df, "probability").join(
            starter_counts_df, "race_id"
        )

    def process_batch(batch_df: DataFrame) -> None:
        batch_files = ingest_batch(
            batch_df,
            warehouse["raw_lists"],
            warehouse["clean_lists"],
            warehouse["list_quarantine"],
        )
        refresh_derived_table(
            warehouse["picks"],
            warehouse["clean_lists"],
            batch_files.typed,
            compute_picks,
        )

    return foreach_batch_writer(
        cleaning.add_missing_raw_columns(start_lists_df).select(*schemas.RAW.names),
        warehouse,
        "score_start_lists",
        process_batch,
    )
