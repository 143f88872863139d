"""Queries that stream an input table and return the output table once all available rows are processed."""

from pyspark.sql import DataFrame, SparkSession

from startgate import schemas
from startgate.operators.feature_updates import FORM_REPORT_COLUMNS
from startgate.plans import upcoming
from startgate.queries import common
from startgate.queries.model_inputs import empty_if_no_training_data
from startgate.sources.inputs import INPUT_SCHEMAS, input_location
from startgate.sources.warehouse import TABLES, Warehouse
from startgate.streaming import forecasts, lateness, raw_store, results
from startgate.streaming.runner import run_available_now, read_stream


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, input_location(data_dir, name), INPUT_SCHEMAS[name])


def _run_cleaning_stream(
    spark: SparkSession, data_dir: str, *derived_tables: str
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        results.clean_arrivals(
            _read_input_stream(spark, data_dir, "raw_results"),
            warehouse,
            derived_tables,
        )
    )
    return warehouse


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream race pages into the raw store, keeping the latest version of each page."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        raw_store.ingest_pages(
            _read_input_stream(spark, data_dir, "race_pages"), warehouse
        )
    )
    return warehouse["raw"].read().select(*schemas.CRAWLED_RAW.names)


def stream_upsert_raw_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and rewritten race files into the raw store."""
    warehouse = common.create_raw_warehouse(spark, data_dir)
    run_available_now(
        raw_store.upsert_deliveries(
            _read_input_stream(spark, data_dir, "new_results"), warehouse
        )
    )
    return warehouse["raw"].read().select(*schemas.RAW.names)


def stream_clean_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean race files as they arrive, and return the clean table."""
    return _run_cleaning_stream(spark, data_dir)["clean"].read()


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature table incrementally from a stream of race files, including late arrivals."""
    features_df = _run_cleaning_stream(spark, data_dir, "features")["features"].read()
    return features_df.select(*schemas.RESULT_KEY, *FORM_REPORT_COLUMNS)


def stream_athlete_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each athlete's current form per discipline for use in the next race."""
    return _run_cleaning_stream(spark, data_dir, "athlete_form")["athlete_form"].read()


def stream_season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten for each season and gender as race files arrive."""
    return _run_cleaning_stream(spark, data_dir, "leaderboards")["leaderboards"].read()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of race files and their delay since the race, per arrival date."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        lateness.track_daily_arrivals(
            _read_input_stream(spark, data_dir, "raw_results"), warehouse
        )
    )
    return warehouse["daily_arrivals"].read()


@empty_if_no_training_data(TABLES["picks"][0])
def stream_score_start_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model once, score start lists as they arrive and return each race's predicted top three."""
    history_df = common.load_model_results(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upcoming.fit_model(history_df, warehouse)
    run_available_now(
        forecasts.score_start_lists(
            _read_input_stream(spark, data_dir, "start_lists"), history_df, warehouse
        )
    )
    return warehouse["picks"].read()
