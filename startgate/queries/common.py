"""Data loading and warehouse setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from startgate import schemas
from startgate.operators import cleaning, form, selection, validation
from startgate.operators.sets import distinct_rows
from startgate.plans import features
from startgate.sources.inputs import read_input
from startgate.sources.warehouse import Warehouse


def raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the stored race files."""
    return read_input(spark, data_dir, "raw_results")


def load_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, parsed rows including duplicates, for callers that deduplicate downstream."""
    return cleaning.parse_raw_rows(
        validation.filter_accepted_rows(raw_results(spark, data_dir))
    )


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one clean result per race and athlete, with its season."""
    return cleaning.build_results(raw_results(spark, data_dir))


def load_filtered_results(
    spark: SparkSession, data_dir: str, **filters: int | str | None
) -> DataFrame:
    """Load results filtered by season, gender, athlete or race.

    Duplicates of a result share these values, so the filters are applied before the deduplication shuffle.
    """
    return cleaning.deduplicate(
        selection.slice_results(
            cleaning.with_season(load_typed_rows(spark, data_dir)), **filters
        )
    )


def load_materialized_results(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the given result columns, materialized for repeated reads."""
    return cleaning.materialize_results(load_typed_rows(spark, data_dir), *columns)


def load_model_results(
    spark: SparkSession, data_dir: str, label_col: str = "podium"
) -> DataFrame:
    """Load materialized results with the labels, model inputs and columns needed to compute form features."""
    required_cols = dict.fromkeys(
        [*form.HISTORY_COLUMNS, "podium", label_col, "age", "gender", *schemas.FLAGS]
    )
    return load_materialized_results(spark, data_dir, *required_cols)


def create_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse containing the feature table."""
    warehouse = Warehouse.temporary(spark)
    features.build_features(warehouse, load_typed_rows(spark, data_dir))
    return warehouse


def create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose raw table contains the distinct rows of the stored race files."""
    warehouse = Warehouse.temporary(spark)
    deduplicated = distinct_rows(
        raw_results(spark, data_dir).drop("landed_at"), schemas.LINE_KEY
    )
    warehouse["raw"].replace(deduplicated, in_ranges=True)
    return warehouse
