"""Queries for model inputs: the train/holdout split, cross-validation folds and feature encoding."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from startgate import schemas
from startgate.ml import encoding
from startgate.ml.encoding import Encoding, InputColumns, EmptyTrainingSetError
from startgate.operators import flags, form, splits
from startgate.plans import train
from startgate.queries import common
from startgate.sources.scratch import materialize


def empty_if_no_training_data(schema: str | StructType) -> Callable:
    """Decorate a query to return an empty DataFrame with ``schema`` if there are too few races to train on."""

    def decorator(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, data_dir, *args, **kwargs)
            except EmptyTrainingSetError:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator


def with_model_inputs(results: DataFrame) -> DataFrame:
    """Add rolling form features, impute missing team means and materialize the result."""
    return flags.apply_with_packed_flags(
        results,
        lambda df: materialize(
            encoding.fill_missing_team_means(form.with_running_form(df))
        ),
    )


def load_train_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the feature rows and split them chronologically into training and holdout sets."""
    return splits.train_holdout_split(
        with_model_inputs(common.load_model_results(spark, data_dir))
    )


def split_races_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each race to the training or holdout split in chronological order."""
    return splits.split_races(common.load_results(spark, data_dir))


def assign_race_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training races to three folds with roughly equal row counts."""
    train_races = split_races_by_time(spark, data_dir).filter(
        col("split") == splits.TRAIN
    )
    return splits.assign_folds(train_races)


def store_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdout table and read back its keys, label and model inputs."""
    warehouse = common.create_feature_warehouse(spark, data_dir)
    train.store_holdout(warehouse)
    return warehouse["holdout"].read().select(*schemas.HOLDOUT.names)


@empty_if_no_training_data(
    "input_name string, n_train long, train_mean double, train_std double, scale double, holdout_shift double"
)
def fit_input_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mean, standard deviation and holdout drift of each numeric input."""
    features_df = with_model_inputs(
        common.load_materialized_results(spark, data_dir, *form.HISTORY_COLUMNS, "age")
    )
    train_df, holdout_df = splits.train_holdout_split(features_df)
    return Encoding.learn(train_df, InputColumns(categorical=(), binary=())).drift(
        holdout_df
    )


@empty_if_no_training_data(
    "race_id string, name string, split string, podium int, "
    + "".join(f"z_{name} double, " for name in schemas.NUMERIC_INPUTS)
    + "indicators array<int>"
)
def encode_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for all results, fitting the encoding on the training split only."""
    features_df = with_model_inputs(common.load_model_results(spark, data_dir))
    features_df = features_df.withColumn("split", splits.split_label(features_df))
    encoder = Encoding.learn(features_df.filter(col("split") == splits.TRAIN))
    return encoder.design_matrix(features_df, *schemas.RESULT_KEY, "split", "podium")


@empty_if_no_training_data(
    "i int, j int, min_value double, max_value double, mean_abs double"
)
def expand_polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean absolute value of each linear and quadratic term on the training set."""
    train_df, _ = load_train_and_holdout(spark, data_dir)
    return encoding.compute_term_stats(train_df, Encoding.learn(train_df))
