"""Queries that fit, tune and apply the podium and points models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from startgate import schemas
from startgate.ml import diagnostics, families, studies, training, tuning
from startgate.ml.encoding import EmptyTrainingSetError
from startgate.ml.families import (
    BOOSTING,
    FOREST,
    LASSO,
    POINTS,
    ParamGrid,
    Hyperparams,
    Target,
)
from startgate.operators import cleaning, splits
from startgate.operators.selection import REPORT_FROM_DATE
from startgate.plans import (
    clean,
    features,
    predict,
    projection,
    retrain,
    run_all,
    train,
    upcoming,
)
from startgate.queries import common
from startgate.queries.model_inputs import (
    empty_if_no_training_data,
    load_train_and_holdout,
    with_model_inputs,
)
from startgate.schemas import RESULT_KEY
from startgate.sources.inputs import read_input
from startgate.sources.warehouse import TABLES, Warehouse

# Hyperparameters for a small model from each grid, for queries that need saved models but no grid search.
WORKING_SETTINGS = {
    FOREST: {"max_depth": 5, "min_leaf": 50},
    BOOSTING: {"learning_rate": 0.1, "max_depth": 3, "n_trees": 50},
    LASSO: {"c": 0.01},
}

_PROBABILITY_SCHEMA = "race_id string, name string, podium int, probability double"
_COUNT_FIELDS = "n_actual long, n_predicted long, hits long"
_METRIC_FIELDS = (
    f"{_COUNT_FIELDS}, accuracy double, precision double, recall double, f1 double"
)
_TRIAL_FIELDS = "fold_accuracy array<double>, mean_accuracy double, is_best boolean, n_train_rows long"
_HYPERPARAM_FIELDS = (
    "model string, n_trees int, max_depth int, min_leaf int, learning_rate double"
)


@empty_if_no_training_data(_PROBABILITY_SCHEMA)
def _predict_holdout_probabilities(
    spark: SparkSession, data_dir: str, family: str, settings: Hyperparams
) -> DataFrame:
    train_df, holdout_df = load_train_and_holdout(spark, data_dir)
    model_store = train.models_of(Warehouse.temporary(spark))
    model_store.save(
        family, training.fit_model(train_df, family, settings=settings), train_df
    )
    return training.score(model_store.load(family), holdout_df).select(
        *RESULT_KEY, "podium", "probability"
    )


def forest_podium_classifier(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Predict holdout podium probabilities with a saved and reloaded random forest."""
    return _predict_holdout_probabilities(spark, data_dir, FOREST, settings)


def boosted_podium_classifier(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Predict holdout podium probabilities with saved and reloaded gradient-boosted trees."""
    return _predict_holdout_probabilities(spark, data_dir, BOOSTING, settings)


def lasso_podium_classifier(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Predict holdout podium probabilities with a saved and reloaded L1-regularized logistic regression."""
    return _predict_holdout_probabilities(spark, data_dir, LASSO, settings)


def _predict_holdout_target(
    spark: SparkSession, data_dir: str, family: str, target: str, settings: Hyperparams
) -> DataFrame:
    valid_targets = {
        field.name for field in schemas.CLEAN if field.dataType == schemas.INT
    } - set(schemas.MODEL_INPUTS)
    if target not in valid_targets:
        raise ValueError(
            f"The target must be a number that is not a model input: {', '.join(sorted(valid_targets))}"
        )
    results = common.load_model_results(spark, data_dir, target)
    if not results.filter(isnull(target)).isEmpty():
        raise ValueError(f"The target {target} is missing in some results")

    train_df, holdout_df = splits.train_holdout_split(with_model_inputs(results))
    prediction_col = f"predicted_{target}"
    try:
        model = training.fit_model(
            train_df, family, Target(target, is_binary=False), settings
        )
    except EmptyTrainingSetError:
        return spark.createDataFrame(
            [], f"race_id string, name string, {target} int, {prediction_col} double"
        )
    return training.score(model, holdout_df, prediction_col).select(
        *RESULT_KEY, target, prediction_col
    )


def forest_points_regressor(
    spark: SparkSession, data_dir: str, target: str = "wcp", **settings: float
) -> DataFrame:
    """Predict each holdout starter's World Cup points with a random forest."""
    return _predict_holdout_target(spark, data_dir, FOREST, target, settings)


def boosted_points_regressor(
    spark: SparkSession, data_dir: str, target: str = "wcp", **settings: float
) -> DataFrame:
    """Predict each holdout starter's World Cup points with gradient-boosted trees."""
    return _predict_holdout_target(spark, data_dir, BOOSTING, target, settings)


def lasso_points_regressor(
    spark: SparkSession, data_dir: str, target: str = "wcp", **settings: float
) -> DataFrame:
    """Predict each holdout starter's World Cup points with lasso regression."""
    return _predict_holdout_target(spark, data_dir, LASSO, target, settings)


@empty_if_no_training_data("c double, i int, j int, weight double, objective double")
def lasso_penalty_path(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = families.PENALTIES
) -> DataFrame:
    """Return the lasso classifier's regularization path, showing which weights stay nonzero at each penalty."""
    return studies.penalty_path(load_train_and_holdout(spark, data_dir)[0], penalties)


@empty_if_no_training_data("split string, n_trees int, n_rows long, log_loss double")
def boosting_stage_curve(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = families.BOOSTING_GRID["n_trees"],
) -> DataFrame:
    """Return training and holdout log loss by number of trees, to show where boosting stops improving."""
    return studies.boosting_curve(*load_train_and_holdout(spark, data_dir), sizes)


def _run_grid_search(
    spark: SparkSession, data_dir: str, family: str, grid: ParamGrid
) -> DataFrame:
    train_df, _ = load_train_and_holdout(spark, data_dir)
    search = tuning.tune(train_df, {family: grid})[family]
    train.models_of(Warehouse.temporary(spark)).save(family, search.model, train_df)
    return search.table(spark)


@empty_if_no_training_data(f"max_depth int, min_leaf int, {_TRIAL_FIELDS}")
def tune_forest_classifier(
    spark: SparkSession, data_dir: str, grid: ParamGrid = families.FOREST_GRID
) -> DataFrame:
    """Return the random forest's cross-validated accuracy for each depth and leaf size."""
    return _run_grid_search(spark, data_dir, FOREST, grid)


@empty_if_no_training_data(
    f"learning_rate double, max_depth int, n_trees int, {_TRIAL_FIELDS}"
)
def tune_boosted_classifier(
    spark: SparkSession, data_dir: str, grid: ParamGrid = families.BOOSTING_GRID
) -> DataFrame:
    """Return the boosted classifier's cross-validated accuracy for each learning rate, depth and tree count.

    The full grid needs about 220,000 passes over the training set and takes hours.
    """
    return _run_grid_search(spark, data_dir, BOOSTING, grid)


@empty_if_no_training_data(f"c double, {_TRIAL_FIELDS}")
def tune_lasso_classifier(
    spark: SparkSession, data_dir: str, grid: ParamGrid = families.get_param_grid(LASSO)
) -> DataFrame:
    """Return the lasso classifier's cross-validated accuracy for each penalty."""
    return _run_grid_search(spark, data_dir, LASSO, grid)


@empty_if_no_training_data(
    f"{_HYPERPARAM_FIELDS}, alpha double, cv_r2 double, holdout_r2 double, n_holdout_rows long"
)
def tune_points_regressors(
    spark: SparkSession, data_dir: str, grids: Mapping[str, ParamGrid] | None = None
) -> DataFrame:
    """Return each points regressor's best hyperparameters, with cross-validation and holdout R-squared.

    Without ``grids``, this searches the full grids of all three model families, which takes hours.
    """
    train_df, holdout_df = load_train_and_holdout(spark, data_dir)
    grids = grids or {
        family: families.get_param_grid(family, POINTS) for family in families.FAMILIES
    }
    searches = tuning.tune(train_df, grids, POINTS)
    scored_df = training.score_models(
        {family: search.model for family, search in searches.items()}, holdout_df
    )
    holdout_metrics = scored_df.agg(
        count("*").alias("n_holdout_rows"),
        *(
            training.selection_metric(POINTS, col(name)).alias(name)
            for name in searches
        ),
    ).unpivot("n_holdout_rows", list(searches), "model", "holdout_r2")
    best_params_df = tuning.summarize(spark, searches, POINTS, "cv_r2")
    return best_params_df.join(holdout_metrics, "model").select(
        *best_params_df.columns, "holdout_r2", "n_holdout_rows"
    )


@empty_if_no_training_data(
    f"{_HYPERPARAM_FIELDS}, c double, cv_accuracy double, n_train_races long, n_train_rows long, n_holdout_rows long"
)
def train_podium_models(
    spark: SparkSession, data_dir: str, grids: Mapping[str, ParamGrid] | None = None
) -> DataFrame:
    """Tune and save the three podium models, and return their best hyperparameters.

    Without ``grids``, this searches the full grids of all three model families, which takes hours.
    """
    warehouse = common.create_feature_warehouse(spark, data_dir)
    return train.tune_models(warehouse, grids)


def _create_model_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = common.create_feature_warehouse(spark, data_dir)
    train.fit_models(warehouse, WORKING_SETTINGS)
    return warehouse


@empty_if_no_training_data(
    "race_id string, name string, podium int, "
    + ", ".join(
        f"predicted_{family} double, predicted_rank_{family} int, predicted_podium_{family} int"
        for family in families.FAMILIES
    )
)
def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout starter's probability, predicted rank and podium prediction from all three saved models."""
    return predict.holdout_predictions(_create_model_warehouse(spark, data_dir))


@empty_if_no_training_data(f"model string, n_rows long, {_METRIC_FIELDS}")
def compare_podium_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model's podium predictions on the holdout set."""
    return predict.compare_models(_create_model_warehouse(spark, data_dir))


@empty_if_no_training_data(
    f"model string, display_name string, n_rows long, n_trained_rows long, {_METRIC_FIELDS}"
)
def model_report_since_date(
    spark: SparkSession, data_dir: str, first_day: date = REPORT_FROM_DATE
) -> DataFrame:
    """Return each saved model's podium metrics for all races on or after ``first_day``."""
    return predict.model_report(
        _create_model_warehouse(spark, data_dir), first_day=first_day
    )


@empty_if_no_training_data(
    "model string, race_id string, predicted_rank int, name string, probability double, total_rank int, "
    "n_starters long, actual_podium array<string>"
)
def race_forecast_board(
    spark: SparkSession,
    data_dir: str,
    race_id: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return each saved model's predicted top three and the actual podium for recent races."""
    family = None if model is None else families.family_of(model)
    return predict.forecast_board(
        _create_model_warehouse(spark, data_dir), race_id, family
    )


@empty_if_no_training_data(
    "model string, band int, n_rows long, n_podiums long, mean_probability double, podium_rate double, "
    "n_holdout_rows long, calibration_error double"
)
def podium_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved model's probability calibration across ten bins."""
    return predict.calibration(_create_model_warehouse(spark, data_dir))


@empty_if_no_training_data(
    "model string, input_name string, n_rows long, base_error double, importance double, position int"
)
def podium_input_importance(
    spark: SparkSession,
    data_dir: str,
    permutations: int = diagnostics.PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Compute each saved model's permutation feature importance on the holdout set."""
    return predict.input_importance(
        _create_model_warehouse(spark, data_dir), permutations=permutations, seed=seed
    )


@empty_if_no_training_data(retrain.REPORT_SCHEMA)
def retrain_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after the new delivery, compare each saved model with its challenger and report which is live."""
    warehouse = Warehouse.temporary(spark)
    clean.clean_all(common.raw_results(spark, data_dir), warehouse)
    features.build_features(warehouse)
    train.fit_models(warehouse, WORKING_SETTINGS)
    return retrain.retrain_after(read_input(spark, data_dir, "new_results"), warehouse)


@empty_if_no_training_data(TABLES["projection"][0])
def project_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest season's standings using the expected points from the remaining races."""
    results = common.load_model_results(spark, data_dir)
    start_lists = read_input(spark, data_dir, "start_lists")
    return projection.project_standings(
        results, start_lists, Warehouse.temporary(spark)
    )


@empty_if_no_training_data(TABLES["predictions"][0])
def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl, cleaning, feature and training stages on saved pages and return ranked holdout predictions."""
    warehouse = Warehouse.temporary(spark)
    run_all.run_stages(
        read_input(spark, data_dir, "race_pages"),
        warehouse,
        "first",
        settings=WORKING_SETTINGS,
    )
    return warehouse["predictions"].read()


@empty_if_no_training_data(
    "race_id string, name string, date date, probability double, predicted_rank int, predicted_podium int"
)
def predict_upcoming_podiums(
    spark: SparkSession, data_dir: str, model: str = BOOSTING
) -> DataFrame:
    """Predict podium probabilities for upcoming races with a model trained on pre-race form."""
    results = common.load_model_results(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upcoming.fit_model(results, warehouse, model)
    return upcoming.predict(
        read_input(spark, data_dir, "start_lists"), results, warehouse, model
    )


@empty_if_no_training_data(
    f"form_mode string, n_rows long, {_COUNT_FIELDS}, f1 double, auc double"
)
def measure_form_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing form features that include and exclude the race being predicted."""
    results = common.load_model_results(spark, data_dir)
    metrics_df = studies.compare_inputs(
        {
            "with_own_race": with_model_inputs(results),
            "before_race": upcoming.training_rows(results),
        }
    )
    return metrics_df.withColumnRenamed("variant", "form_mode").drop(
        "accuracy", "precision", "recall"
    )


@empty_if_no_training_data(
    f"season int, n_train_rows long, n_rows long, {_METRIC_FIELDS}"
)
def backtest_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return podium metrics per season for a pre-race form model trained only on earlier seasons."""
    results = common.load_model_results(spark, data_dir)
    return studies.backtest(cleaning.with_season(upcoming.training_rows(results)))
