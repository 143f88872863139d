"""Model training and scoring. Each model is a pipeline that includes its feature encoding stages."""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, var_pop

from startgate.concurrency import run_concurrently
from startgate.ml import blocks, families, newton, trees
from startgate.ml.encoding import ENCODED, Encoding, InputColumns, polynomial_stage
from startgate.ml.families import PODIUM, Hyperparams, Target
from startgate.schemas import RESULT_KEY
from startgate.sources.scratch import shared_folder
from startgate.sources.spread import materialize_bucketed

# Rows per task as (enough to justify the scheduling overhead, the most that fit in memory). A forest
# trains 500 trees at once, whereas the other families make hundreds of lightweight passes.
ROWS_PER_TASK = {
    families.FOREST: (30_000, 100_000),
    families.BOOSTING: (50_000, 2_000_000),
    families.LASSO: (50_000, 500_000),
}
# Soft cap on tasks per pass. Beyond it, partitions grow up to their maximum size before more tasks are added.
LIGHTWEIGHT_TASK_COUNT = 64

# Spark ML's built-in estimators have less overhead per pass, but need far more time and memory per row than
# the block-based trainers, which are used above this row count.
MAX_MLLIB_ROWS_SETTING = "spark.startgate.fit.maxStockRows"
MAX_MLLIB_ROWS = 200_000
# The equivalent task sizing for the block-based trainers.
BLOCK_ROWS_PER_TASK = {
    families.FOREST: (70_000, 4_000_000),
    families.BOOSTING: (800_000, 4_000_000),
    families.LASSO: (300_000, 4_000_000),
}
BLOCK_TASK_COUNT = 24


class TrainingSet:
    """Training data, encoded and cached for reuse across fits. Use it as a context manager.

    Spark ML samples per partition. Partitioning and row order here depend only on the data, so a given
    seed produces the same model on any cluster, even after an executor is lost.
    """

    def __init__(
        self,
        train: DataFrame,
        target: Target = PODIUM,
        inputs: InputColumns = InputColumns(),
    ):
        self.spark = train.sparkSession
        self.target = target
        self.encoding = Encoding.learn(train, inputs)
        self._is_large = self.encoding.n_rows > int(
            self.spark.conf.get(MAX_MLLIB_ROWS_SETTING, str(MAX_MLLIB_ROWS))
        )
        self._columns = self.encoding.columns(train, target.column)
        self._lasso_blocks, self._packing = None, Lock()
        # Boosting truncates its growing lineage by checkpointing to this directory.
        shared_folder(self.spark)

        required_cols = [
            *inputs.numeric,
            *inputs.categorical,
            *inputs.binary,
            target.column,
        ]
        # Similar rows reach the same tree nodes, so sorting them together speeds up training.
        sort_keys = [sum(map(col, inputs.numeric), lit(0.0)), *required_cols]

        def repartition_and_encode(n_tasks: int) -> DataFrame:
            partitioned_df = (
                train.select(*required_cols)
                .repartition(n_tasks, *required_cols)
                .sortWithinPartitions(*sort_keys)
            )
            return (
                PipelineModel(self.encoding.stages())
                .transform(partitioned_df)
                .select(target.column, ENCODED)
            )

        self._unarranged = PipelineModel(self.encoding.stages()).transform(
            train.select(*required_cols)
        )
        self._arrangements = {
            n_tasks: repartition_and_encode(n_tasks)
            for n_tasks in set(map(self._tasks, families.FAMILIES))
        }

    def __enter__(self) -> "TrainingSet":
        for df in self._arrangements.values():
            df.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        for df in self._arrangements.values():
            df.unpersist()
        if self._lasso_blocks is not None:
            self._lasso_blocks.unpersist()

    def _tasks(self, family: str, on_blocks: bool = False) -> int:
        n_rows, (target_rows, max_rows) = (
            self.encoding.n_rows,
            (BLOCK_ROWS_PER_TASK if on_blocks else ROWS_PER_TASK)[family],
        )
        return max(
            min(
                math.ceil(n_rows / target_rows),
                BLOCK_TASK_COUNT if on_blocks else LIGHTWEIGHT_TASK_COUNT,
            ),
            math.ceil(n_rows / max_rows),
        )

    def rows(self, family: str) -> DataFrame:
        """Return the label and encoded features, partitioned for training the given family.

        The lasso does no sampling, so for large datasets it skips the shuffle and the cache.
        """
        if self._is_large and family == families.LASSO:
            return self._unarranged.select(self.target.column, ENCODED)
        return self._arrangements[self._tasks(family)]

    def fit(
        self, name: str, settings: Hyperparams | None = None, **params
    ) -> PipelineModel:
        """Fit one family. Any ``params`` go to its Spark ML estimator and force its use regardless of dataset size."""
        family = families.family_of(name)
        expansion_stages = [polynomial_stage()] if family == families.LASSO else []
        estimator = families.build_estimator(
            family, self.target, settings, self.encoding.n_rows, **params
        )
        model = (
            self._fit_on_blocks(family, estimator)
            if self._is_large and not params
            else None
        )
        if model is None:
            model = estimator.fit(
                PipelineModel(expansion_stages).transform(self.rows(family))
            )
            if family == families.LASSO:
                # Drop the summary: it references the session, which isn't serializable once it has observed any metrics.
                model._java_obj.setSummary(self.spark._jvm.scala.Option.empty())
        return PipelineModel([*self.encoding.stages(), *expansion_stages, model])

    def fit_lassos(self, param_sets: Sequence[Hyperparams]) -> list[PipelineModel]:
        """Fit one lasso per hyperparameter set. The Newton solver warm-starts each fit from the previous solution."""
        if not self._takes_newton_steps():
            return run_concurrently(
                self.spark,
                [
                    partial(self.fit, families.LASSO, hyperparams)
                    for hyperparams in param_sets
                ],
            )
        estimators = [
            families.build_estimator(
                families.LASSO, self.target, hyperparams, self.encoding.n_rows
            )
            for hyperparams in param_sets
        ]
        feature_stages = [*self.encoding.stages(), polynomial_stage()]
        return [
            PipelineModel([*feature_stages, model])
            for model in self._fit_by_newton_steps(estimators)
        ]

    def _takes_newton_steps(self) -> bool:
        return (
            self._is_large
            and self.target.is_binary
            and self.encoding.width <= newton.MAX_INPUT_FEATURES
        )

    def _fit_by_newton_steps(self, estimators: Sequence[Estimator]) -> list[Model]:
        n_numeric = len(self.encoding.means)
        n_tasks = self._tasks(families.LASSO, on_blocks=True)
        with self._packing:
            if self._lasso_blocks is None:
                self._lasso_blocks = newton.pack_row_blocks(
                    self._columns, n_numeric, n_tasks
                ).persist(blocks.BLOCK_STORAGE_LEVEL)
                # Materialize the cache now so that concurrent fits don't each populate it.
                self._lasso_blocks.count()
        return newton.fit_lasso_path(
            self.spark,
            self._lasso_blocks,
            self.encoding.width,
            self.encoding.n_rows,
            estimators,
        )

    def _fit_on_blocks(self, family: str, estimator: Estimator) -> Model | None:
        """Fit with a block-based trainer, or return None if none supports the estimator's configuration."""
        n_numeric = len(self.encoding.means)
        n_rows = self.encoding.n_rows
        n_tasks = self._tasks(family, on_blocks=True)
        if family != families.LASSO and 0 < estimator.getMaxDepth() <= trees.MAX_DEPTH:
            fit = trees.fit_forest if family == families.FOREST else trees.fit_boosting
            return fit(
                trees.build_binned_dataset(
                    self._columns, n_numeric, n_rows, n_tasks, estimator
                ),
                estimator,
            )
        if family == families.LASSO and self._takes_newton_steps():
            return self._fit_by_newton_steps([estimator])[0]
        return None

    def fit_all(
        self, settings: Mapping[str, Hyperparams | None]
    ) -> dict[str, PipelineModel]:
        """Fit several families concurrently."""
        models = run_concurrently(
            self.spark,
            [
                partial(self.fit, *name_and_settings)
                for name_and_settings in settings.items()
            ],
        )
        return dict(zip(map(families.family_of, settings), models))


def fit_model(
    train: DataFrame,
    name: str,
    target: Target = PODIUM,
    settings: Hyperparams | None = None,
    inputs: InputColumns = InputColumns(),
    **params,
) -> PipelineModel:
    """Fit the feature encoding and a single model on the training data."""
    family = families.family_of(name)
    with TrainingSet(train, target, inputs) as training_set:
        return training_set.fit(family, settings, **params)


def score(model: PipelineModel, df: DataFrame, name: str = "probability") -> DataFrame:
    """Add a prediction column: the positive-class probability, or the predicted value for regression."""
    *feature_stages, predictor = model.stages
    encoded_df = PipelineModel(feature_stages).transform(df)
    if predictor.hasParam("maxDepth"):
        # Convert to dense vectors: trees look up a feature at every node, which requires a search in a sparse vector.
        features_col = predictor.getFeaturesCol()
        encoded_df = encoded_df.withColumn(
            features_col, array_to_vector(vector_to_array(col(features_col)))
        )
    scored_df = predictor.transform(encoded_df)
    if predictor.hasParam("probabilityCol"):
        prediction = vector_to_array(col(predictor.getProbabilityCol()))[1]
    else:
        prediction = col(predictor.getPredictionCol())
    return scored_df.select(*df.columns, prediction.alias(name))


def score_models(
    models: Mapping[str, PipelineModel], df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add one prediction column per model, named after the model, in a single pass over the data."""
    for name, model in models.items():
        df = score(model, df, f"{prefix}{name}")
    return df


def materialize_scores_by_race(
    models: Mapping[str, PipelineModel], df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Score stored rows and materialize the result key, ``extra_cols`` and predictions, bucketed by race.

    Scoring and ranking tasks are sized by row count rather than by input file, and ranking needs no further shuffle.
    """
    return materialize_bucketed(
        df,
        "race_id",
        lambda partitioned_df: score_models(models, partitioned_df).select(
            *RESULT_KEY, *extra_cols, *models
        ),
    )


def selection_metric(target: Target, prediction: Column) -> Column:
    """Return the aggregate used for hyperparameter selection: accuracy at a 0.5 threshold, or R-squared."""
    actual = col(target.column)
    if target.is_binary:
        return avg(((prediction > 0.5) == (actual == 1)).cast("double"))
    mse = avg((prediction - actual) ** 2)
    return coalesce(1 - try_divide(mse, var_pop(actual)), (mse == 0).cast("double"))


def area_under_roc(
    scored_df: DataFrame, prediction_col: str = "probability", label_col: str = "podium"
) -> float | None:
    """Return the exact area under the ROC curve, or None unless both classes are present."""
    if scored_df.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=prediction_col, labelCol=label_col, numBins=0
    ).evaluate(scored_df)
