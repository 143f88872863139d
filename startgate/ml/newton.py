"""Damped proximal Newton solver that fits lasso logistic regression on large datasets and returns Spark ML models.

Spark ML's solver uses only gradients, so it needs hundreds of passes over the expanded polynomial features. Using
the Hessian as well reaches the same minimum in about a dozen passes over the unexpanded features.
"""

import operator
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from startgate import schemas
from startgate.concurrency import run_concurrently
from startgate.ml import blocks, curvature

# The Hessian has one entry per pair of polynomial terms, which takes 35 MB at this many features.
MAX_INPUT_FEATURES = 64
# The solver converges when a lightly damped step's predicted decrease is below this fraction of the objective.
TOLERANCE, LIGHT_DAMPING = 5e-5, 1e-3
MAX_PASSES, INNER_STEPS = 200, 1_000
# Above this many partitions, partial sums are combined on the executors before reaching the driver.
MAX_DIRECT_SUMS = 16

# The coefficients (intercept first), and the summed log loss, gradient and Hessian at those coefficients.
SolverState = tuple[np.ndarray, float, np.ndarray, np.ndarray]

_MODEL_DATA_SCHEMA = schemas.schema(
    schemas.columns(schemas.INT, "numClasses", "numFeatures"),
    schemas.columns(VectorUDT(), "interceptVector"),
    schemas.columns(MatrixUDT(), "coefficientMatrix"),
    schemas.columns(BooleanType(), "isMultinomial"),
)

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(curvature)


def pack_row_blocks(df: DataFrame, n_numeric: int, n_tasks: int) -> RDD:
    """Pack rows into blocks. Expects ``n_numeric`` standardised features, then binary features, then the label."""
    return blocks.build_block_rdd(
        df, partial(curvature.pack, n_numeric=n_numeric), n_tasks
    ).values()


def _solve_proximal_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation around ``weights`` using FISTA with adaptive restarts."""
    active = np.flatnonzero(np.diag(hessian) > 0)
    scale = np.sqrt(np.diag(hessian)[active])
    hessian = hessian[np.ix_(active, active)] / np.outer(scale, scale)
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    current = lookahead = weights[active] * scale
    offset = gradient[active] / scale - hessian @ current
    threshold = step_size * penalty[active] / scale
    momentum_steps = 0
    for _ in range(INNER_STEPS):
        updated = lookahead - step_size * (hessian @ lookahead + offset)
        updated -= np.minimum(np.maximum(updated, -threshold), threshold)
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    new_weights = np.zeros(len(weights))
    new_weights[active] = current / scale
    return new_weights


def _evaluate_objective(data: RDD, width: int, weights: np.ndarray) -> SolverState:
    partial_sums = data.mapPartitions(
        partial(curvature.derivatives, weights=weights, width=width)
    )
    n_weights = len(weights)
    sums = partial_sums.treeReduce(
        operator.add, 1 if partial_sums.getNumPartitions() <= MAX_DIRECT_SUMS else 2
    )
    return (
        weights,
        sums[0],
        sums[1 : n_weights + 1],
        sums[n_weights + 1 :].reshape(n_weights, n_weights),
    )


def _minimize_l1_log_loss(
    evaluate: Callable[[np.ndarray], SolverState],
    initial_state: SolverState,
    hessian_bound: np.ndarray,
    l1_strength: float,
) -> SolverState:
    """Minimise the summed log loss plus ``l1_strength`` times the L1 norm of the weights, excluding the intercept."""
    weights, loss, gradient, hessian = initial_state
    penalty = l1_strength * (np.arange(len(weights)) > 0)
    damping = LIGHT_DAMPING
    for _ in range(MAX_PASSES):
        objective = loss + penalty @ np.abs(weights)
        damped_hessian = hessian + damping * hessian_bound
        candidate = _solve_proximal_step(weights, gradient, damped_hessian, penalty)
        step = candidate - weights
        predicted_decrease = penalty @ (np.abs(weights) - np.abs(candidate)) - step @ (
            gradient + damped_hessian @ step / 2
        )
        if (
            predicted_decrease <= TOLERANCE * max(objective, 1.0)
            and damping <= LIGHT_DAMPING
        ):
            return weights, loss, gradient, hessian
        candidate_state = evaluate(candidate)
        if candidate_state[1] + penalty @ np.abs(candidate) <= objective * (1 + 1e-12):
            (weights, loss, gradient, hessian), damping = candidate_state, damping / 4
        else:
            damping = max(damping * 16, LIGHT_DAMPING)
    raise RuntimeError(f"The lasso did not settle in {MAX_PASSES} passes")


def _build_logistic_model(
    spark: SparkSession, estimator: LogisticRegression, solution: np.ndarray
) -> LogisticRegressionModel:
    intercept, *weights = solution.tolist()
    model_rows = [
        (
            2,
            len(weights),
            DenseVector([intercept]),
            DenseMatrix(1, len(weights), weights, True),
            False,
        )
    ]
    tables = {
        "data": blocks.create_single_partition_df(spark, model_rows, _MODEL_DATA_SCHEMA)
    }
    return blocks.build_spark_ml_model(
        spark, LogisticRegressionModel, estimator, tables
    )


def fit_lasso_path(
    spark: SparkSession,
    data: RDD,
    width: int,
    n_rows: int,
    estimators: Sequence[LogisticRegression],
) -> list[LogisticRegressionModel]:
    """Fit one model per estimator on the degree-2 polynomial expansion of ``width`` features.

    The strongest penalty is fitted first. Each later fit warm-starts from the previous solution, reusing its derivatives.
    """
    evaluate = partial(_evaluate_objective, data, width)
    solutions = {}
    state = evaluate(np.zeros((width + 1) * (width + 2) // 2))
    # The log loss Hessian is largest at zero, so damping with a large enough multiple of it guarantees descent.
    hessian_bound = state[-1]
    for penalty in sorted(
        {estimator.getRegParam() for estimator in estimators}, reverse=True
    ):
        state = _minimize_l1_log_loss(evaluate, state, hessian_bound, penalty * n_rows)
        solutions[penalty] = state[0]
    return run_concurrently(
        spark,
        [
            partial(
                _build_logistic_model,
                spark,
                estimator,
                solutions[estimator.getRegParam()],
            )
            for estimator in estimators
        ],
    )
