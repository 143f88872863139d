"""Spark ML estimators, default hyperparameters and search grids for the three model families."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from startgate.ml.encoding import ENCODED, TERMS

FOREST, BOOSTING, LASSO = "rf", "gb", "lasso"
DISPLAY_NAMES = {FOREST: "Random Forest", BOOSTING: "Gradient Boosting", LASSO: "Lasso"}
FAMILIES = tuple(DISPLAY_NAMES)
SEED = 1
# Each logistic solver iteration is a full pass over the data. This tolerance stops within 1% of the optimal objective.
LOGISTIC_TOLERANCE = 1.5e-4

Hyperparams = Mapping[str, float]
ParamGrid = Mapping[str, Sequence[float]]

# Defaults for the tree families. The lasso's regularization parameter defaults to 1.
DEFAULT_HYPERPARAMS = {
    FOREST: {"n_trees": 500, "max_depth": 5, "min_leaf": 20},
    BOOSTING: {"n_trees": 100, "max_depth": 3, "learning_rate": 0.1},
}
# Values for a full grid search. Ties go to the smallest values, compared in hyperparameter order.
FOREST_GRID = {"max_depth": (1, 2, 3, 5, 10, 20), "min_leaf": (5, 10, 15, 20, 30, 50)}
BOOSTING_GRID = {
    "learning_rate": (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0),
    "max_depth": (1, 2, 3, 5, 10),
    "n_trees": (5, 10, 25, 50, 100, 200, 500),
}
PENALTIES = (0.005, 0.01, 0.05, 0.1, 0.5, 0.8, 1.0)

HYPERPARAM_TYPES = {
    "n_trees": "int",
    "max_depth": "int",
    "min_leaf": "int",
    "learning_rate": "double",
    "c": "double",
    "alpha": "double",
}


@dataclass(frozen=True)
class Target:
    """The label column to predict: 0/1 for binary classification, or numeric for regression."""

    column: str
    is_binary: bool

    @property
    def penalty(self) -> str:
        """Name of the lasso's regularization parameter. A larger ``c`` regularizes less, a larger ``alpha`` more."""
        return "c" if self.is_binary else "alpha"


PODIUM = Target("podium", is_binary=True)
POINTS = Target("wcp", is_binary=False)


def family_of(name: str) -> str:
    """Resolve a short name or display name (with or without spaces) to the family's short name."""
    for family, display_name in DISPLAY_NAMES.items():
        if name in (family, display_name, display_name.replace(" ", "")):
            return family
    raise ValueError(f"Unknown model {name!r}; choose from {', '.join(FAMILIES)}")


def get_param_grid(name: str, target: Target = PODIUM) -> ParamGrid:
    """Return the hyperparameter search grid for a model family."""
    return {
        FOREST: FOREST_GRID,
        BOOSTING: BOOSTING_GRID,
        LASSO: {target.penalty: PENALTIES},
    }[family_of(name)]


def resolve_hyperparams(
    name: str, target: Target, overrides: Hyperparams | None = None
) -> dict[str, float]:
    """Return a family's default hyperparameters with ``overrides`` applied."""
    defaults = DEFAULT_HYPERPARAMS.get(family_of(name), {target.penalty: 1.0})
    if unknown := set(overrides or {}) - set(defaults):
        raise ValueError(f"Model {name!r} has no setting {', '.join(sorted(unknown))}")
    return defaults | dict(overrides or {})


def extract_hyperparams(name: str, model: Model, n_rows: int) -> Hyperparams:
    """Extract the hyperparameters from the final stage of a podium model fitted on ``n_rows`` rows."""
    if family_of(name) == LASSO:
        return {"c": 1 / (model.getRegParam() * n_rows)}
    tree_params = {"n_trees": model.getNumTrees, "max_depth": model.getMaxDepth()}
    if family_of(name) == FOREST:
        return tree_params | {"min_leaf": model.getMinInstancesPerNode()}
    return tree_params | {"learning_rate": model.getStepSize()}


def max_tree_nodes(
    name: str, target: Target, settings: Hyperparams | None, n_rows: int
) -> int:
    """Return an upper bound on a model's tree node count. Spark ML holds all nodes in a single process."""
    settings = resolve_hyperparams(name, target, settings)
    n_leaves = min(
        2 ** settings.get("max_depth", 0), max(n_rows // settings.get("min_leaf", 1), 1)
    )
    return settings.get("n_trees", 0) * (2 * n_leaves - 1)


def build_estimator(
    name: str, target: Target, settings: Hyperparams | None, n_rows: int, **params
) -> Estimator:
    """Build the Spark ML estimator for ``n_rows`` encoded rows. ``params`` are additional Spark ML parameters."""
    family = family_of(name)
    settings = resolve_hyperparams(name, target, settings)
    if family == FOREST:
        # On a 0/1 label, regression trees split exactly as Gini trees do and store the positive rate
        # in each leaf. Spark's classification forest would merge leaves that predict the same class,
        # which for a class as rare as the podium is nearly all of them, and coarsen the probabilities.
        estimator = RandomForestRegressor(
            featuresCol=ENCODED,
            numTrees=settings["n_trees"],
            maxDepth=settings["max_depth"],
            minInstancesPerNode=settings["min_leaf"],
            featureSubsetStrategy="sqrt" if target.is_binary else "all",
            cacheNodeIds=True,
            # A forest's lineage grows by only one step per level, so checkpointing isn't worth the cost.
            checkpointInterval=-1,
            maxMemoryInMB=512,
            seed=SEED,
        )
    elif family == BOOSTING:
        estimator = (GBTClassifier if target.is_binary else GBTRegressor)(
            featuresCol=ENCODED,
            maxIter=settings["n_trees"],
            maxDepth=settings["max_depth"],
            stepSize=settings["learning_rate"],
            seed=SEED,
        )
    else:
        # Spark's regParam is relative to the mean loss, whereas ``c`` multiplies the summed loss.
        estimator = (LogisticRegression if target.is_binary else LinearRegression)(
            featuresCol=TERMS,
            regParam=(
                1 / (settings["c"] * n_rows) if target.is_binary else settings["alpha"]
            ),
            elasticNetParam=1.0,
            standardization=False,
            maxIter=1_000,
            tol=LOGISTIC_TOLERANCE if target.is_binary else 1e-6,
        )
    return estimator.setParams(labelCol=target.column, **params)
