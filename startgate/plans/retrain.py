"""Retrain the saved podium models after a delivery, keeping any old model that outperforms its replacement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startgate.ml import families, training
from startgate.operators import ranking
from startgate.operators.sets import union_by_name
from startgate.plans import features, train
from startgate.sources.warehouse import Warehouse

OLD, NEW = "old", "new"
REPORT_SCHEMA = (
    "model string, generation string, n_train_rows long, n_rows long, n_actual long, n_predicted long, hits long, "
    "f1 double, is_live boolean"
)


def retrain_after(
    delivery: DataFrame,
    warehouse: Warehouse,
    model_names: Sequence[str] = families.FAMILIES,
) -> DataFrame:
    """Add a delivery's new files to the feature table, then run ``retrain_models``."""
    features.add_delivery(delivery, warehouse)
    return retrain_models(warehouse, model_names)


def retrain_models(
    warehouse: Warehouse, model_names: Sequence[str] = families.FAMILIES
) -> DataFrame:
    """Re-split the features, refit each saved model with its hyperparameters, and report old and new metrics.

    Both versions are evaluated on the races in the new holdout that no old model was trained on. A new model
    is promoted by saving it, unless it has fewer hits. The old model stays live until that save completes.
    """
    registry = train.models_of(warehouse)
    old_models = registry.load_all(model_names)
    train_sizes = {
        name: registry.races(name).agg(F.sum("n_rows")).first()[0]
        for name in old_models
    }
    params = {
        name: families.extract_hyperparams(name, model.stages[-1], train_sizes[name])
        for name, model in old_models.items()
    }
    train_df = train.store_holdout(warehouse)
    with training.TrainingSet(train_df) as training_set:
        new_models = training_set.fit_all(params)

    eval_df = (
        warehouse["holdout"]
        .read()
        .join(union_by_name(*map(registry.races, old_models)), "race_id", "left_anti")
    )
    candidates = {
        f"{generation}_{name}": models[name]
        for generation, models in {OLD: old_models, NEW: new_models}.items()
        for name in models
    }
    scored = training.materialize_scores_by_race(candidates, eval_df, "podium")
    scores = ranking.per_score(scored, list(candidates), "contender", "probability")
    metrics = dict.fromkeys(candidates, dict.fromkeys(ranking.COUNTS, 0) | {"f1": 0.0})
    metrics |= {
        row.contender: row
        for row in ranking.evaluate_picks(
            scores, "probability", ["contender"]
        ).collect()
    }

    promoted = {
        name: new_models[name]
        for name in new_models
        if metrics[f"{NEW}_{name}"]["hits"] >= metrics[f"{OLD}_{name}"]["hits"]
    }
    registry.save_all(promoted, train_df)

    def build_report_row(name: str, generation: str, n_train_rows: int) -> tuple:
        metric_values = (
            metrics[f"{generation}_{name}"][metric]
            for metric in (*ranking.COUNTS, "f1")
        )
        return (
            name,
            generation,
            n_train_rows,
            *metric_values,
            (name in promoted) == (generation == NEW),
        )

    rows = [build_report_row(name, OLD, train_sizes[name]) for name in old_models]
    rows += [
        build_report_row(name, NEW, training_set.encoding.n_rows) for name in new_models
    ]
    return warehouse.spark.createDataFrame(rows, REPORT_SCHEMA)
