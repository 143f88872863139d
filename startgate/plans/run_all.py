"""Resumable end-to-end pipeline from saved pages to ranked holdout predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from startgate.ml.families import FAMILIES, ParamGrid, Hyperparams
from startgate.plans import clean, features, ingest, predict, train
from startgate.sources import files
from startgate.sources.scratch import scratch_scope
from startgate.sources.warehouse import Warehouse

STAGES = ("crawl", "clean", "features", "train", "predict")


def run_stages(
    pages: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    stages: Sequence[str] = STAGES,
    param_grids: Mapping[str, ParamGrid] | None = None,
    settings: Mapping[str, Hyperparams | None] | None = None,
) -> list[str]:
    """Run the selected stages in pipeline order, and return the names of those that were executed.

    Each stage reads only the stored output of the previous one. Calling again with the same ``run_id``
    resumes at the first incomplete stage. Models are tuned if ``param_grids`` is given, and otherwise
    fitted with the hyperparameters in ``settings``.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"No such stage: {', '.join(sorted(unknown_stages))}")
    stage_runners = {
        "crawl": lambda: ingest.ingest_seasons(pages, warehouse),
        "clean": lambda: clean.clean_all(warehouse["raw"].read(), warehouse),
        "features": lambda: features.build_features(warehouse),
        "train": lambda: (
            train.tune_models(warehouse, param_grids)
            if param_grids
            else train.fit_models(warehouse, settings)
        ),
        "predict": lambda: predict.store_predictions(
            warehouse, list(param_grids or settings or FAMILIES)
        ),
    }
    marker_dir = f"{warehouse.location('runs')}/{run_id}"
    completed_stages = files.list_names(warehouse.spark, marker_dir)
    pending_stages = [
        stage for stage in STAGES if stage in stages and stage not in completed_stages
    ]
    for stage in pending_stages:
        with scratch_scope():
            stage_runners[stage]()
        files.create_marker(warehouse.spark, f"{marker_dir}/{stage}")
    return pending_stages
