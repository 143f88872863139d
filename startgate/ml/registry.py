"""Versioned model storage under a single root location, with one current model per family."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from startgate.concurrency import run_concurrently
from startgate.ml.families import FAMILIES, family_of
from startgate.sources.scratch import materialize, scratch_scope
from startgate.sources.store import VersionStore

_PART, _RACES = "model", "races"


def _count_rows_per_race(train_df: DataFrame) -> DataFrame:
    return train_df.groupBy("race_id").agg(count("*").alias("n_rows"))


class ModelRegistry:
    """Saves and loads models by short or display name.

    Saving adds a version, so the previous model stays usable until the new one is complete.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def save(self, name: str, model: PipelineModel, train_df: DataFrame) -> None:
        """Save a model as its family's latest version, along with its training row count per race."""
        self._save(name, model, _count_rows_per_race(train_df))

    def load(self, name: str) -> PipelineModel:
        """Load the latest model of a family."""
        return (
            PipelineModel.read()
            .session(self.spark)
            .load(self._versions(name).latest(_PART))
        )

    def races(self, name: str) -> DataFrame:
        """Return the ``race_id`` and ``n_rows`` of each race that a family's latest model was trained on."""
        return self.spark.read.schema("race_id string, n_rows long").parquet(
            self._versions(name).latest(_RACES)
        )

    def save_all(
        self, models: Mapping[str, PipelineModel], train_df: DataFrame
    ) -> None:
        """Concurrently save several models trained on the same data, scanning that data only once."""
        with scratch_scope():
            race_counts_df = (
                materialize(_count_rows_per_race(train_df))
                if len(models) > 1
                else _count_rows_per_race(train_df)
            )
            run_concurrently(
                self.spark,
                [
                    partial(self._save, *name_and_model, race_counts_df)
                    for name_and_model in models.items()
                ],
            )

    def load_all(self, names: Iterable[str] = FAMILIES) -> dict[str, PipelineModel]:
        """Load several models concurrently and return them keyed by short name."""
        families = [family_of(name) for name in names]
        return dict(
            zip(
                families,
                run_concurrently(
                    self.spark, [partial(self.load, name) for name in families]
                ),
            )
        )

    def _save(self, name: str, model: PipelineModel, race_counts_df: DataFrame) -> None:
        store = self._versions(name)
        with store.writing() as version:
            model.write().session(self.spark).save(store.folder(_PART, version))
            race_counts_df.write.parquet(store.folder(_RACES, version))

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(
            self.spark, f"{self.location}/{family_of(name)}", [_PART, _RACES]
        )
