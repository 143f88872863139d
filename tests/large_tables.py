"""Synthetic data and Spark shuffle metrics for testing the large-table code paths."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from startgate.ml.encoding import InputColumns
from startgate.sources.scratch import materialize

INPUTS = InputColumns(
    numeric=("skill", "age", "noise"), categorical=("kind",), binary=("home", "never")
)


def make_starters_df(spark: SparkSession, n_rows: int = 3_000) -> DataFrame:
    """Generate race starters whose points depend on skill, age, kind, home advantage and random noise."""
    rng = np.random.default_rng(0)
    skill, noise = rng.normal(size=(2, n_rows)).round(2)
    age = rng.integers(18, 38, n_rows)
    kind = rng.choice(list("abc"), n_rows)
    home = rng.integers(0, 2, n_rows)
    score = (
        2 * skill
        - ((age - 27) / 8) ** 2
        + home * (kind == "a")
        + rng.normal(size=n_rows)
    )
    columns = {
        "id": np.arange(n_rows),
        "skill": skill,
        "age": age,
        "noise": noise,
        "kind": kind,
        "home": home,
    }
    columns |= {
        "never": 0 * home,
        "podium": (score > 2).astype(int),
        "wcp": (20 * score).clip(0, 200).astype(int),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the ``jobs`` started in the block and their shuffle write records (``shuffled``) and bytes (``n_bytes``)."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage
        for job in job_ids
        for stage in spark.sparkContext.statusTracker().getJobInfo(job).stageIds
    }
    tracked_stage_ids = [
        stage
        for stage in stage_ids
        if spark.sparkContext.statusTracker().getStageInfo(stage)
    ]
    metrics.jobs = len(job_ids)
    metrics.shuffled = sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stage_ids
    )
    metrics.n_bytes = sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stage_ids
    )
