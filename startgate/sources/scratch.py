"""Temporary storage for a Spark application, in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from startgate.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# High-cardinality IDs and names that overflow Parquet's dictionaries compress much better with zstd than Snappy.
COMPRESSION = "zstd"

_scoped_scratch_dirs: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, also made the context's checkpoint folder.

    Only a local session may leave it unset: a temporary folder is no use to other machines.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="startgate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    scratch_dir = f"{shared_folder(spark).rstrip('/')}/startgate-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        file_system.deleteOnExit(path)
    else:
        scoped_dirs.append((file_system, path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running jobs don't accumulate them."""
    scoped_dirs = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for file_system, path in scoped_dirs:
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning on later reads, and
    gives Spark an accurate size for join planning.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(location, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(location)
