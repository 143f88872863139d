"""Readers for input tables. Each uses an explicit schema to avoid opening files for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from startgate import schemas
from startgate.sources import files
from startgate.sources.store import Table

INPUT_SCHEMAS = {
    "raw_results": schemas.LANDED_RAW,
    "new_results": schemas.DELIVERY,
    "start_lists": schemas.START_LISTS,
    "done_files": schemas.DONE_FILES,
    "race_pages": schemas.RACE_PAGES,
    "pages": schemas.WEB_PAGES,
}


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a ``Table`` written by a job, falling back to a plain Parquet file or directory."""
    table = Table(spark, location, schema)
    return (
        table.read() if table.exists() else spark.read.schema(schema).parquet(location)
    )


def input_location(data_dir: str, name: str) -> str:
    """Return the path of the named input table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_table(spark, input_location(data_dir, name), INPUT_SCHEMAS[name])


def read_folder(
    spark: SparkSession,
    directory: str,
    schema: StructType = schemas.RAW,
    suffix: str = ".parquet",
) -> DataFrame:
    """Read a directory's top-level Parquet files ending in ``suffix`` and add a ``file_name`` column.

    Subdirectories are ignored because they often hold archived files. A missing ``source_id``
    defaults to the file name.
    """
    # Recursive lookup disables partition discovery for subdirectories named like ``a=b``.
    # The path filter then prunes nested files before they are opened.
    df = spark.read.schema(schema).parquet(
        directory, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    top_level_path = concat(
        lit(f"{files.uri_path(spark, directory)}/"), col("_metadata.file_name")
    )
    file_path = regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?", "")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    df = df.filter(file_path == top_level_path).withColumn("file_name", file_name)
    existing_source_id = col("source_id") if "source_id" in schema.names else lit(None)
    return df.withColumn("source_id", coalesce(existing_source_id, "file_name"))
