"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def uri_path(spark: SparkSession, location: str) -> str:
    """Return the absolute, percent-encoded path of a location, without the scheme and host."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getRawPath().rstrip("/")
