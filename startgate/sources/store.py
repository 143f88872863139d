"""Versioned Parquet tables with atomic writes and immutable data files.

Overwriting a Parquet directory deletes its contents first, so a failed write loses the table, and
updating a few races requires a full rewrite. Instead, each write goes to a new version directory
and becomes visible only once its commit marker exists::

    rows/version=3/     data files
    keys/version=3/     upserts only: keys whose rows in earlier versions are superseded
    _committed/3        commit marker, written last

Readers ignore uncommitted directories left by failed writes. Concurrent writers are not supported.

Within a version, rows can be partitioned by season and sorted, which enables partition pruning
and data skipping.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from startgate import schemas
from startgate.functions import race
from startgate.sources import files
from startgate.sources.scratch import COMPRESSION

# Lookups matching more files than this skip the file name filter rather than list every file.
MAX_NAMED_FILES = 10_000
# Compact a table before it exceeds this many upserts, to keep reads cheap.
MAX_UPSERTS = 200

_VERSION = "version"
_SEASON = "season"
_FILE_NAME = "_metadata.file_name"


class VersionStore:
    """Manage version directories and commit markers for a table, model or export."""

    def __init__(self, spark: SparkSession, location: str, parts: Sequence[str]):
        self.spark = spark
        self.location = location.rstrip("/")
        self._parts = parts

    def folder(self, part: str, version: int) -> str:
        """Return the directory for the given part and version."""
        return f"{self.location}/{part}/{_VERSION}={version}"

    def committed(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(
            map(int, files.list_names(self.spark, f"{self.location}/_committed"))
        )

    def begun(self, part: str) -> set[int]:
        """Return all versions that have a directory for this part, including uncommitted ones."""
        names = files.list_names(self.spark, f"{self.location}/{part}")
        return {
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_VERSION}=")
        }

    def latest(self, part: str) -> str:
        """Return this part's directory in the latest committed version."""
        committed = self.committed()
        if not committed:
            raise FileNotFoundError(f"Nothing has been saved at {self.location}")
        return self.folder(part, committed[-1])

    @contextmanager
    def writing(self) -> Iterator[int]:
        """Yield the next unused version number and commit it if the block succeeds."""
        version = (
            max(set(self.committed()).union(*map(self.begun, self._parts)), default=0)
            + 1
        )
        yield version
        files.create_marker(self.spark, f"{self.location}/_committed/{version}")


class Table:
    """A versioned table with a declared schema. Upserts replace all rows that share a ``key``.

    Writes match columns to the schema by name: extra columns are dropped and missing ones are null.
    Files are range-partitioned and sorted by ``order``. ``by_season`` partitions by the season of ``date``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str] = ("source_id",),
        order: Sequence[str] = (),
        by_season: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.order = list(order)
        self._folders = [_SEASON] if by_season else []
        self._versions = VersionStore(spark, location, ("rows", "keys"))

    @property
    def location(self) -> str:
        return self._versions.location

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions.committed())

    def read(
        self, first_season: int | None = None, last_season: int | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Tables partitioned by season can be filtered to an inclusive season range.
        """
        predicate = lit(True)
        if first_season is not None:
            predicate &= col(_SEASON) >= first_season
        if last_season is not None:
            predicate &= col(_SEASON) <= last_season
        return self._current(self._live_versions(), predicate).select(
            *self.schema.names
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all columns of ``keys``, which may include ``season``.

        Min/max key bounds prune partitions and files. A scan of the key columns then finds the
        remaining files that contain a match, and only those are read in full.
        """
        live_versions = self._live_versions()
        predicate = lit(True)
        if live_versions:
            bounds = keys.agg(
                *(array(F.min(name), F.max(name)) for name in keys.columns)
            ).first()
            for name, (lower_bound, upper_bound) in zip(keys.columns, bounds):
                predicate &= col(name).between(lower_bound, upper_bound)
            candidates_df = (
                self._scan_rows(live_versions)
                .filter(predicate)
                .select(*keys.columns, _FILE_NAME)
            )
            matching_files_df = (
                candidates_df.join(keys, keys.columns, "left_semi")
                .select("file_name")
                .distinct()
            )
            file_names = [
                row.file_name for row in matching_files_df.take(MAX_NAMED_FILES + 1)
            ]
            if len(file_names) <= MAX_NAMED_FILES:
                predicate &= col(_FILE_NAME).isin(file_names)
        return (
            self._current(live_versions, predicate)
            .join(keys, keys.columns, "left_semi")
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame, in_ranges: bool = False) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        Set ``in_ranges`` to skip the shuffle if they are already range-partitioned by the table's sort order.
        """
        with self._versions.writing() as version:
            return self._write_rows(rows, version, in_ranges)

    def upsert(
        self, rows: DataFrame, keys: DataFrame | None = None, in_ranges: bool = False
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same keys, and return the written rows.

        ``keys`` may be a superset of the keys in ``rows``; keys without new rows are deleted.
        """
        live_versions = self._live_versions()
        if not live_versions:
            return self.replace(rows, in_ranges)
        if len(live_versions) > MAX_UPSERTS:
            self.compact()
        with self._versions.writing() as version:
            written_df = self._write_rows(rows, version, in_ranges)
            replaced_keys_df = (
                (written_df if keys is None else keys).select(*self.key).distinct()
            )
            replaced_keys_df.write.parquet(self._versions.folder("keys", version))
            return written_df

    def compact(self) -> None:
        """Merge all upserts into a new base version, so reads no longer need an anti-join."""
        if self._live_versions()[1:]:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """Return the directories that new readers no longer use. Deleting them is left to the operator."""
        oldest_live_version = min(self._live_versions(), default=0)
        return [
            self._versions.folder(part, version)
            for part in ("rows", "keys")
            for version in sorted(self._versions.begun(part))
            if version < oldest_live_version
        ]

    def _live_versions(self) -> list[int]:
        """Return the latest full snapshot version, followed by all later upsert versions."""
        committed = self._versions.committed()
        upserts = self._versions.begun("keys")
        base_version = max(set(committed) - upserts, default=0)
        return [version for version in committed if version >= base_version]

    def _current(self, live_versions: Sequence[int], predicate: Column) -> DataFrame:
        """Return rows matching ``predicate``, excluding those superseded by a later version."""
        df = self._scan_rows(live_versions).filter(predicate)
        if live_versions[1:]:
            replaced_keys_df = self._scan(
                "keys", schemas.select_fields(self.schema, *self.key), live_versions[1:]
            )
            replaced_keys_df = replaced_keys_df.groupBy(*self.key).agg(
                F.max(_VERSION).alias("replaced_in")
            )
            key_conditions = [df[name] == replaced_keys_df[name] for name in self.key]
            df = df.join(
                replaced_keys_df,
                [*key_conditions, df[_VERSION] < replaced_keys_df.replaced_in],
                "left_anti",
            )
        return df.drop(_VERSION)

    def _write_rows(self, rows: DataFrame, version: int, in_ranges: bool) -> DataFrame:
        rows = rows.to(self.schema).withColumns(
            {name: race.season(col("date")) for name in self._folders}
        )
        if self.order:
            sort_columns = [*self._folders, *self.order]
            rows = (
                rows if in_ranges else rows.repartitionByRange(*sort_columns)
            ).sortWithinPartitions(*sort_columns)
        rows.write.partitionBy(self._folders).parquet(
            self._versions.folder("rows", version), compression=COMPRESSION
        )
        return self._scan_rows([version]).select(*self.schema.names)

    def _scan_rows(self, versions: Sequence[int]) -> DataFrame:
        storage_schema = schemas.schema(
            self.schema, schemas.columns(schemas.INT, *self._folders)
        )
        return (
            self._scan("rows", storage_schema, versions)
            if versions
            else self.spark.range(0).to(storage_schema).limit(0)
        )

    def _scan(
        self, part: str, schema: StructType, versions: Sequence[int]
    ) -> DataFrame:
        return (
            self.spark.read.schema(
                schemas.schema(schema, schemas.columns(schemas.INT, _VERSION))
            )
            .option("basePath", f"{self.location}/{part}")
            .parquet(*(self._versions.folder(part, version) for version in versions))
        )
