"""Catalog of warehouse tables, with their locations, schemas and keys."""

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType

from startgate import schemas
from startgate.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    columns,
    select_fields,
    schema,
)
from startgate.sources.scratch import create_scratch_dir
from startgate.sources.store import Table

_FILE_KEY = ("source_id",)
_LEADERBOARD_KEY_FIELDS = columns(INT, "season") + columns(TEXT, "gender")

# Schema and upsert key of each table. Large tables also specify their sort order
# and whether they are partitioned by season.
TABLES = {
    "raw": (
        schema(schemas.CRAWLED_RAW, select_fields(schemas.LANDED_RAW, "landed_at")),
        _FILE_KEY,
        schemas.LINE_KEY,
    ),
    "set_aside_pages": (
        schema(
            select_fields(schemas.RACE_PAGES, "url", "page_id"), columns(TEXT, "reason")
        ),
        ("url",),
    ),
    "quarantine": (schemas.QUARANTINE, _FILE_KEY),
    "clean": (schemas.CLEAN, _FILE_KEY, schemas.LINE_KEY, True),
    "done": (schemas.DONE_FILES, _FILE_KEY),
    "features": (schemas.FEATURES, schemas.RESULT_KEY, (), True),
    "holdout": (schema(schemas.HOLDOUT, columns(DATE, "date")), schemas.RESULT_KEY),
    "predictions": (
        schema(
            columns(TEXT, "model"),
            select_fields(schemas.CLEAN, "race_id", "name", "date", "podium"),
            columns(DOUBLE, "probability"),
            columns(INT, "predicted_rank", "predicted_podium"),
        ),
        ("model", "race_id"),
    ),
    "list_quarantine": (schemas.QUARANTINE, _FILE_KEY),
    "projection": (
        schema(
            _LEADERBOARD_KEY_FIELDS,
            columns(TEXT, "name"),
            columns(LONG, "wcp", "n_remaining"),
            columns(DOUBLE, "expected_wcp"),
            columns(INT, "projected_position"),
        ),
        ("gender", "name"),
    ),
    "register": (
        schema(
            columns(TEXT, "name", "gender"),
            columns(INT, "birthyear"),
            columns(LONG, "starts"),
            columns(TEXT, "canonical_name"),
            columns(LONG, "n_spellings", "career_starts", "career_wcp"),
            columns(BooleanType(), "has_namesake"),
        ),
        ("name", "gender", "birthyear"),
    ),
    # The tables below are maintained by the streaming jobs.
    "current_pages": (
        select_fields(schemas.RACE_PAGES, "url", "page_id", "fetched_at"),
        ("url",),
    ),
    "raw_lists": (schemas.RAW, _FILE_KEY),
    "clean_lists": (schemas.CLEAN, _FILE_KEY),
    "athlete_form": (
        schema(
            columns(TEXT, "name", "discipline"),
            columns(LONG, "starts"),
            columns(DATE, "last_date"),
            columns(TEXT, "last_race_id"),
            columns(INT, "last_wcp"),
            columns(DOUBLE, "form_10", "form_5"),
        ),
        ("name", "discipline"),
    ),
    "athlete_points": (
        schema(_LEADERBOARD_KEY_FIELDS, columns(TEXT, "name"), columns(LONG, "wcp")),
        ("season", "name"),
    ),
    "leaderboards": (
        schema(
            _LEADERBOARD_KEY_FIELDS,
            columns(INT, "position"),
            columns(TEXT, "name"),
            columns(LONG, "wcp"),
        ),
        ("season", "gender"),
    ),
    "landings": (
        schema(
            select_fields(schemas.RAW, *schemas.LINE_KEY),
            columns(DATE, "landing_day"),
            columns(INT, "delay_days"),
        ),
        _FILE_KEY,
    ),
    "daily_arrivals": (
        schema(
            columns(DATE, "landing_day"),
            columns(LONG, "n_rows", "n_files", "n_undated"),
            columns(INT, "max_delay_days"),
            columns(DOUBLE, "mean_delay_days"),
        ),
        ("landing_day",),
    ),
    "picks": (
        schema(
            columns(TEXT, "race_id"),
            columns(INT, "predicted_rank"),
            columns(DATE, "date"),
            columns(LONG, "n_starters"),
            columns(TEXT, "name"),
            columns(DOUBLE, "probability"),
        ),
        ("race_id",),
    ),
}
_FOLDERS = ("models", "runs", "streams")


class Warehouse:
    """Tables under a common root directory. Keyword arguments override individual table or directory locations.

    ``Warehouse(spark, "s3a://bucket/ski", clean="s3a://other/clean")["clean"].read()``
    """

    def __init__(self, spark: SparkSession, root: str, **locations: str):
        if unknown_names := set(locations) - {*TABLES, *_FOLDERS}:
            raise ValueError(f"No such table: {', '.join(sorted(unknown_names))}")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._locations = locations

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def location(self, name: str) -> str:
        """Return the path of a table, or of the ``models``, ``runs`` or ``streams`` directory."""
        return str(self._locations.get(name, f"{self.root}/{name}"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.location(name), *TABLES[name])
