"""Column names and explicit schemas for all input and output tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

LINE_KEY = ("source_id", "row_pos")
RESULT_KEY = ("race_id", "name")

HEADER_COLUMNS = (
    "competition_location",
    "competition_type",
    "details_competition_type",
    "date",
    "run",
    "time",
)
COURSE_COLUMNS = (
    "start_altitude",
    "finish_altitude",
    "length",
    "vertical_drop",
    "course_setter_1",
    "course_setter_1_nation",
    "course_setter_2",
    "course_setter_2_nation",
    "number_of_gates_1",
    "number_of_gates_2",
    "start_time_1",
    "start_time_2",
)
STARTER_COLUMNS = (
    "rank",
    "bib",
    "name",
    "birthyear",
    "country",
    "total_time",
    "run_1_time",
    "run_2_time",
)
THIRD_RUN_COLUMNS = (
    "course_setter_3",
    "course_setter_3_nation",
    "number_of_gates_3",
    "start_time_3",
)
TEXT_COLUMNS = HEADER_COLUMNS + COURSE_COLUMNS + STARTER_COLUMNS

# The top ten ski nations. Each has a 0/1 indicator column named after its lowercase country code.
NATIONS = ("aut", "sui", "ita", "usa", "fra", "ger", "nor", "swe", "can", "slo")
# 0/1 indicator columns that describe the context of an athlete's start.
CONTEXT_FLAGS = (
    "own_trainer",
    "home_race",
    "startmorning",
    "startafternoon",
    "earlyseason",
    "midseason",
    "top20",
    "top21_30",
)
FLAGS = CONTEXT_FLAGS + NATIONS


def columns(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


def schema(*parts: list[StructField] | StructType) -> StructType:
    """Concatenate field lists and schemas into one schema, preserving order."""
    return StructType([field for part in parts for field in part])


def select_fields(source: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``source``, in the order given."""
    return StructType([source[name] for name in names])


_LINE_KEY_FIELDS = columns(TEXT, "source_id") + columns(INT, "row_pos")
_LANDED_AT_FIELDS = columns(TIMESTAMP, "landed_at")

WEB_PAGES = schema(columns(LONG, "page_id"), columns(TEXT, "url", "html"))
RACE_PAGES = schema(
    columns(LONG, "page_id"),
    columns(TEXT, "url", "page_kind"),
    columns(INT, "season_code"),
    columns(TEXT, "html"),
    columns(TIMESTAMP, "fetched_at"),
)

RAW = schema(_LINE_KEY_FIELDS, columns(TEXT, *TEXT_COLUMNS))
CRAWLED_RAW = schema(RAW, columns(LONG, "page_id"))
LANDED_RAW = schema(RAW, _LANDED_AT_FIELDS)
DELIVERY = schema(
    [field for field in RAW if field.name != "length"],
    columns(TEXT, *THIRD_RUN_COLUMNS),
    _LANDED_AT_FIELDS,
)
START_LISTS = select_fields(
    LANDED_RAW,
    *LINE_KEY,
    "competition_location",
    "competition_type",
    "details_competition_type",
    "date",
    "course_setter_1_nation",
    "course_setter_2_nation",
    "start_time_1",
    "bib",
    "name",
    "birthyear",
    "country",
    "landed_at",
)
DONE_FILES = schema(columns(TEXT, "source_id"), columns(TIMESTAMP, "done_at"))
QUARANTINE = schema(RAW, columns(TEXT, "reason"))

CLEAN = schema(
    _LINE_KEY_FIELDS,
    columns(TEXT, "race_id"),
    columns(DATE, "date"),
    columns(
        TEXT, "location", "gender", "discipline", "name", "country", "bib", "total_time"
    ),
    columns(
        INT, "total_rank", "wcp", "age", "start_hour", "racemonth", "podium", *FLAGS
    ),
)
FORM = schema(
    columns(DOUBLE, "wcp_last_10", "wcp_last_5"),
    columns(INT, "wcp_last_1"),
    columns(DOUBLE, "team_wcp_last_10", "team_wcp_last_5"),
    columns(INT, "team_wcp_last_1"),
)
FEATURES = schema(CLEAN, FORM)

NUMERIC_INPUTS = ("age", *FORM.names)
CATEGORICAL_INPUTS = ("gender", "discipline")
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS + FLAGS
HOLDOUT = select_fields(FEATURES, *RESULT_KEY, "podium", *MODEL_INPUTS)
