"""Race file validation. A file is all rows sharing a ``source_id``, and is accepted or rejected as a whole.

Validation aggregates per file and joins the outcome back instead of using a window over the file:
partial aggregation shrinks a very large file before the shuffle, and a skewed join can be split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    when,
)

from startgate import schemas
from startgate.functions import parsing, race
from startgate.operators.sets import distinct_rows
from startgate.sources.scratch import materialize

ACCEPTED = "accepted"
# Rejection reasons in priority order. If several apply, the first is reported.
REJECTION_REASONS = ("missing_name", "unsupported_kind", "malformed_value")

_RACE_HEADER_COLUMNS = (
    "competition_location",
    "competition_type",
    "details_competition_type",
    "date",
    "start_time_1",
)


def _has_valid_numbers() -> Column:
    rank = col("rank")
    return (
        parsing.is_number(col("bib"))
        & parsing.is_number(col("birthyear"))
        & (rank.isNull() | (rank == "") | parsing.is_number(rank))
    )


def _has_valid_race_header() -> Column:
    return (
        parsing.start_hour(col("start_time_1")).isNotNull()
        & parsing.parse_race_date(col("date")).isNotNull()
        & parsing.is_valid_location(col("competition_location"))
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def find_rejected_files(
    raw: DataFrame, race_types: Sequence[str] = race.RACE_TYPES
) -> DataFrame:
    """Return the ``source_id`` and ``reason`` of every file with an invalid row.

    Format checks skip training-run rows, which are never parsed. The result is materialized so that
    Spark knows its actual size when choosing a join strategy.
    """
    # The race header repeats in every row of a file, so group by it to validate each header only once.
    headers = raw.groupBy("source_id", *_RACE_HEADER_COLUMNS).agg(
        bool_or(col("name").isNull()).alias("lacks_name"),
        bool_and(_is_true(_has_valid_numbers())).alias("numbers_readable"),
    )
    is_valid = race.is_training(col("competition_type")) | (
        col("numbers_readable") & _has_valid_race_header()
    )
    reason_index = (
        when(col("lacks_name"), REJECTION_REASONS.index("missing_name"))
        .when(
            ~_is_true(col("details_competition_type").isin(*race_types)),
            REJECTION_REASONS.index("unsupported_kind"),
        )
        .when(~_is_true(is_valid), REJECTION_REASONS.index("malformed_value"))
    )
    files = headers.groupBy("source_id").agg(
        get(lit(list(REJECTION_REASONS)), F.min(reason_index)).alias("reason")
    )
    return materialize(files.filter(col("reason").isNotNull()))


def validate_files(
    raw: DataFrame, race_types: Sequence[str] = race.RACE_TYPES
) -> DataFrame:
    """Return each file's validation ``verdict`` and distinct row count."""
    row_counts = raw.groupBy("source_id").agg(count_distinct("row_pos").alias("n_rows"))
    validated = row_counts.join(
        find_rejected_files(raw, race_types), "source_id", "left"
    )
    return validated.select(
        "source_id", coalesce("reason", lit(ACCEPTED)).alias("verdict"), "n_rows"
    )


def filter_accepted_rows(
    raw: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Return the raw rows of accepted files. Pass ``rejected`` to reuse an earlier validation result."""
    return raw.join(
        find_rejected_files(raw) if rejected is None else rejected,
        "source_id",
        "left_anti",
    )


def get_quarantined_rows(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the distinct raw rows of rejected files, each with its file's rejection reason."""
    return distinct_rows(raw.select(*schemas.RAW.names).join(rejected, "source_id"))
