"""Parse scraped text into typed values. Input is not trimmed, and unexpected formats return null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    octet_length,
    replace,
    substring_index,
    try_to_date,
    unix_seconds,
    when,
)

_HOST_DELIMITER = " ("


def is_number(text: Column) -> Column:
    """Check whether the text is one to nine ASCII digits, which cannot overflow an integer."""
    return text.rlike(r"\A[0-9]{1,9}\z")


def parse_int(text: Column) -> Column:
    """Parse a string of digits as an integer."""
    return when(is_number(text), text.try_cast("int"))


def parse_race_date(text: Column) -> Column:
    """Parse a date such as ``March 5, 2024`` or ``march 05, 2024``."""
    is_well_formed = text.rlike(r"\A[A-Za-z]{3,9} [0-9]{1,2}, (?!0000)[0-9]{4}\z")
    return try_to_date(when(is_well_formed, text), "MMMM d, yyyy")


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as ``2024-03-05``."""
    return when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).try_cast(
        "date"
    )


def start_hour(start_time: Column) -> Column:
    """Extract the hour from a time such as ``9:30``. A null time defaults to hour 0."""
    return parse_int(coalesce(substring_index(start_time, ":", 1), lit("0")))


def parse_time_hundredths(time: Column) -> Column:
    """Convert a race time such as ``50.90`` or ``1:41.96`` to hundredths of a second. Zero becomes null."""
    valid_time = when(time.rlike(r"\A[0-9]{1,3}(:[0-5][0-9])?\.[0-9]{2}\z"), time)
    minutes = when(
        time.contains(":"), substring_index(valid_time, ":", 1).try_cast("int")
    ).otherwise(0)
    hundredths = replace(substring_index(valid_time, ":", -1), lit(".")).try_cast("int")
    return nullif(6_000 * minutes + hundredths, lit(0))


def is_valid_location(text: Column) -> Column:
    """Check whether the text splits into exactly one venue and one host nation, like ``Wengen (SUI)``."""
    delimiter_bytes = octet_length(text) - octet_length(
        replace(text, lit(_HOST_DELIMITER))
    )
    return delimiter_bytes == len(_HOST_DELIMITER)


def parse_venue(location: Column) -> Column:
    """Extract the venue, such as ``Wengen`` from ``Wengen (SUI)``."""
    return substring_index(location, _HOST_DELIMITER, 1)


def parse_host_nation(location: Column) -> Column:
    """Extract the host nation, such as ``SUI`` from ``Wengen (SUI)``."""
    return replace(substring_index(location, _HOST_DELIMITER, -1), lit(")"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
