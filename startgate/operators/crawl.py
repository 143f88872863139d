"""Crawl from season calendars through events to races using joins over the saved pages.

Pages are selected by ID and URL alone, so no join shuffles their HTML.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from startgate import schemas
from startgate.functions import parsing, race
from startgate.operators import extraction
from startgate.operators.windows import desc_key, top_n_per_group
from startgate.sources import layout
from startgate.sources.scratch import materialize

NEWEST_FIRST = (desc_key("fetched_at"), desc_key("page_id"))
MAX_BROADCAST_IDS = 1_000_000

Parser = Callable[[DataFrame], DataFrame]


def in_season_range(first: int | None = None, last: int | None = None) -> Column:
    """Return whether ``season_code`` is within an inclusive range. Either bound may be omitted."""
    season_code = col("season_code")
    return season_code.between(
        season_code if first is None else first, season_code if last is None else last
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, even if it is an error page, without the ``html`` column."""
    return top_n_per_group(pages.drop("html"), ["url"], NEWEST_FIRST, 1)


def parse_fetched_pages(
    parser: Parser, pages: DataFrame, fetches_df: DataFrame
) -> DataFrame:
    """Apply ``parser`` to the pages whose ``page_id`` is in ``fetches_df``, which should be materialized.

    A small set of IDs is broadcast so that only matching pages are parsed. Joining a large set would
    shuffle the HTML, so in that case all pages are parsed first and the much smaller records are joined.
    """
    page_ids_df = fetches_df.select("page_id")
    if page_ids_df.count() <= MAX_BROADCAST_IDS:
        return parser(pages.join(broadcast(page_ids_df), "page_id", "left_semi"))
    return parser(pages).join(page_ids_df, "page_id", "left_semi")


def get_season_pages(
    pages: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Return the latest page of each URL in a season range, with its HTML length and the URL's fetch count."""
    latest_page_id = F.max(struct("fetched_at", "page_id"))["page_id"]
    urls_df = pages.groupBy("url").agg(
        latest_page_id.alias("page_id"), count("*").alias("n_fetches")
    )
    html_length = length("html").alias("html_length")
    lengths_df = (
        pages.filter(in_season_range(first, last))
        .select("page_id", "page_kind", "season_code", html_length)
        .distinct()
    )
    return urls_df.join(lengths_df, "page_id").select(
        "url", *lengths_df.columns, "n_fetches"
    )


def _ends_on_or_after(mark: date | None) -> Column:
    """Return whether an event ends on or after the watermark ``mark``. True if either date is missing."""
    return coalesce(col("end_date") >= lit(mark).cast("date"), lit(True))


def get_new_events(pages: DataFrame, mark: date | None) -> DataFrame:
    """Return the current event pages that don't end before the watermark ``mark``, the latest stored race date."""
    events_df = pages.filter(col("page_kind") == layout.EVENT)
    return (
        parse_fetched_pages(
            extraction.navigation,
            events_df,
            materialize(get_latest_fetches(pages).select("page_id")),
        )
        .filter(_ends_on_or_after(mark))
        .select("url", "page_id", "end_date", lit(mark).cast("date").alias("mark"))
    )


def get_linked_races(
    pages: DataFrame,
    first: int | None = None,
    last: int | None = None,
    mark: date | None = None,
) -> DataFrame:
    """Return one row per ``race_url`` reachable from the calendars in a season range.

    Events that end before the watermark ``mark`` are skipped. ``page_id`` is null if no race page is
    saved for the URL, and ``is_team`` is true if every link to it is labelled as a team race.
    """
    latest_df = materialize(
        get_latest_fetches(pages).select("url", "page_id", "page_kind", "season_code")
    )
    # A calendar may link to an event that is stored under another season.
    candidates_df = pages.filter(
        (col("page_kind") == layout.EVENT) | in_season_range(first, last)
    )
    navigation_df = parse_fetched_pages(
        extraction.navigation,
        candidates_df,
        latest_df.filter(col("page_kind") != layout.RACE),
    )
    links_df = materialize(
        navigation_df.select("url", "season_code", "end_date", inline("links"))
    )

    event_links_df = links_df.filter(
        (col("link_kind") == layout.EVENT) & in_season_range(first, last)
    )
    event_urls_df = event_links_df.select(col("href").alias("url")).distinct()
    races_df = (
        links_df.filter(
            (col("link_kind") == layout.RACE)
            & col("href").isNotNull()
            & _ends_on_or_after(mark)
        )
        .join(event_urls_df, "url", "left_semi")
        .groupBy(col("href").alias("race_url"))
        .agg(
            bool_and("is_team").alias("is_team"),
            count_distinct("url").alias("n_events"),
        )
    )
    race_pages_df = (
        latest_df.filter(col("page_kind") == layout.RACE)
        .drop("page_kind")
        .withColumnRenamed("url", "race_url")
    )
    return materialize(races_df.join(race_pages_df, "race_url", "left"))


def _parse_individual_races(
    parser: Parser, pages: DataFrame, races_df: DataFrame
) -> DataFrame:
    """Parse the pages of linked races, excluding team races. The season filter prunes the scan."""
    individual_df = races_df.filter(~col("is_team"))
    first, last = individual_df.agg(F.min("season_code"), F.max("season_code")).first()
    return parse_fetched_pages(
        parser, pages.filter(in_season_range(first, last)), individual_df
    )


def classify_races(pages: DataFrame, races_df: DataFrame) -> DataFrame:
    """Classify each linked race as ``taken``, or as skipped: ``team``, ``missing`` or ``cancelled``."""
    headers_df = _parse_individual_races(extraction.race_headers, pages, races_df)
    matched_df = races_df.filter(col("page_id").isNotNull())
    unmatched_df = races_df.filter(col("page_id").isNull())
    status = (
        when(col("is_team"), "team")
        .when(col("page_id").isNull(), "missing")
        .when(col("cancelled"), "cancelled")
        .otherwise("taken")
    )
    return (
        matched_df.join(headers_df.select("page_id", "cancelled"), "page_id", "left")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select("race_url", "page_id", status.alias("status"), "n_events")
    )


def parse_races_with_source_id(pages: DataFrame, races_df: DataFrame) -> DataFrame:
    """Parse every ``taken`` race and derive its ``source_id`` from its date and kind.

    The ID is null if the page has no usable date or kind.
    """
    records_df = _parse_individual_races(extraction.race_records, pages, races_df)
    source_id = race.build_source_key(
        parsing.parse_race_date(col("date")), col("details_competition_type")
    )
    return records_df.withColumn("source_id", source_id)


def find_pages_without_source_id(records_df: DataFrame) -> DataFrame:
    """Return the race pages that cannot be stored because they have no ``source_id``, with the reason."""
    reason = when(col("details_competition_type").isNull(), "missing_kind").otherwise(
        "unusable_date"
    )
    return records_df.filter(col("source_id").isNull()).select(
        "url", "page_id", reason.alias("reason")
    )


def build_race_files(records_df: DataFrame) -> DataFrame:
    """Build raw rows for races with a ``source_id``. If pages share an ID, only the latest page's rows are kept."""
    latest_df = top_n_per_group(
        records_df.filter(col("source_id").isNotNull()), ["source_id"], NEWEST_FIRST, 1
    )
    return extraction.explode_starters(latest_df).select(*schemas.CRAWLED_RAW.names)


def find_key_collisions(records_df: DataFrame) -> DataFrame:
    """Find ``source_id`` values shared by several pages, and the pages and rows lost by keeping the latest."""
    n_rows = greatest(size("starters"), lit(1))
    latest_page = F.max(struct("fetched_at", "page_id", n_rows.alias("n_rows")))
    summary_df = (
        records_df.filter(col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(
            count("*").alias("n_pages"),
            count_distinct("competition_location").alias("n_locations"),
            latest_page["page_id"].alias("kept_page_id"),
            array_remove(
                sort_array(collect_list("page_id")), latest_page["page_id"]
            ).alias("lost_page_ids"),
            (F.sum(n_rows) - latest_page["n_rows"]).alias("n_lost_rows"),
        )
    )
    return summary_df.filter(col("n_pages") > 1)


def build_race_files_by_url(
    pages: DataFrame, fetches_df: DataFrame | None = None
) -> DataFrame:
    """Build raw rows for every current race page, or those in ``fetches_df``, using the URL as ``source_id``.

    No links are followed, and no race can overwrite another.
    """
    if fetches_df is None:
        fetches_df = materialize(get_latest_fetches(pages).select("page_id"))
    records_df = parse_fetched_pages(
        extraction.race_records, pages, fetches_df
    ).withColumnRenamed("url", "source_id")
    return extraction.explode_starters(records_df).select(*schemas.CRAWLED_RAW.names)
