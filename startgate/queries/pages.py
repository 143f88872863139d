"""Queries over saved web pages: field extraction, crawling and downstream processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from startgate import schemas
from startgate.functions.markup import Selector
from startgate.operators import cleaning, crawl, extraction, standings
from startgate.operators.feature_updates import FORM_REPORT_COLUMNS
from startgate.plans import clean, features, ingest
from startgate.queries import common
from startgate.sources.inputs import read_input
from startgate.sources.scratch import materialize
from startgate.sources.warehouse import Warehouse

ARTICLE_FIELDS = {
    "title": Selector("title"),
    "heading": Selector("h1"),
    "second_link": Selector("a", match=1),
    "advert": Selector("div", "ad"),
    "bold_text": Selector("b"),
    "fifth_paragraph": Selector("p", match=4),
}


def _read_race_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "race_pages")


def read_season_pages(
    spark: SparkSession,
    data_dir: str,
    first_season: int | None = 2025,
    last_season: int | None = 2025,
) -> DataFrame:
    """Return the latest version of each page in an inclusive range of season codes."""
    return crawl.get_season_pages(
        _read_race_pages(spark, data_dir), first_season, last_season
    )


def extract_page_fields(
    spark: SparkSession,
    data_dir: str,
    selectors: Mapping[str, Selector] = ARTICLE_FIELDS,
) -> DataFrame:
    """Extract named fields from arbitrary web pages by tag, class and match index."""
    return extraction.extract_fields(
        read_input(spark, data_dir, "pages").select("page_id", "html"), selectors
    )


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract event links from calendar pages and labelled race links from event pages."""
    return extraction.parse_page_links(_read_race_pages(spark, data_dir))


def extract_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the race dates and the event end date from each event page."""
    return extraction.parse_event_dates(_read_race_pages(spark, data_dir))


def extract_race_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location, type, kind, date, schedule and cancellation status from each race page."""
    return extraction.race_headers(_read_race_pages(spark, data_dir))


def extract_technical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the technical sections of each race page in long format."""
    return extraction.parse_technical_rows(_read_race_pages(spark, data_dir))


def pivot_course_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot course measurements, setters, gates and start times into one row per race page."""
    return extraction.parse_course_details(_read_race_pages(spark, data_dir))


def extract_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per starter from each race page, in either the old or the new layout."""
    return extraction.parse_result_rows(_read_race_pages(spark, data_dir))


def name_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which name selector matches in each season, to detect layout changes before races are dropped."""
    return extraction.summarize_name_layouts(_read_race_pages(spark, data_dir))


def assemble_raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete raw rows from the latest version of each race page, keyed by URL."""
    return crawl.build_race_files_by_url(_read_race_pages(spark, data_dir))


def walk_season_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every race reachable from the calendar pages and whether the crawl includes it."""
    pages = _read_race_pages(spark, data_dir)
    return crawl.classify_races(pages, crawl.get_linked_races(pages))


def select_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events to recrawl: those that don't end before the latest stored race date."""
    watermark = ingest.newest_race_date(common.load_typed_rows(spark, data_dir))
    return crawl.get_new_events(_read_race_pages(spark, data_dir), watermark)


def source_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find races that overwrite each other in the raw store because they share a date and kind."""
    pages = _read_race_pages(spark, data_dir)
    return crawl.find_key_collisions(
        crawl.parse_races_with_source_id(pages, crawl.get_linked_races(pages))
    )


def ingest_season_pages(
    spark: SparkSession,
    data_dir: str,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Crawl the saved pages into an empty raw store and return its contents."""
    return ingest.ingest_seasons(
        _read_race_pages(spark, data_dir),
        Warehouse.temporary(spark),
        first_season,
        last_season,
    )


def ingest_new_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl incrementally from the latest stored race date and return the race files written."""
    existing_df = common.load_typed_rows(spark, data_dir)
    return ingest.ingest_new_races(
        _read_race_pages(spark, data_dir), Warehouse.temporary(spark), existing_df
    )


def features_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill form features directly from all race pages, avoiding key collisions on date and kind."""
    warehouse = Warehouse.temporary(spark)
    clean.clean_all(materialize(assemble_raw_results(spark, data_dir)), warehouse)
    return features.build_features(warehouse).select(
        *schemas.RESULT_KEY, *FORM_REPORT_COLUMNS
    )


def refresh_from_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and clean the new events, then compare the standings before and after."""
    warehouse = Warehouse.temporary(spark)
    clean_df = clean.clean_all(common.raw_results(spark, data_dir), warehouse)
    before_df = cleaning.materialize_results(clean_df, *standings.RESULT_COLUMNS)
    after_df = features.refresh_from_pages(_read_race_pages(spark, data_dir), warehouse)
    return standings.standings_movement(before_df, cleaning.with_season(after_df))
