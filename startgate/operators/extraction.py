"""Extract tables from saved HTML pages.

Python is only used to locate elements, once per page and in Arrow batches. Pairing, numbering, pivoting
and layout selection are column expressions on each page's row, so none of them requires a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from startgate import schemas
from startgate.functions import markup, parsing
from startgate.functions.markup import FieldExtractor, Selector
from startgate.sources import files, layout

# At this input size per core, a scan has enough splits without repartitioning.
BYTES_PER_CORE = 128 * 2**20
# Maximum pages per output batch. Limits memory use, as records are many times larger as Python objects.
PAGE_BATCH_SIZE = 100

# Serialize the markup module with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)


def _build_record_schema(selectors: Mapping[str, Selector]) -> StructType:
    def get_field_type(selector: Selector) -> DataType:
        element_type = (
            _build_record_schema(selector.fields) if selector.fields else StringType()
        )
        return ArrayType(element_type) if selector.match is None else element_type

    return StructType(
        [
            StructField(name, get_field_type(selector))
            for name, selector in selectors.items()
        ]
    )


def _repartition_small_input(pages: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. A large input is returned unchanged.

    Pages compress so well that a few small files can take minutes to parse.
    """
    spark = pages.sparkSession
    input_files = pages.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(input_files) >= 4 * n_cores
        or sum(files.size(spark, unquote(uri)) for uri in input_files)
        >= n_cores * BYTES_PER_CORE
    ):
        return pages
    return pages.repartition(n_cores)


def extract_fields(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Replace the ``html`` column with one column per selector. Null HTML matches nothing.

    Spark cannot push filters or column pruning through ``mapInArrow``, so apply them first.
    """
    record_schema = _build_record_schema(selectors)
    arrow_type = to_arrow_type(record_schema)
    batch_size = PAGE_BATCH_SIZE

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = FieldExtractor(selectors)
        for batch in (
            input_batch.slice(offset, batch_size)
            for input_batch in batches
            for offset in range(0, len(input_batch), batch_size)
        ):
            records = [
                extractor.read((html.as_py() or b"").decode(errors="replace"))
                for html in batch["html"]
            ]
            yield batch.append_column(
                "fields", pa.array(records, arrow_type)
            ).drop_columns("html")

    passthrough_schema = pages.drop("html").schema
    binary_df = _repartition_small_input(pages).withColumn(
        "html", col("html").cast("binary")
    )
    parsed_df = binary_df.mapInArrow(
        parse_batches,
        schemas.schema(passthrough_schema, [StructField("fields", record_schema)]),
    )
    return parsed_df.select(*passthrough_schema.names, "fields.*")


def _filter_by_page_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    return pages.where(col("page_kind").isin(*kinds))


def _trim_array(items: Column, n_leading: int, n_trailing: int) -> Column:
    return F.slice(
        items, n_leading + 1, greatest(size(items) - n_leading - n_trailing, lit(0))
    )


def navigation(pages: DataFrame) -> DataFrame:
    """Return one row per calendar or event page, with its ``links`` and, for an event, its race dates."""
    selectors = {
        "event_hrefs": layout.EVENT_LINKS,
        "race_hrefs": layout.RACE_LINKS,
        "labels": layout.RACE_LABELS,
        "date_texts": layout.EVENT_DATES,
    }
    page_columns = ("page_id", "url", "page_kind", "season_code")
    parsed_df = extract_fields(
        _filter_by_page_kind(pages, layout.CALENDAR, layout.EVENT).select(
            *page_columns, "html"
        ),
        selectors,
    )
    is_event = col("page_kind") == layout.EVENT

    def build_link(href: Column, position: Column) -> Column:
        label = when(is_event, get("labels", position * layout.LABELS_PER_RACE))
        return struct(
            position.alias("link_pos"),
            when(is_event, layout.RACE).otherwise(layout.EVENT).alias("link_kind"),
            href.alias("href"),
            label.alias("label"),
            label.eqNullSafe(layout.TEAM_LABEL).alias("is_team"),
        )

    hrefs = when(is_event, col("race_hrefs")).otherwise(col("event_hrefs"))
    dates = array_compact(transform("date_texts", parsing.parse_iso_date))
    return parsed_df.select(
        *page_columns,
        transform(hrefs, build_link).alias("links"),
        dates.alias("dates"),
        array_max(dates).alias("end_date"),
        (size(array_compact("date_texts")) - size(dates)).alias("n_invalid"),
    )


def parse_page_links(pages: DataFrame) -> DataFrame:
    """Extract event links from calendar pages and labelled race links from event pages, in page order."""
    return navigation(pages).select("page_id", inline("links"))


def parse_event_dates(pages: DataFrame) -> DataFrame:
    """Extract each event page's valid race dates, its end date and the number of unparseable dates."""
    return navigation(_filter_by_page_kind(pages, layout.EVENT)).select(
        "page_id", "dates", "end_date", "n_invalid"
    )


_HEADER_SELECTORS = {**layout.HEADER, "cancelled": layout.CANCELLED_MARKER}
_SECTION_SELECTORS = {"sections": layout.TECHNICAL_SECTIONS}
_RESULT_LINE_SELECTORS = {"lines": layout.RESULT_LINES}


def _extract_race_fields(
    pages: DataFrame, selectors: Mapping[str, Selector], *extra_columns: str
) -> DataFrame:
    return extract_fields(
        _filter_by_page_kind(pages, layout.RACE).select(
            "page_id", *extra_columns, "html"
        ),
        selectors,
    )


def race_headers(pages: DataFrame) -> DataFrame:
    """Extract each race page's location, type, kind, date, schedule and ``cancelled`` flag."""
    return _extract_race_fields(pages, _HEADER_SELECTORS).withColumn(
        "cancelled", col("cancelled").isNotNull()
    )


def _technical_entries() -> Column:
    """Return an array of a page's labelled technical rows, skipping the unrelated first and last sections."""

    def build_section_entries(section: Column, section_index: Column) -> Column:
        def build_entry(row: Column, row_index: Column) -> Column:
            key = row["key"]
            is_race_field = key.isin(*layout.RACE_FIELDS.values())
            return struct(
                (section_index + 1).alias("section_no"),
                (row_index + 1).alias("row_no"),
                key.alias("field"),
                when(is_race_field, row["race_value"])
                .otherwise(row["run_value"])
                .alias("value"),
                when(key == layout.RUN_FIELDS["course_setter"], row["nation"]).alias(
                    "nation"
                ),
            )

        return transform(section["rows"], build_entry)

    all_entries = flatten(
        transform(_trim_array(col("sections"), 1, 1), build_section_entries)
    )
    return F.filter(all_entries, lambda entry: entry["field"].isNotNull())


def parse_technical_rows(pages: DataFrame) -> DataFrame:
    """Extract the technical sections of race pages in long format: ``field``, ``value`` and ``nation``."""
    return _extract_race_fields(pages, _SECTION_SELECTORS).select(
        "page_id", inline(_technical_entries())
    )


def _with_course_columns(parsed_df: DataFrame) -> DataFrame:
    """Pivot the technical entries into the course columns, using the last entry for each field."""

    def get_last_entry(label: str, run: int | None = None) -> Column:
        def is_match(entry: Column) -> Column:
            has_label = entry["field"] == label
            return (
                has_label if run is None else has_label & (entry["section_no"] == run)
            )

        return try_element_at(F.filter("entries", is_match), lit(-1))

    course_columns = {
        name: get_last_entry(label)["value"]
        for name, label in layout.RACE_FIELDS.items()
    }
    for run in layout.RUNS:
        course_columns |= {
            f"{name}_{run}": get_last_entry(label, run)["value"]
            for name, label in layout.RUN_FIELDS.items()
        }
        course_columns[f"course_setter_{run}_nation"] = get_last_entry(
            layout.RUN_FIELDS["course_setter"], run
        )["nation"]
    return parsed_df.withColumn("entries", _technical_entries()).withColumns(
        course_columns
    )


def parse_course_details(pages: DataFrame) -> DataFrame:
    """Return one wide row of course measurements, setters, gates and start times per race page."""
    return _with_course_columns(_extract_race_fields(pages, _SECTION_SELECTORS)).select(
        "page_id", *schemas.COURSE_COLUMNS
    )


def _select_by_layout(new: Column, old: Column) -> Column:
    return when(col("season_code") >= layout.NEW_LAYOUT_FIRST_SEASON, new).otherwise(
        old
    )


def _starter_entries() -> Column:
    """Return an array of a page's result lines without the header, reading names using the season's layout."""

    def build_starter(line: Column) -> Column:
        name = _select_by_layout(
            coalesce(*(line[cell] for cell in layout.NEW_NAME_CELLS)),
            coalesce(*(line[cell] for cell in layout.OLD_NAME_CELLS)),
        )
        return struct(
            *(
                (name if c == "name" else line[c]).alias(c)
                for c in schemas.STARTER_COLUMNS
            )
        )

    return transform(_trim_array(col("lines"), 1, 0), build_starter).alias("starters")


def explode_starters(records_df: DataFrame) -> DataFrame:
    """Explode ``starters`` into one row per entry, with its ``row_pos``.

    An empty array produces one row with null starter fields, so that the race still reaches validation.
    """
    race_columns = [name for name in records_df.columns if name != "starters"]
    exploded_df = records_df.select(
        *race_columns, posexplode_outer("starters").alias("index", "starter")
    )
    return exploded_df.select(
        *race_columns, (coalesce("index", lit(0)) + 1).alias("row_pos"), "starter.*"
    )


def parse_result_rows(pages: DataFrame) -> DataFrame:
    """Extract one result row per starter from each race page."""
    return explode_starters(
        _extract_race_fields(pages, _RESULT_LINE_SELECTORS, "season_code").select(
            "page_id", _starter_entries()
        )
    )


def race_records(pages: DataFrame) -> DataFrame:
    """Return one row per non-cancelled race page, with its header, course and ``starters`` array."""
    parsed_df = _extract_race_fields(
        pages,
        _HEADER_SELECTORS | _SECTION_SELECTORS | _RESULT_LINE_SELECTORS,
        "url",
        "season_code",
        "fetched_at",
    )
    return _with_course_columns(parsed_df.where(col("cancelled").isNull())).select(
        "page_id",
        "url",
        "fetched_at",
        *schemas.HEADER_COLUMNS,
        *schemas.COURSE_COLUMNS,
        _starter_entries(),
    )


def summarize_name_layouts(pages: DataFrame) -> DataFrame:
    """Count result lines and pages by season and by the selector that matched the athlete's name.

    ``other_layout`` counts lines whose name only matches another season's selector. This indicates
    that the site changed its layout, or that a page is stored under the wrong season.
    """
    parsed_df = _extract_race_fields(
        pages,
        {"lines": replace(layout.RESULT_LINES, fields=layout.NAME_CELLS)},
        "season_code",
    )
    lines_df = parsed_df.select(
        "page_id", "season_code", inline(_trim_array(col("lines"), 1, 0))
    )
    new_selector, old_selector = (
        coalesce(*(when(col(cell).isNotNull(), cell) for cell in cells))
        for cells in (layout.NEW_NAME_CELLS, layout.OLD_NAME_CELLS)
    )
    fallback_label = when(
        coalesce(new_selector, old_selector).isNotNull(), "other_layout"
    ).otherwise("none")
    selector = coalesce(
        _select_by_layout(new_selector, old_selector), fallback_label
    ).alias("selector")
    page_counts_df = lines_df.groupBy("season_code", selector, "page_id").count()
    return page_counts_df.groupBy("season_code", "selector").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_pages")
    )
