"""Compare the page queries with a plain Python reference implementation, on sample pages and an edge-case site."""

from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from startgate import schemas
from startgate.operators import crawl
from startgate.queries import pages as queries
from tests import builders
from tests.builders import (
    make_arrow_table,
    make_df,
    make_page,
    make_race_file,
    render_race_html,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_named_sql
from tests.plain_pages import ReferenceCrawler, parse_html


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, medium_data, tmp_path_factory):
    if request.param == "sample":
        return medium_data
    existing_rows = make_race_file(
        "stored", "AB", date="January 3, 2025"
    ) + make_race_file("2025-01-05_Men's Giant Slalom", [None])
    return builders.write_data_dir(
        tmp_path_factory.mktemp("site"),
        race_pages=builders.make_edge_case_site(),
        raw_results=existing_rows,
    )


@pytest.fixture(scope="module")
def site(data_dir):
    return ReferenceCrawler(pq.read_table(f"{data_dir}/race_pages.parquet").to_pylist())


@pytest.fixture(scope="module")
def mark(data_dir):
    return run_named_sql("dataset_summary", data_dir)["latest_date"][0].as_py()


def assert_matches_expected(actual, expected: list[dict]) -> None:
    assert expected
    assert_same_rows(actual, make_arrow_table(expected, actual.schema))


def test_links(spark, data_dir, site):
    assert_matches_expected(
        queries.extract_page_links(spark, data_dir),
        [link for p in site.pages for link in p.links()],
    )


def test_event_dates(spark, data_dir, site):
    assert_matches_expected(
        queries.extract_event_dates(spark, data_dir),
        [p.dates() | {"page_id": p.id} for p in site.of_kind("event")],
    )


def test_headers(spark, data_dir, site):
    expected = [
        p.header | {"page_id": p.id, "cancelled": p.cancelled}
        for p in site.of_kind("race")
    ]
    assert_matches_expected(queries.extract_race_headers(spark, data_dir), expected)


def test_technical_rows_and_course_pivot(spark, data_dir, site):
    race_pages = site.of_kind("race")
    assert_matches_expected(
        queries.extract_technical_rows(spark, data_dir),
        [row for p in race_pages for row in p.technical()],
    )
    assert_matches_expected(
        queries.pivot_course_details(spark, data_dir),
        [p.course() | {"page_id": p.id} for p in race_pages],
    )


def test_result_rows(spark, data_dir, site):
    assert_matches_expected(
        queries.extract_result_rows(spark, data_dir),
        [row for p in site.of_kind("race") for row in p.raw_rows()],
    )


def test_name_layouts(spark, data_dir, site):
    layout_rows = [
        (p.season, row["selector"], p.id)
        for p in site.of_kind("race")
        for row in p.lines()
    ]
    n_rows = Counter(row[:2] for row in layout_rows)
    n_pages = Counter(row[:2] for row in set(layout_rows))
    expected = [
        {
            "season_code": key[0],
            "selector": key[1],
            "n_rows": n_rows[key],
            "n_pages": n_pages[key],
        }
        for key in n_rows
    ]
    assert_matches_expected(queries.name_layout_report(spark, data_dir), expected)


def test_raw_rows_keyed_by_url(spark, data_dir, site):
    assert_matches_expected(
        queries.assemble_raw_results(spark, data_dir), site.by_url()
    )


def test_season_link_traversal(spark, data_dir, site):
    assert {row["status"] for row in site.walk()} == {
        "taken",
        "team",
        "missing",
        "cancelled",
    }
    assert_matches_expected(queries.walk_season_links(spark, data_dir), site.walk())


def test_full_crawl(spark, data_dir, site):
    assert_matches_expected(queries.ingest_season_pages(spark, data_dir), site.crawl())


def test_incremental_crawl(spark, data_dir, site, mark):
    events = [
        p.dates() | {"url": p.url, "page_id": p.id, "mark": mark}
        for p in site.events_since(mark)
    ]
    assert_matches_expected(queries.select_new_events(spark, data_dir), events)
    assert len(site.crawl(mark)) < len(site.crawl())
    assert_matches_expected(queries.ingest_new_races(spark, data_dir), site.crawl(mark))


def test_source_key_collisions(spark, data_dir, site):
    expected = [
        {
            "source_id": source_id,
            "n_pages": len(dropped_pages) + 1,
            "n_locations": len(
                {
                    p.header["competition_location"]
                    for p in (*dropped_pages, retained_page)
                }
                - {None}
            ),
            "kept_page_id": retained_page.id,
            "lost_page_ids": sorted(p.id for p in dropped_pages),
            "n_lost_rows": sum(len(p.raw_rows()) for p in dropped_pages),
        }
        for source_id, (*dropped_pages, retained_page) in site.claims().items()
        if dropped_pages
    ]
    assert_matches_expected(queries.source_key_collisions(spark, data_dir), expected)


def test_features_from_pages(spark, data_dir, site):
    expected = run_named_sql(
        "stream_feature_table", data_dir, raw_results=make_arrow_table(site.by_url())
    )
    assert_same_rows(queries.features_from_pages(spark, data_dir), expected)


def test_standings_after_new_pages(spark, data_dir, site, mark):
    existing_rows = pq.read_table(f"{data_dir}/raw_results.parquet")
    existing_ids = set(existing_rows["source_id"].to_pylist())
    new_rows = make_arrow_table(
        row for row in site.crawl(mark) if row["source_id"] not in existing_ids
    )
    after = run_named_sql(
        "season_standings",
        data_dir,
        raw_results=pa.concat_tables([existing_rows.cast(new_rows.schema), new_rows]),
    )
    before = run_named_sql("season_standings", data_dir).select(
        ["season", "gender", "name", "wcp", "position"]
    )
    expected = after.drop(["wins", "podiums"]).join(
        before, ["season", "gender", "name"], right_suffix="_before"
    )
    assert_same_rows(queries.refresh_from_new_pages(spark, data_dir), expected)


def test_extracts_fields_from_arbitrary_pages(spark, medium_data, tmp_path):
    rows = pq.read_table(f"{medium_data}/pages.parquet").to_pylist() + [
        {"page_id": -1, "html": None}
    ]
    expected = []
    for row in rows:
        root = parse_html(row["html"])
        expected.append(
            row
            | {
                name: root.text(selector)
                for name, selector in queries.ARTICLE_FIELDS.items()
            }
        )
    assert_matches_expected(
        queries.extract_page_fields(
            spark, builders.write_data_dir(tmp_path, pages=rows)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name_cell", "season"), [("new", 2025), ("old_1", 2024), ("old_5", 2015)]
)
def test_race_round_trips_through_html(spark, name_cell, season):
    text_values = {
        name: f"{name} <&>" for name in schemas.TEXT_COLUMNS if name != "name"
    }
    rows = make_race_file(
        "address", ["O'NEIL  Zoë", "", None], **text_values, page_id=7
    )
    pages_df = make_df(
        spark,
        [make_page(7, "address", render_race_html(rows, name_cell), season=season)],
        schemas.RACE_PAGES,
    )
    assert_matches_expected(crawl.build_race_files_by_url(pages_df), rows)


def test_season_range_and_watermark_are_inclusive(spark):
    pages_df = make_df(spark, builders.make_edge_case_site(), schemas.RACE_PAGES)
    assert crawl.get_linked_races(pages_df, 2026).count() == 0
    assert (
        crawl.get_linked_races(pages_df, 2025, 2025, mark=date(2025, 1, 12)).count()
        == 10
    )
    assert collect_sorted_tuples(
        crawl.get_new_events(pages_df, date(2025, 1, 13)), "url"
    ) == [("unlinked-event",)]
    assert crawl.get_new_events(pages_df, None).count() == 3
