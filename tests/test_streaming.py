"""Streaming jobs must produce the same results as the batch jobs, regardless of arrival order or restarts."""

import os

import pyarrow.parquet as pq
import pytest

from startgate import schemas
from startgate.sources.scratch import materialize
from startgate.streaming import lateness, raw_store, results
from startgate.streaming.runner import run_available_now, read_stream
from tests import builders
from tests.builders import (
    make_arrow_table,
    make_df,
    timestamp_after,
    make_race_file,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_named_sql
from tests.plain_pages import ReferenceCrawler


class LandingZone:
    """A streaming source directory in which each file is read as one micro-batch."""

    def __init__(self, spark, base_dir, schema=schemas.LANDED_RAW):
        self.folder = base_dir / "landing"
        self.schema = schema
        self.rows = []
        self.folder.mkdir()
        self.stream = read_stream(spark, self.folder, schema, files_per_batch=1)

    def arrive(self, *batches: list[dict]) -> None:
        for rows in batches:
            self.rows += rows
            path = self.folder / f"{len(self.rows)}.parquet"
            pq.write_table(make_arrow_table(rows, self.schema), path)
            os.utime(path, (0, builders.BASE_TIMESTAMP.timestamp() + len(self.rows)))


@pytest.mark.parametrize("newest_first", [False, True])
def test_keeps_latest_fetch_regardless_of_arrival_order(
    spark, warehouse, tmp_path, newest_first
):
    pages = builders.make_edge_case_site() + [
        builders.make_page(30, "plain", "", kind="event", hour=3)
    ]
    older, newer = (
        [
            page
            for page in pages
            if (page["fetched_at"] > timestamp_after(0)) == is_newer
        ]
        for is_newer in (False, True)
    )
    landing = LandingZone(spark, tmp_path, schemas.RACE_PAGES)
    landing.arrive(*([newer, older] if newest_first else [older, newer + older[:9]]))
    run_available_now(raw_store.ingest_pages(landing.stream, warehouse))
    stored_df = warehouse["raw"].read().select(*schemas.CRAWLED_RAW.names)
    assert_same_rows(
        stored_df,
        make_arrow_table(ReferenceCrawler(pages).by_url(), schemas.CRAWLED_RAW),
    )


def test_upsert_keeps_latest_version_and_merges_its_rows_across_batches(
    spark, warehouse, tmp_path
):
    warehouse["raw"].replace(
        make_df(
            spark,
            make_race_file("kept", "K") + make_race_file("rewritten", "ABCDE"),
            schemas.RAW,
        )
    )
    latest_rows = make_race_file("rewritten", "XYZ", landed_at=timestamp_after(2))
    landing = LandingZone(spark, tmp_path, schemas.DELIVERY)
    landing.arrive(
        latest_rows[:2] + make_race_file("new", "MN"),
        make_race_file("rewritten", "OLDER", landed_at=timestamp_after(1))
        + make_race_file("new", "P", landed_at=timestamp_after(1)),
        latest_rows[1:],
    )
    run_available_now(raw_store.upsert_deliveries(landing.stream, warehouse))
    assert (
        "".join(
            row[-1]
            for row in collect_sorted_tuples(
                warehouse["raw"].read(), "source_id", "row_pos", "name"
            )
        )
        == "KPXYZ"
    )


def test_daily_arrivals_count_each_row_once(spark, warehouse, tmp_path):
    early_rows = make_race_file("early", "ABC", date="February 3, 2025")
    landing = LandingZone(spark, tmp_path)
    landing.arrive(
        early_rows[:2]
        + make_race_file("undated", "AB", date="soon", landed_at=timestamp_after(12))
        + make_race_file("same day", "A"),
        early_rows[1:]
        + make_race_file("long ago", "A", landed_at=timestamp_after(-9_000)),
    )
    run_available_now(lateness.track_daily_arrivals(landing.stream, warehouse))
    expected = run_named_sql(
        "stream_late_arrivals", tmp_path, raw_results=make_arrow_table(landing.rows)
    )
    assert_same_rows(warehouse["daily_arrivals"].read(), expected)
