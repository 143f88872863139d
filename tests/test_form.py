"""Tests for running form and point-in-time (pre-race) form features."""

import pyarrow.parquet as pq
import pytest
from startgate.operators import cleaning, form
from startgate.sources.scratch import materialize
from tests.builders import make_df, make_raw_row, collect_sorted_tuples


def create_results_df(spark, *starts):
    """Build a results DataFrame from (name, country, day in January, rank[, venue]) tuples."""
    rows = [
        make_raw_row(
            source_id=str(i),
            name=name,
            country=country,
            date=f"January {day}, 2024",
            rank=str(rank),
            competition_location=f"{venue[0] if venue else 'Wengen'} (SUI)",
        )
        for i, (name, country, day, rank, *venue) in enumerate(starts)
    ]
    return materialize(cleaning.build_results(make_df(spark, rows)))


def collect_form_features(df) -> list[tuple]:
    columns = ("wcp_last_5", "wcp_last_1", "team_wcp_last_5", "team_wcp_last_1")
    return [row[2:] for row in collect_sorted_tuples(df, "name", "race_id", *columns)]


def test_running_form_includes_current_race_and_orders_team_window_by_name(spark):
    team_starts = [
        ("A", "AUT", 1, 1),
        ("A", "AUT", 8, 3),
        ("B", "AUT", 1, 2),
        ("B", "AUT", 8, 40),
    ]
    assert collect_form_features(
        form.with_running_form(
            create_results_df(spark, *team_starts, ("C", None, 1, 4))
        )
    ) == [
        (100, 0, 100, 0),
        (80, 100, 80, 100),
        (80, 0, 80, 60),
        (40, 80, 60, 80),
        (50, 0, None, 0),
    ]


def test_window_frames_span_ten_and_five_races(spark):
    results_df = create_results_df(
        spark, *(("A", "AUT", day, day) for day in range(1, 13))
    )
    last_race_df = form.with_athlete_form(results_df).filter("total_rank = 12")
    assert collect_sorted_tuples(
        last_race_df, "wcp_last_10", "wcp_last_5", "wcp_last_1"
    ) == [(36.4, 26.6, 24)]
    assert collect_sorted_tuples(
        form.compute_current_form(results_df), "starts", "last_wcp", "form_10", "form_5"
    ) == [(12, 22, 36.4, 26.6)]


def test_point_in_time_form_excludes_same_day_results(spark):
    team_starts = [
        ("A", "AUT", 1, 1, "X"),
        ("A", "AUT", 1, 3, "Y"),
        ("A", "AUT", 2, 4),
        ("B", "AUT", 3, 1),
    ]
    results_df = create_results_df(spark, *team_starts, ("C", None, 3, 2))
    assert collect_form_features(form.with_form_as_of(results_df)) == [
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (80, 60, 80, 80),
        (0, 0, 65, 50),
        (0, 0, 0, 0),
    ]
