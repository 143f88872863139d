"""Tests that large-table code paths shuffle each row only a few times and match the small-table output."""

from unittest.mock import Mock

import pytest

from startgate.operators import form as form_operators
from startgate.operators import standings
from startgate.queries import pages, reports
from startgate.sources import spread
from tests.builders import write_data_dir, timestamp_after, make_race_history
from tests.comparing import assert_same_rows
from tests.large_tables import counting_work

N_ROWS = 4_000


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    existing_rows = make_race_history(N_ROWS // 40, starters=40)
    corrected_rows = [
        row | {"rank": str(41 - row["row_pos"]), "landed_at": timestamp_after(1)}
        for row in existing_rows[400:440]
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("large"),
        raw_results=existing_rows + existing_rows[:40],
        new_results=corrected_rows,
    )


def test_form_bucketed_by_name_matches_team_window_functions(spark, configure):
    configure(spread.MIN_TASK_ROWS_SETTING, 200)
    results_df = spark.range(600).selectExpr(
        "string(id) AS race_id",
        "string(int(sqrt(pmod(hash(id, 1), 3000)))) AS name",
        "date_add('2024-01-01', nullif(pmod(hash(id, 2), 20), 0)) AS date",
        "get(array('AUT', 'AUT', 'AUT', 'SUI'), pmod(hash(id, 3), 5)) AS country",
        "get(array('Slalom', 'Slalom', 'Slalom', 'Downhill'), pmod(hash(id, 4), 5)) AS discipline",
        "pmod(hash(id, 5), 101) AS wcp",
    )
    expected_df = form_operators.with_team_form(
        form_operators.with_athlete_form(results_df)
    )
    assert_same_rows(
        form_operators.with_running_form(
            spread.materialize_bucketed(results_df, "name")
        ),
        expected_df,
    )


def test_skewed_key_is_not_assigned_to_single_task(spark, configure):
    configure(spread.MIN_TASK_ROWS_SETTING, 500)
    df = spark.range(1_000).selectExpr("id", "greatest(id, 800) AS crowded")
    assert (spread.even_tasks(df, ["id"]), spread.even_tasks(df, ["crowded"])) == (
        2,
        None,
    )


def test_pre_refresh_standings_are_aggregated_without_shuffle(
    spark, data, configure, monkeypatch
):
    configure(spread.MIN_TASK_ROWS_SETTING, N_ROWS // 3)
    monkeypatch.setattr(
        standings,
        "standings_movement",
        movement_spy := Mock(wraps=standings.standings_movement),
    )
    actual_df = pages.refresh_from_new_pages(spark, data).drop("wcp", "position")
    actual_df = actual_df.withColumnsRenamed(
        {"wcp_before": "wcp", "position_before": "position"}
    )
    assert_same_rows(
        actual_df, reports.season_standings(spark, data).select(*actual_df.columns)
    )
    with counting_work(spark) as metrics:
        assert standings.athlete_points(movement_spy.call_args.args[0]).collect()
    assert not metrics.shuffled
