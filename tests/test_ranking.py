"""Tests for leaderboards, dataset splits, podium predictions and metrics, using hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from startgate.operators import splits, standings
from tests.builders import collect_sorted_tuples


@pytest.fixture(scope="module")
def race(spark):
    """Return a single race with a tie for third place and a tie in score."""
    rows = [
        ("A", 1, 0.9),
        ("B", 2, 0.4),
        ("C", 3, 0.7),
        ("D", 3, 0.1),
        ("E", 5, 0.4),
        ("F", None, 0.2),
    ]
    return spark.createDataFrame(
        rows, "name string, total_rank int, score double"
    ).selectExpr(
        "*",
        "'race' AS race_id",
        "if(total_rank <= 3, 1, 0) AS podium",
        "current_date() AS date",
        "'AUT' AS country",
    )


def test_tie_at_leaderboard_cutoff_adds_no_extra_row(spark):
    rows = [
        (2024, "men", name, max(10 - index, 1))
        for index, name in enumerate("ABCDEFGHIKJ")
    ]
    leaderboard_df = standings.leaderboards(
        spark.createDataFrame(rows, "season int, gender string, name string, wcp int")
    )
    assert (
        "".join(
            name
            for _, name in collect_sorted_tuples(leaderboard_df, "position", "name")
        )
        == "ABCDEFGHIJ"
    )


def test_history_fills_gaps_and_excludes_out_of_range_seasons(spark):
    rows = [("A", 2014, 10), ("A", 2016, 80), ("A", 2017, 0), ("A", 2025, 100)]
    history_df = standings.build_season_history(
        spark.createDataFrame(rows, "name string, season int, wcp int")
    )
    assert collect_sorted_tuples(history_df, "season", "wcp", "raced") == [
        (season, 80 if season == 2016 else 0, season in (2016, 2017))
        for season in range(2015, 2025)
    ]


def races(spark, count):
    """Build a DataFrame of `count` races, two per day, each with one more starter than the previous race."""
    rows = [
        (f"race {n:02}", date(2024, 1, 1) + timedelta(n // 2))
        for n in range(count)
        for _ in range(n + 1)
    ]
    return spark.createDataFrame(rows, "race_id string, date date")


@pytest.mark.parametrize(("count", "n_train"), [(1, 0), (10, 9), (11, 9), (20, 18)])
def test_train_split_contains_first_90_percent_of_races(spark, count, n_train):
    train_df, holdout_df = splits.train_holdout_split(races(spark, count))
    assert collect_sorted_tuples(train_df.distinct(), "race_id") == [
        (f"race {n:02}",) for n in range(n_train)
    ]
    assert holdout_df.distinct().count() == count - n_train


def test_folds_are_grouped_by_race_and_balanced_by_row_count(spark, tiny_slices):
    folds_df = splits.with_folds(races(spark, 20))
    fold_sizes = [row["count"] for row in folds_df.groupBy("fold").count().collect()]
    assert (
        len(fold_sizes) == 3
        and sum(fold_sizes) == 210
        and max(fold_sizes) - min(fold_sizes) <= 20
    )
    assert folds_df.distinct().count() == 20
