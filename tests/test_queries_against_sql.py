"""Compare each exact query with its reference SQL, on sample races combined with edge cases."""

import pyarrow.parquet as pq
import pytest

from startgate.queries import pages, reports, sql
from tests import builders
from tests.builders import timestamp_after, make_race_file, make_raw_row, collect_dicts
from tests.comparing import assert_same_rows, run_named_sql

EDGE_CASE_NAMES = [
    "",
    " ",
    "a",
    "A",
    "Zoë",
    "Zoë",
    "\U0001f3bf",
    "￿",
    "two\nlines",
    "A",
]
EDGE_CASE_TIMES = [
    "1:41.96",
    "50.90",
    "050.90",
    "0.00",
    "1:60.00",
    "999:59.99",
    "1.5",
    " 1.00",
    "1.00\n",
    None,
]


@pytest.fixture(scope="module")
def data_dir(small_data, tmp_path_factory):
    def read_sample(table_name: str) -> list[dict]:
        return pq.read_table(f"{small_data}/{table_name}.parquet").to_pylist()

    existing_rows = [
        *make_race_file("names", EDGE_CASE_NAMES, country="") * 3,
        *make_race_file("Names", EDGE_CASE_NAMES[::-1], country="aut"),
        *make_race_file(
            "all tied",
            EDGE_CASE_NAMES,
            rank="1",
            bib="0",
            date="March 1, 2026",
            country=None,
        ),
        *make_race_file(
            "no finisher",
            EDGE_CASE_NAMES,
            rank="",
            date="march 01, 2026",
            competition_location=" ()",
        ),
        *make_race_file("training", "AB", competition_type="Training", date=None),
        *make_race_file("broken", ["A", None, "C"]),
        *make_race_file(
            "namesakes",
            ["a", "\u00a0A\u2003", "Two lines"],
            birthyear="1970",
            date="March 2, 2026",
        ),
        *(
            row | {"total_time": total_time, "run_1_time": run_1_time}
            for row, total_time, run_1_time in zip(
                make_race_file("times", "ABCDEFGHIJ", date="March 3, 2026"),
                EDGE_CASE_TIMES,
                EDGE_CASE_TIMES[::-1],
            )
        ),
        make_raw_row(
            source_id="",
            row_pos=-1,
            rank="0",
            date="May 1, 0999",
            landed_at=timestamp_after(-500_000),
        ),
    ]
    new_rows = [
        *make_race_file("names", EDGE_CASE_NAMES[:4], country=None) * 2,
        *make_race_file("names", EDGE_CASE_NAMES, landed_at=timestamp_after(-1)),
        *make_race_file(
            "Names", EDGE_CASE_NAMES[::-1], country="aut", landed_at=timestamp_after(-2)
        ),
        *make_race_file("broken", "ABCD", landed_at=timestamp_after(5)),
    ]
    processed_files = [
        {"source_id": name, "done_at": timestamp_after(hour)}
        for name, hour in [("names", 0), ("names", 0), ("broken", 1)]
    ]
    return builders.write_data_dir(
        tmp_path_factory.mktemp("odd"),
        raw_results=read_sample("raw_results") + existing_rows,
        new_results=read_sample("new_results") + new_rows,
        done_files=read_sample("done_files") + processed_files,
        race_pages=builders.make_edge_case_site(),
    )


def test_leaderboards_filter_by_season_and_gender(spark, data_dir):
    leaderboards = run_named_sql("season_leaderboards", data_dir)
    expected = leaderboards.filter(
        [
            (row["season"], row["gender"]) == (2024, "men")
            for row in leaderboards.to_pylist()
        ]
    )
    assert_same_rows(
        reports.season_leaderboards(spark, data_dir, season=2024, gender="men"),
        expected,
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = run_named_sql("clean_race_files", data_dir).to_pylist()
    groups = {}
    for row in rows:
        season = str(row["date"].year - (row["date"].month < 10))
        for key in ((season, row["gender"]), (season, "all"), ("all", "all")):
            groups.setdefault(key, []).append(row)
    estimates = collect_dicts(reports.approx_distinct_counts(spark, data_dir))
    assert sorted((row["season"], row["gender"]) for row in estimates) == sorted(groups)
    for estimate in estimates:
        group = groups[estimate["season"], estimate["gender"]]
        assert estimate["n_rows"] == len(group)
        for metric, column in (
            ("approx_athletes", "name"),
            ("approx_races", "race_id"),
            ("approx_venues", "location"),
        ):
            assert estimate[metric] == pytest.approx(
                len({row[column] for row in group}), rel=0.03
            )
