"""Tests for race file validation and type conversion, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from startgate import schemas
from startgate.functions import parsing
from startgate.operators import cleaning, validation
from tests.builders import (
    make_df,
    timestamp_after,
    make_race_file,
    make_raw_row,
    collect_dicts,
    collect_sorted_tuples,
)

# Each case is (overrides for the base row, expected output values).
TYPE_CONVERSION_CASES = [
    (
        {},
        {
            "race_id": "Giant Slalom_men_2025-01-05_Wengen",
            "date": date(2025, 1, 5),
            "age": 28,
            "wcp": 60,
            "start_hour": 11,
            "season": 2024,
            "racemonth": 1,
            "bib": "20",
            "podium": 1,
            "own_trainer": 1,
            "home_race": 1,
            "startmorning": 1,
            "midseason": 1,
            "top20": 1,
            "earlyseason": 0,
            "top21_30": 0,
            "sui": 0,
        },
    ),
    ({"rank": "1"}, {"wcp": 100}),
    ({"rank": "4"}, {"wcp": 50, "podium": 0}),
    ({"rank": "030"}, {"wcp": 1, "total_rank": 30}),
    ({"rank": "31"}, {"wcp": 0}),
    ({"rank": "0"}, {"wcp": 0, "podium": 1}),
    ({"rank": ""}, {"wcp": 0, "podium": 0, "total_rank": None}),
    ({"rank": None}, {"wcp": 0, "podium": 0, "total_rank": None}),
    ({"bib": "21"}, {"top20": 0, "top21_30": 1}),
    ({"bib": "30"}, {"top21_30": 1}),
    ({"bib": "31"}, {"top20": 0, "top21_30": 0}),
    ({"bib": "0"}, {"top20": 0}),
    ({"start_time_1": None}, {"start_hour": 0, "startmorning": 1}),
    ({"start_time_1": "12"}, {"startmorning": 0, "startafternoon": 1}),
    ({"start_time_1": "16:45 local\ntime"}, {"startafternoon": 1}),
    ({"start_time_1": "17:00"}, {"startmorning": 0, "startafternoon": 0}),
    (
        {"date": "September 30, 2024"},
        {"season": 2023, "earlyseason": 0, "midseason": 0},
    ),
    ({"date": "OCTOBER 01, 2024"}, {"season": 2024, "earlyseason": 1}),
    ({"date": "february 29, 2024"}, {"date": date(2024, 2, 29)}),
    ({"date": "May 1, 0099"}, {"race_id": "Giant Slalom_men_0099-05-01_Wengen"}),
    (
        {"details_competition_type": "Women's Super G"},
        {"gender": "women", "discipline": "Super G"},
    ),
    ({"details_competition_type": "Women's Slalom"}, {"discipline": "Slalom"}),
    ({"country": "sui"}, {"sui": 1, "home_race": 0, "own_trainer": 0}),
    (
        {"country": None, "course_setter_1_nation": None},
        {"home_race": 0, "own_trainer": 0},
    ),
    ({"course_setter_1_nation": None}, {"own_trainer": 1}),
    (
        {"competition_location": "Val(x) d'Isère (S)UI))"},
        {"location": "Val(x) d'Isère", "home_race": 1},
    ),
    ({"competition_type": None}, {"wcp": 60}),
]
REJECTION_CASES = [
    ({"name": None, "details_competition_type": "Team Parallel"}, "missing_name"),
    ({"name": None, "competition_type": "Training"}, "missing_name"),
    (
        {"details_competition_type": "Men's Alpine Combined", "rank": "DNF"},
        "unsupported_kind",
    ),
    ({"details_competition_type": "men's Slalom"}, "unsupported_kind"),
    ({"details_competition_type": None}, "unsupported_kind"),
    *(
        ({"rank": text}, "malformed_value")
        for text in ("DNF", "=3", " 3", "3\n", "-1", "1234567890", "٣")
    ),
    *(
        ({name: text}, "malformed_value")
        for name in ("bib", "birthyear")
        for text in (None, "", "1.0")
    ),
    *(
        ({"start_time_1": text}, "malformed_value")
        for text in ("", "TBA", ":30", "9.30")
    ),
    *(
        ({"competition_location": text}, "malformed_value")
        for text in (None, "Wengen(SUI)", "A (B) (C)")
    ),
    *(
        ({"date": text}, "malformed_value")
        for text in (
            None,
            "Jan 5, 2025",
            "February 29, 2025",
            "May 5, 25",
            "May 5, 2025 ",
            "May 5, 0000",
            "5.1.2025",
        )
    ),
    ({"competition_type": "Training", "rank": "DNS", "date": None}, "accepted"),
    ({"name": ""}, "accepted"),
]


@pytest.fixture(scope="module")
def typed(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_row(source_id=str(case), **overrides)
            for case, (overrides, _) in enumerate(TYPE_CONVERSION_CASES)
        ],
    )
    clean_df = cleaning.with_season(
        cleaning.build_clean_rows(validation.filter_accepted_rows(raw_df))
    )
    return {int(row["source_id"]): row for row in collect_dicts(clean_df)}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        row
        for case, (overrides, _) in enumerate(REJECTION_CASES)
        for row in (
            make_raw_row(source_id=str(case)),
            make_raw_row(source_id=str(case), row_pos=2, **overrides),
        )
    ]
    return {
        int(row["source_id"]): row["verdict"]
        for row in collect_dicts(validation.validate_files(make_df(spark, rows)))
    }


@pytest.mark.parametrize(
    "case",
    range(len(TYPE_CONVERSION_CASES)),
    ids=[str(overrides) for overrides, _ in TYPE_CONVERSION_CASES],
)
def test_type_conversion(typed, case):
    expected = TYPE_CONVERSION_CASES[case][1]
    assert {name: typed[case][name] for name in expected} == expected


@pytest.mark.parametrize(
    "case",
    range(len(REJECTION_CASES)),
    ids=[str(overrides) for overrides, _ in REJECTION_CASES],
)
def test_single_row_determines_file_validation_status(verdicts, case):
    assert verdicts[case] == REJECTION_CASES[case][1]


def test_every_row_is_clean_quarantined_or_training(spark):
    training_rows = make_race_file("trial", "D", competition_type="Training")
    raw_df = make_df(
        spark,
        (
            make_race_file("good", "AB")
            + make_race_file("bad", ["C", None])
            + training_rows
        )
        * 2,
    )
    rejected_df = validation.find_rejected_files(raw_df)
    clean_df = cleaning.build_clean_rows(
        validation.filter_accepted_rows(raw_df, rejected_df)
    )
    assert collect_sorted_tuples(clean_df, *schemas.LINE_KEY) == [
        ("good", 1),
        ("good", 2),
    ]
    quarantined = collect_sorted_tuples(
        validation.get_quarantined_rows(raw_df, rejected_df),
        "row_pos",
        "name",
        "reason",
    )
    assert quarantined == [(1, "C", "missing_name"), (2, None, "missing_name")]


def test_deduplication_keeps_each_athletes_row_from_first_file(spark):
    raw_df = make_df(
        spark,
        make_race_file("b", "CAB")
        + make_race_file("B", "ABA")
        + make_race_file("A", ["A", None]),
    )
    deduplicated = collect_sorted_tuples(
        cleaning.build_results(raw_df), "name", "source_id", "total_rank"
    )
    assert deduplicated == [("A", "B", 1), ("B", "B", 2), ("C", "b", 1)]


def test_nation_flags_can_ignore_case(spark, configure):
    configure(cleaning.IGNORE_NATION_CASE_SETTING, True)
    assert cleaning.build_clean_rows(make_df(spark, [make_raw_row()])).first().sui == 1


def test_dates_do_not_depend_on_session_time_zone(spark, configure):
    raw_df = make_df(
        spark, [make_raw_row(landed_at=timestamp_after(11.5), date="December 30, 2011")]
    )
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    dates = raw_df.select(
        parsing.to_utc_date(col("landed_at")), parsing.parse_race_date(col("date"))
    ).first()
    assert tuple(dates) == (date(2025, 2, 1), date(2011, 12, 30))
