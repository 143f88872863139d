"""Builders for small test inputs. All athletes, results and URLs are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from html import escape
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from startgate import schemas
from startgate.functions.markup import Selector
from startgate.sources import layout
from startgate.sources.inputs import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 2, 1, 12, tzinfo=UTC)
BASE_ROW = {
    "source_id": "file",
    "row_pos": 1,
    "landed_at": BASE_TIMESTAMP,
    "competition_location": "Wengen (SUI)",
    "competition_type": "World Cup",
    "details_competition_type": "Men's Giant Slalom",
    "date": "January 5, 2025",
    "course_setter_1_nation": "AUT",
    "course_setter_2_nation": "SUI",
    "start_time_1": "11:59",
    "rank": "3",
    "bib": "20",
    "name": "A",
    "birthyear": "1997",
    "country": "SUI",
}


def timestamp_after(hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hours)


def make_raw_row(**overrides) -> dict:
    return BASE_ROW | overrides


def make_race_file(
    source_id: str, names: Sequence[str | None], **overrides
) -> list[dict]:
    """Build the rows of a race file, with bibs and ranks following the order of ``names``."""
    return [
        make_raw_row(
            source_id=source_id, row_pos=rank, rank=str(rank), bib=str(rank), name=name
        )
        | overrides
        for rank, name in enumerate(names, 1)
    ]


def make_race_history(n_races: int, starters: int = 20, seed: int = 0) -> list[dict]:
    """Generate races nine days apart, where athletes with lower IDs tend to have lower bibs and better ranks."""
    rng, rows = random.Random(seed), []
    for race_index in range(n_races):
        race_date = date(2022, 11, 1) + timedelta(days=9 * race_index)
        athletes = rng.sample(range(2 * starters), starters)
        start_order = sorted(athletes, key=lambda athlete: athlete + rng.gauss(0, 8))
        for rank, athlete in enumerate(
            sorted(athletes, key=lambda athlete: athlete + rng.gauss(0, 4)), 1
        ):
            rows.append(
                make_raw_row(
                    source_id=f"race-{race_index:03}",
                    row_pos=rank,
                    rank=str(rank),
                    bib=str(2 * start_order.index(athlete) + 1),
                    name=f"Athlete {athlete:02}",
                    birthyear=str(1990 + athlete % 11),
                    date=f"{race_date:%B %d, %Y}",
                    country=("AUT", "AUT", "sui", "ITA", None)[athlete % 5],
                    details_competition_type=("Men's Slalom", "Men's Downhill")[
                        race_index % 2
                    ],
                )
            )
    return rows


def make_arrow_table(
    rows: Sequence[dict], schema: StructType = schemas.LANDED_RAW
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = schemas.LANDED_RAW
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def render_element(
    selector: Selector, content: str | None, extra_attrs: str = ""
) -> str:
    tag = selector.tag or "div"
    return (
        ""
        if content is None
        else f'<{tag} class="{selector.css_class}"{extra_attrs}>{content}</{tag}>'
    )


def _render_cell(selector: Selector, text: str | None) -> str:
    return render_element(selector, text and f"\n {escape(text)}&nbsp;")


def render_race_html(
    rows: Sequence[dict], name_cell: str = "new", cancelled: bool = False
) -> str:
    """Render the rows of a race file as a race page."""
    header = rows[0] if rows else BASE_ROW
    cells = layout.TECHNICAL_CELLS

    def render_technical_row(
        label: str, cell_type: str, value: str | None, nation: str | None = None
    ) -> str:
        content = (
            _render_cell(cells["key"], label)
            + _render_cell(cells[cell_type], value)
            + _render_cell(cells["nation"], nation)
        )
        return render_element(layout.TECHNICAL_ROWS, content)

    course_html = "".join(
        render_technical_row(label, "race_value", header.get(name))
        for name, label in layout.RACE_FIELDS.items()
    )
    run_sections = [
        "".join(
            render_technical_row(
                label,
                "run_value",
                header.get(f"{name}_{run}"),
                header.get(f"{name}_{run}_nation"),
            )
            for name, label in layout.RUN_FIELDS.items()
        )
        for run in layout.RUNS
    ]
    jury_html = render_technical_row("Start Time", "run_value", "6:00")
    weather_html = render_technical_row("Length", "race_value", "0m")
    selectors = layout.RESULT_CELLS | {"name": layout.NAME_CELLS[name_cell]}
    result_lines = [
        "".join(
            _render_cell(selectors[name], row.get(name))
            for name in schemas.STARTER_COLUMNS
        )
        for row in rows
    ]
    return "".join(
        [
            *(
                _render_cell(selector, header.get(name))
                for name, selector in layout.HEADER.items()
            ),
            render_element(layout.CANCELLED_MARKER, "Cancelled" if cancelled else None),
            *(
                render_element(layout.TECHNICAL_SECTIONS, section)
                for section in (
                    jury_html,
                    course_html + run_sections[0],
                    run_sections[1],
                    weather_html,
                )
            ),
            *(
                render_element(layout.RESULT_LINES, line)
                for line in (_render_cell(selectors["rank"], "Rank"), *result_lines)
            ),
        ]
    )


def render_calendar_html(*event_urls: str) -> str:
    return "".join(
        render_element(layout.EVENT_LINKS, "event", f' href="{escape(url)}"')
        for url in event_urls
    )


def render_event_html(labels_by_url: dict[str, str], *dates: str) -> str:
    """Render an event page with a labelled link for each race URL."""
    links = (
        render_element(
            layout.RACE_LINKS,
            render_element(layout.RACE_LABELS, label),
            f' href="{escape(url)}"',
        )
        + render_element(layout.RACE_LABELS, "Official results")
        for url, label in labels_by_url.items()
    )
    return "".join(
        [
            *links,
            *(
                render_element(layout.EVENT_DATES, "", f' data-date="{event_date}"')
                for event_date in dates
            ),
        ]
    )


def make_page(
    page_id: int,
    url: str,
    html: str | None,
    kind: str = "race",
    season: int = 2025,
    hour: float = 0,
) -> dict:
    return {
        "page_id": page_id,
        "url": url,
        "page_kind": kind,
        "season_code": season,
        "html": html,
        "fetched_at": timestamp_after(hour),
    }


def make_site(rows: Sequence[dict]) -> list[dict]:
    """Build a site with one calendar page, one event page and a linked race page per race file."""
    html_by_url = {
        source_id: render_race_html(list(file_rows))
        for source_id, file_rows in groupby(rows, key=lambda row: row["source_id"])
    }
    return [
        make_page(-1, "calendar", render_calendar_html("event"), "calendar"),
        make_page(
            -2, "event", render_event_html(dict.fromkeys(html_by_url, "Race")), "event"
        ),
        *(
            make_page(page_id, url, html)
            for page_id, (url, html) in enumerate(html_by_url.items())
        ),
    ]


def make_edge_case_site() -> list[dict]:
    """Build a small site covering the page types and edge cases that the crawl must handle."""

    def render_race(names: str, day: int, **overrides) -> str:
        return render_race_html(
            make_race_file("", names, date=f"January {day}, 2025", **overrides)
        )

    labels = dict.fromkeys(
        ["plain", "twin", "mended", "called-off", "lost", "undated", "empty", "broken"],
        "Slalom",
    )
    return [
        make_page(
            1,
            "calendar",
            render_calendar_html(
                "event?a=1&region=2", "old-event", "old-event", "nowhere"
            ),
            "calendar",
        ),
        make_page(
            2, "calendar", render_calendar_html("unlinked-event"), "calendar", hour=-1
        ),
        make_page(
            3,
            "event?a=1&region=2",
            render_event_html(
                labels | {"team": "Team Parallel", "both": "Team Parallel"},
                "2025-01-04",
                "2025-01-12",
                "2025-02-30",
                "",
            ),
            "event",
        ),
        make_page(
            4,
            "old-event",
            render_event_html(
                {"both": "Slalom", "old": "Slalom", "calendar": "?"}, "2025-01-02"
            ),
            "event",
        ),
        make_page(
            5, "unlinked-event", render_event_html({"unlinked": "Slalom"}), "event"
        ),
        make_page(6, "plain", render_race("ABC", 4)),
        make_page(
            7, "twin", render_race("DE", 4, competition_location="Adelboden (SUI)")
        ),
        make_page(8, "mended", render_race("BA", 5), hour=1),
        make_page(9, "mended", render_race("ABCD", 5)),
        make_page(10, "called-off", render_race("AB", 6)),
        make_page(
            11,
            "called-off",
            render_race_html(make_race_file("", "AB"), cancelled=True),
            hour=1,
        ),
        make_page(12, "undated", render_race("AB", 32)),
        make_page(13, "empty", render_race_html([]).replace("January 5", "January 7")),
        make_page(14, "broken", render_race("AB", 8)),
        make_page(15, "broken", None, hour=2),
        make_page(16, "team", render_race("AB", 9)),
        make_page(17, "both", render_race("CA", 10)),
        make_page(
            18,
            "old",
            render_race_html(make_race_file("", "CB", date="January 2, 2025"), "old_3"),
            season=2024,
        ),
        make_page(
            19,
            "unlinked",
            render_race_html(
                make_race_file("", "AB", date="January 11, 2025"), "old_1"
            ),
        ),
        make_page(20, "cut-off", render_race("ABC", 12)[:-260]),
    ]
