"""HTML selectors and labels for the results site's calendar, event and race pages."""

from startgate.functions.markup import Selector

CALENDAR = "calendar"
EVENT = "event"
RACE = "race"

# Calendar and event pages.
EVENT_LINKS = Selector(
    "a", "pr-1 g-lg-1 g-md-1 g-sm-2 hidden-xs justify-left", None, attribute="href"
)
RACE_LINKS = Selector(
    "a",
    "g-lg-2 g-md-3 g-sm-2 g-xs-4 px-md-1 px-lg-1 pl-xs-1 justify-left",
    None,
    attribute="href",
)
RACE_LABELS = Selector("div", "clip", None, "pieces")
EVENT_DATES = Selector("div", "timezone-date", None, attribute="data-date")
LABELS_PER_RACE = 2
TEAM_LABEL = "Team Parallel"

# Race page header.
CANCELLED_MARKER = Selector(
    "div", "event-status event-status_cancelled", attribute="class"
)
HEADER = {
    "competition_location": Selector(css_class="heading_l2", text="collapsed"),
    "competition_type": Selector(css_class="event-header__subtitle", text="collapsed"),
    "details_competition_type": Selector(
        css_class="event-header__kind", text="collapsed"
    ),
    "date": Selector(css_class="date__full", text="collapsed"),
    "run": Selector(css_class="schedule-list__event", text="collapsed"),
    "time": Selector(css_class="time__value", text="collapsed"),
}

# Race page technical sections, and the mapping from output columns to their labels.
TECHNICAL_CELLS = {
    "key": Selector(
        "div", "g-xs-9 g-sm-7 g-md-10 g-lg-8 justify-left bold", text="pieces"
    ),
    "race_value": Selector("div", "justify-right", text="pieces"),
    "run_value": Selector(
        "div", "g-xs-11 g-sm-14 g-md-10 g-lg-13 justify-left", text="pieces"
    ),
    "nation": Selector("span", "country__name-short", text="pieces"),
}
TECHNICAL_ROWS = Selector("div", "table-row", None, fields=TECHNICAL_CELLS)
TECHNICAL_SECTIONS = Selector(
    "section", "section_more-info", None, fields={"rows": TECHNICAL_ROWS}
)
RACE_FIELDS = {
    "start_altitude": "Start Altitude",
    "finish_altitude": "Finish Altitude",
    "length": "Length",
    "vertical_drop": "Vertical Drop",
}
RUN_FIELDS = {
    "course_setter": "Course Setter",
    "number_of_gates": "Number of Gates",
    "start_time": "Start Time",
}
RUNS = (1, 2)

# Race page results table. The name cell markup changed in the season below. Earlier seasons
# used five different column widths, listed here in priority order.
NEW_LAYOUT_FIRST_SEASON = 2025
NEW_NAME_CELLS = {"new": Selector("div", "g-xs-24 justify-left athlete-name")}
OLD_NAME_CELLS = {
    "old_1": Selector("div", "g-lg-14 g-md-14 g-sm-13 g-xs-11 justify-left bold"),
    "old_2": Selector("div", "g-lg-10 g-md-10 g-sm-9 g-xs-8 justify-left bold"),
    "old_3": Selector("div", "g-lg-6 g-md-6 g-sm-5 g-xs-8 justify-left bold"),
    "old_4": Selector("div", "g-lg-4 g-md-4 g-sm-3 g-xs-8 justify-left bold"),
    "old_5": Selector("div", "g-lg-8 g-md-8 g-sm-7 g-xs-8 justify-left bold"),
}
NAME_CELLS = {**NEW_NAME_CELLS, **OLD_NAME_CELLS}
RESULT_CELLS = {
    "rank": Selector("div", "g-lg-1 g-md-1 g-sm-1 g-xs-2 justify-right pr-1 bold"),
    "bib": Selector("div", "g-lg-1 g-md-1 g-sm-1 justify-center hidden-sm-down gray"),
    **NAME_CELLS,
    "birthyear": Selector("div", "g-lg-1 g-md-1 hidden-sm-down justify-left"),
    "country": Selector("div", "country__name-short"),
    "total_time": Selector(
        "div", "g-lg-2 g-md-2 justify-right blue bold hidden-sm hidden-xs"
    ),
    "run_1_time": Selector(
        "div", "g-lg-2 g-md-2 g-sm-2 justify-right bold hidden-xs", 0
    ),
    "run_2_time": Selector(
        "div", "g-lg-2 g-md-2 g-sm-2 justify-right bold hidden-xs", 1
    ),
}
RESULT_LINES = Selector("a", "table-row", None, fields=RESULT_CELLS)
