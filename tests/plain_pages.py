"""Slow, simple reference parser and crawler built on a full DOM tree, used to verify the Spark jobs."""

from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser

from startgate import schemas
from startgate.functions.markup import VOID_TAGS, Selector
from startgate.sources import layout


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def find(self, selector: Selector) -> list["Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                classes = child.attributes.get("class") or ""
                if selector.tag in (None, child.tag) and selector.css_class in (
                    None,
                    classes,
                    *classes.split(),
                ):
                    matches.append(child)
                matches += child.find(selector)
        return matches

    def pieces(self) -> list[str]:
        return [
            text
            for child in self.children
            for text in (child.pieces() if isinstance(child, Node) else [child])
        ]

    def text(self, selector: Selector, mode: str = "stripped") -> str | None:
        matches = self.find(selector)[selector.match :]
        if not matches:
            return None
        if mode == "pieces":
            return "".join(fragment.strip() for fragment in matches[0].pieces())
        full_text = "".join(matches[0].pieces())
        return " ".join(full_text.split()) if mode == "collapsed" else full_text.strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {})]

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, dict(attrs)))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def _parse_date(text: str | None, date_format: str) -> date | None:
    try:
        return datetime.strptime(text or "", date_format).date()
    except ValueError:
        return None


class ParsedPage:
    """The parsed contents of one saved page."""

    def __init__(self, row: dict):
        self.id = row["page_id"]
        self.url = row["url"]
        self.kind = row["page_kind"]
        self.season = row["season_code"]
        self.age = (row["fetched_at"], row["page_id"])
        self.root = parse_html(row["html"])
        self.header = {
            name: self.root.text(selector, "collapsed")
            for name, selector in layout.HEADER.items()
        }
        self.cancelled = bool(self.root.find(layout.CANCELLED_MARKER))
        race_date = _parse_date(self.header["date"], "%B %d, %Y")
        race_type = self.header["details_competition_type"]
        self.source_id = (
            f"{race_date}_{race_type}" if race_date and race_type is not None else None
        )

    def links(self) -> list[dict]:
        if self.kind == "race":
            return []
        is_event = self.kind == "event"
        labels = [
            "".join(map(str.strip, node.pieces()))
            for node in self.root.find(layout.RACE_LABELS)
        ][::2]
        rows = []
        for link_pos, node in enumerate(
            self.root.find(layout.RACE_LINKS if is_event else layout.EVENT_LINKS)
        ):
            label = labels[link_pos] if is_event and link_pos < len(labels) else None
            rows.append(
                {
                    "page_id": self.id,
                    "link_pos": link_pos,
                    "link_kind": "race" if is_event else "event",
                    "href": node.attributes.get("href"),
                    "label": label,
                    "is_team": label == "Team Parallel",
                }
            )
        return rows

    def dates(self) -> dict:
        nodes = [
            node
            for node in self.root.find(layout.EVENT_DATES)
            if "data-date" in node.attributes
        ]
        raw_dates = [node.attributes["data-date"] for node in nodes]
        valid_dates = [
            date.fromisoformat(text)
            for text in raw_dates
            if str(_parse_date(text, "%Y-%m-%d")) == text
        ]
        return {
            "dates": valid_dates,
            "end_date": max(valid_dates, default=None),
            "n_invalid": len(raw_dates) - len(valid_dates),
        }

    def technical(self) -> list[dict]:
        rows = []
        for section_no, section in list(
            enumerate(self.root.find(layout.TECHNICAL_SECTIONS))
        )[1:-1]:
            for row_no, row in enumerate(section.find(layout.TECHNICAL_ROWS), 1):
                cells = {
                    name: row.text(selector, "pieces")
                    for name, selector in layout.TECHNICAL_CELLS.items()
                }
                if cells["key"] is not None:
                    rows.append(
                        {
                            "page_id": self.id,
                            "section_no": section_no,
                            "row_no": row_no,
                            "field": cells["key"],
                            "value": cells[
                                (
                                    "race_value"
                                    if cells["key"] in layout.RACE_FIELDS.values()
                                    else "run_value"
                                )
                            ],
                            "nation": (
                                cells["nation"]
                                if cells["key"] == "Course Setter"
                                else None
                            ),
                        }
                    )
        return rows

    def course(self) -> dict:
        values = {}
        for row in self.technical():
            name = row["field"].lower().replace(" ", "_")
            if row["field"] in layout.RACE_FIELDS.values():
                values[name] = row["value"]
            elif row["field"] in layout.RUN_FIELDS.values():
                values[f"{name}_{row['section_no']}"] = row["value"]
                values[f"{name}_{row['section_no']}_nation"] = row["nation"]
        return {name: values.get(name) for name in schemas.COURSE_COLUMNS}

    def lines(self) -> list[dict]:
        rows = []
        for row_pos, line in enumerate(self.root.find(layout.RESULT_LINES)[1:], 1):
            cells = {
                name: line.text(selector)
                for name, selector in layout.RESULT_CELLS.items()
            }
            present = [name for name in layout.NAME_CELLS if cells[name] is not None]
            usable = [
                name for name in present if (name == "new") == (self.season >= 2025)
            ]
            selector = usable[0] if usable else "other_layout" if present else "none"
            rows.append(
                cells
                | {
                    "row_pos": row_pos,
                    "name": cells.get(selector),
                    "selector": selector,
                }
            )
        return rows

    def raw_rows(self, source_id: str | None = None) -> list[dict]:
        page_fields = (
            self.header | self.course() | {"page_id": self.id, "source_id": source_id}
        )
        return [line | page_fields for line in self.lines() or [{"row_pos": 1}]]


class ReferenceCrawler:
    """A sequential crawler that follows links through a list of saved pages."""

    def __init__(self, rows: list[dict]):
        self.pages = [ParsedPage(row) for row in rows]
        self.current = {
            page.url: page for page in sorted(self.pages, key=lambda page: page.age)
        }

    def of_kind(self, kind: str, current: bool = False) -> list[ParsedPage]:
        return [
            page
            for page in (self.current.values() if current else self.pages)
            if page.kind == kind
        ]

    def events_since(self, watermark: date | None) -> list[ParsedPage]:
        events = self.of_kind("event", current=True)
        return [
            page
            for page in events
            if (page.dates()["end_date"] or date.max) >= (watermark or date.min)
        ]

    def walk(self, watermark: date | None = None) -> list[dict]:
        event_urls = {
            link["href"]
            for page in self.of_kind("calendar", current=True)
            for link in page.links()
        }
        links = [
            link
            for page in self.events_since(watermark)
            if page.url in event_urls
            for link in page.links()
        ]
        rows = []
        for url in {link["href"] for link in links} - {None}:
            inbound_links = [link for link in links if link["href"] == url]
            page = (
                self.current[url]
                if url in self.current and self.current[url].kind == "race"
                else None
            )
            if all(link["is_team"] for link in inbound_links):
                status = "team"
            else:
                status = (
                    "missing"
                    if not page
                    else "cancelled" if page.cancelled else "taken"
                )
            n_events = len({link["page_id"] for link in inbound_links})
            rows.append(
                {
                    "race_url": url,
                    "page_id": page and page.id,
                    "status": status,
                    "n_events": n_events,
                }
            )
        return rows

    def claims(self, watermark: date | None = None) -> dict[str, list[ParsedPage]]:
        """Group the race pages with status ``taken`` by ``source_id``, oldest first."""
        pages_by_source_id = {}
        taken_pages = [
            self.current[row["race_url"]]
            for row in self.walk(watermark)
            if row["status"] == "taken"
        ]
        for page in sorted(taken_pages, key=lambda page: page.age):
            if page.source_id:
                pages_by_source_id.setdefault(page.source_id, []).append(page)
        return pages_by_source_id

    def crawl(self, watermark: date | None = None) -> list[dict]:
        return [
            row
            for source_id, pages in self.claims(watermark).items()
            for row in pages[-1].raw_rows(source_id)
        ]

    def by_url(self) -> list[dict]:
        pages = [
            page for page in self.of_kind("race", current=True) if not page.cancelled
        ]
        return [row for page in pages for row in page.raw_rows(page.url)]
