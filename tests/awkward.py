"""Generate a small synthetic dataset full of edge cases that are rare in real data.

Timestamps lie on a coarse grid, so they tie with each other and with opening and closing hours. One hot key
holds a third of the rows, one row is duplicated many times, and every nullable column contains nulls.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from netclock.definitions import MILESTONES
from netclock.sources.inputs import TABLE_SCHEMAS
from netclock.sources.schemas import EVENT_LOG_SCHEMA
from tests.building import write_table

# Dates around both European daylight saving transitions and the cutoff dates used by the plans.
_ANCHOR_DATES = [
    date(2023, 3, 25),
    date(2023, 10, 28),
    date(2023, 12, 31),
    date(2024, 1, 15),
    date(2024, 1, 31),
]
_DAYS = [
    anchor + timedelta(days=offset) for anchor in _ANCHOR_DATES for offset in range(3)
]
_PROCESS_IDS = [
    "",
    " P1",
    "p1",
    "Größe",
    "🙂" * 10,
    "P000000001 ",
    *(f"P{number}" for number in range(30)),
]
_SITES = ["north", "south", "closed", "elsewhere", "", None]
_HOT_TIMESTAMP = datetime(2023, 10, 29, 2)
_MILESTONE_CODES = [(milestone.content, milestone.status) for milestone in MILESTONES]
_EVENT_CODES = [
    *_MILESTONE_CODES,
    *[("ACTION_1", "BLOCK"), ("ACTION_6", "BLOCK")] * 7,
    *[
        ("ACTION_1", status)
        for status in ("", " BLOCK", "block", "BLOCKED", "STATUS_0", None)
    ],
    ("action_2 ", "STATUS_1"),
    (None, "STATUS_6"),
]


class _RandomDataGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.05 else value

    def process(self) -> str | None:
        return self.or_null(
            "HOT" if self.random() < 1 / 3 else self.choice(_PROCESS_IDS)
        )

    def time(self, process_id: str | None = None) -> datetime | None:
        if self.random() < 0.01:
            return self.choice([datetime(1970, 1, 1), datetime(2099, 12, 31)])
        start_index = (
            _PROCESS_IDS.index(process_id) % len(_DAYS)
            if process_id in _PROCESS_IDS
            else None
        )
        day = self.choice(
            _DAYS if start_index is None else _DAYS[start_index : start_index + 3]
        )
        jitter_micros = self.choice([0] * 6 + [-1, 1, 30_000_000, 1_234_567_890])
        return self.or_null(
            datetime(day.year, day.month, day.day, self.randrange(0, 24, 2))
            + timedelta(0, 0, jitter_micros)
        )

    def period(self) -> tuple:
        process_id = self.process()
        bounds = [self.time(process_id), self.time(process_id)]
        if all(bounds) and self.random() < 0.9:
            short_bounds = [
                bounds[0],
                bounds[0] + timedelta(hours=self.choice([0, 1, 2, 4, 24])),
            ]
            bounds = short_bounds if self.random() < 0.75 else sorted(bounds)
        return process_id, *bounds

    def event(self) -> tuple:
        process_id = self.process()
        return (
            process_id,
            self.time(process_id),
            *self.choice(_EVENT_CODES),
            self.time(process_id),
            self.time(process_id),
        )

    def hours(self) -> tuple[int, int]:
        if self.random() < 0.15:
            return self.choice([(22, 6), (9, 9), (-1, 5), (20, 25), (900, 1700)])
        opening_hour = self.randrange(0, 24, 2)
        return opening_hour, min(opening_hour + self.choice([1, 2, 4, 6, 10]), 24)

    def calendar(self) -> list[tuple]:
        return [
            (day, *self.hours())
            for day in _DAYS[1:-1]
            for _ in range(self.choice([0, 2, 4, 6]))
        ]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write edge-case data for every input table and return the directory path."""
    rng = _RandomDataGenerator(seed)
    event_log = _generate_event_log(rng)
    duplicate_intervals = [
        ("HOT", _HOT_TIMESTAMP, _HOT_TIMESTAMP + timedelta(hours=10))
    ] * 15
    boundary_types = ["start", "end"] * 3 + ["End"]
    tables = {
        "process_tracking": event_log,
        "working_calendar": [*rng.calendar(), (_DAYS[-1], 22, 6)],
        "site_calendars": [
            ("closed", _DAYS[3], 9, 9),
            *((site, *row) for site in _SITES[:2] for row in rng.calendar()),
        ],
        "calendar_revisions": [
            (rng.choice(_DAYS), rng.randrange(2), *map(rng.or_null, rng.hours()))
            for _ in range(12)
        ],
        "kpi_rules": [
            (
                rng.choice("abcde"),
                rng.choice(boundary_types),
                *rng.choice(_EVENT_CODES[:8]),
            )
            for _ in range(16)
        ],
        "tracking_feed": _add_row_ids(
            [(*_generate_feed_line(rng), _HOT_TIMESTAMP) for _ in range(80)]
        ),
        "tracking_changes": _changes(rng, event_log),
        "process_spans": _add_row_ids(
            [rng.period() for _ in range(240)] + duplicate_intervals
        ),
        "process_holds": _add_row_ids(
            [rng.period() for _ in range(120)] + duplicate_intervals
        ),
        "system_outages": _add_row_ids([rng.period()[1:] for _ in range(14)]),
        "process_registry": [
            _generate_registry_row(rng, process_id)
            for process_id in ["HOT", "UNSEEN", *_PROCESS_IDS[3:]]
        ],
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write an empty version of every input table and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, [])
    return str(folder)


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_event_log(rng: _RandomDataGenerator) -> list[tuple]:
    event_log = [rng.event() for _ in range(900)]
    # Half of the processes reach their milestones in order, so that their spans are long and contain blocks.
    for process_id in ["HOT", *_PROCESS_IDS[::2]]:
        sorted_events = sorted(
            (row for row in event_log if row[0] == process_id and row[1]),
            key=lambda row: row[1],
        )
        for position, row in enumerate(sorted_events):
            if row[2:4] in _MILESTONE_CODES:
                reached_milestones = _MILESTONE_CODES[
                    : 1 + 6 * position // len(sorted_events)
                ]
                event_log[event_log.index(row)] = (
                    *row[:2],
                    *rng.choice(reached_milestones + reached_milestones[-1:] * 4),
                    *row[4:],
                )
    event_log += (
        rng.choices(event_log, k=60)
        + [("HOT", _HOT_TIMESTAMP, "ACTION_1", "BLOCK", _HOT_TIMESTAMP, _HOT_TIMESTAMP)]
        * 30
    )
    rng.shuffle(event_log)
    return event_log


def _changes(rng: _RandomDataGenerator, event_log: list[tuple]) -> list[tuple]:
    events = rng.choices(event_log[:80], k=150) + [rng.event() for _ in range(30)]
    changes = _add_row_ids(
        [
            (
                rng.or_null(rng.choice("IUDDx")),
                *row[:3],
                rng.choice(_EVENT_CODES)[1],
                rng.time("P1"),
            )
            for row in events
        ]
    )
    return changes + changes[:10]


def _generate_registry_row(rng: _RandomDataGenerator, process_id: str) -> tuple:
    attributes = (
        rng.choice(_SITES),
        rng.or_null(rng.choice("xy")),
        rng.choice(["web", None]),
    )
    return process_id, *attributes, rng.choice(_PROCESS_IDS + [None] * 4)


def _generate_feed_line(rng: _RandomDataGenerator) -> tuple[str, str | None]:
    values = [None if value is None else str(value) for value in rng.event()]
    if rng.random() < 0.3:
        values[rng.randrange(6)] = rng.choice(
            ["x" * 51, "2023-02-29 10:00:00", 'say "hi"']
        )
    lines = {
        "csv": ",".join(value or "" for value in values),
        "json": json.dumps(dict(zip(EVENT_LOG_SCHEMA.names, values))),
    }
    line_format = rng.choice(list(lines))
    return line_format, rng.or_null(lines[line_format][: rng.choice([None] * 9 + [40])])
