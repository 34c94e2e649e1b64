"""The working clock: a clock that runs only while the calendar is open.

Its *reading* at an instant is the working microseconds since the calendar began, so the working
time in any period is the difference of two readings. That replaces a range join against the
calendar with one lookup per instant, and a span of years costs the same as a span of minutes.

Calendars open and close on whole hours, so a day is a 24-bit mask with one bit per open hour.
Lookup tables grow with the open days and the calendars, never with the events, and the windows that
build them see at most 24 rows a day. They are broadcast when their known size allows, and else joined with salt.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netclock.functions.sql import as_column
from netclock.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    add_micros,
    timestamp_at_hour,
    date_literal,
    instant,
    micros_between,
    integer_divide,
)
from netclock.operators.salting import is_broadcast, join_bounded
from netclock.session import SLICE_ROWS_CONF, get_int_conf

# In the table of days, a closure of more than this many days, such as up to a placeholder date, is a single row.
_LONG_CLOSURE_DAYS = 31
_MAX_CLOSURES = 64

# Expressions over an instant's `_offset` from the calendar's first midnight and the row of its day.
_HOUR = f"int(_offset % {MICROS_PER_DAY} div {MICROS_PER_HOUR})"
_IS_OPEN = f"getbit(_open, {_HOUR})"
_WHOLE_HOURS = f"_hours_before + bit_count(_open & (shiftleft(1, {_HOUR}) - 1))"
_READING = (
    f"({_WHOLE_HOURS}) * {MICROS_PER_HOUR} + {_IS_OPEN} * (_offset % {MICROS_PER_HOUR})"
)
_RANGES_OPENED = f"_ranges_before + bit_count(_opening & (shiftleft(2, {_HOUR}) - 1))"


def has_valid_hours() -> Column:
    """Whether a calendar row describes a real period of a day."""
    return F.expr(
        "(day_id is not null and 0 <= valid_range_start_id"
        " and valid_range_start_id < valid_range_end and valid_range_end <= 24) is true"
    )


class WorkingClock:
    """Measures working time by a calendar. Invalid rows are ignored and overlaps count once.

    With ``key``, the table holds one calendar per value of that column, null included, and the rows to
    be measured carry the same column to choose theirs. Making a clock runs one small job, to learn its extent.
    """

    def __init__(self, calendar: DataFrame, key: str | None = None):
        self.keys: tuple[str, ...] = (key,) if key else ()
        rows = calendar.filter(has_valid_hours())
        first_day, last_day, row_count, calendars = rows.agg(
            F.min("day_id"),
            F.max("day_id"),
            F.count("*"),
            F.count_distinct(key) + 1 if key else F.lit(1),
        ).first()
        # A calendar counted as small becomes a lookup table without any shuffle.
        self._rows = (
            rows.coalesce(1)
            if row_count <= get_int_conf(calendar.sparkSession, SLICE_ROWS_CONF)
            else rows
        )
        self.first_day: date | None = first_day
        self.last_day: date | None = last_day
        self._origin = first_day or date(1970, 1, 1)
        extent = (last_day - first_day).days + 1 if first_day else 0
        self._closures = (
            self._long_closures() if extent * calendars > 4 * row_count + 366 else []
        )
        self._day_count = extent - sum(skipped for _, skipped in self._closures)
        self._day_bound = (self._day_count + 2) * calendars
        self.hour_bound: int = 24 * min(row_count, self._day_bound)

    @property
    def is_broadcast(self) -> bool:
        """Whether reading the clock leaves the rows where they are."""
        return is_broadcast(self._rows, self._day_bound)

    def join(
        self, rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join a table with at most one row per working hour."""
        return join_bounded(rows, lookup, self.hour_bound, on, how)

    def read(self, rows: DataFrame, **instants: Column | str) -> DataFrame:
        """Add the clock's reading at each instant, under the keyword's name; null for a null instant."""
        return self._look_up(rows, instants, _READING)

    def reading_at(self, time: date) -> int:
        """The reading of a single calendar at one instant."""
        passed = micros_between("range_start", F.least("range_end", instant(time)))
        return self.ranges.filter(passed > 0).agg(F.sum(passed)).first()[0] or 0

    def ranges_opened(self, rows: DataFrame, **instants: Column | str) -> DataFrame:
        """Add the number of ranges that open at or before each instant."""
        return self._look_up(rows, instants, _RANGES_OPENED)

    def ranges_closed(self, rows: DataFrame, **instants: Column | str) -> DataFrame:
        """Add the number of ranges that close at or before each instant."""
        return self._look_up(rows, instants, f"{_RANGES_OPENED} - {_IS_OPEN}")

    def locate(self, rows: DataFrame, time: Column | str) -> DataFrame:
        """Add ``range_start`` and ``range_end`` of the range holding ``time``; null in off hours."""
        hours = self.ranges.selectExpr(
            *self.keys,
            "day_id as _day",
            "explode(sequence(hour(range_start), hour(range_start) + int(range_minutes div 60) - 1)) as _hour",
            "range_start",
            "range_end",
        )
        timed = rows.withColumns({"_day": F.to_date(time), "_hour": F.hour(time)})
        return self._attach(timed, hours, self.hour_bound, "_day", "_hour")

    def describe(
        self, rows: DataFrame, reading: Column | str, /, **columns: str
    ) -> DataFrame:
        """Add ``columns`` of the numbered range in which the working microsecond from ``reading`` passes."""
        hours = self.numbered_ranges.selectExpr(
            *self.keys,
            f"explode(sequence(opening_reading div {MICROS_PER_HOUR}, closing_reading div {MICROS_PER_HOUR} - 1)) as _hour_no",
            *[f"{column} as {name}" for name, column in columns.items()],
        )
        timed = rows.withColumn("_hour_no", integer_divide(reading, MICROS_PER_HOUR))
        return self._attach(timed, hours, self.hour_bound, "_hour_no")

    def first_reached(
        self, rows: DataFrame, reading: Column | str, name: str
    ) -> DataFrame:
        """Add the earliest instant with this positive reading; null if the calendar ends before it."""
        reading = as_column(reading)
        return self.describe(
            rows, reading - 1, _start="range_start", _opening="opening_reading"
        ).select(
            *rows.columns, add_micros("_start", reading - F.col("_opening")).alias(name)
        )

    @cached_property
    def open_days(self) -> DataFrame:
        """One row per open day, with ``open_hours`` and the ``opening_hours`` that begin a range, as masks."""
        open_hours = (
            "bit_or(shiftleft(1, valid_range_end) - shiftleft(1, valid_range_start_id))"
        )
        carried_on = (
            "bit_or(shiftleft(1, valid_range_end) - shiftleft(2, valid_range_start_id))"
        )
        return self._rows.groupBy(*self.keys, "day_id").agg(
            F.expr(f"{open_hours} as open_hours"),
            F.expr(f"{open_hours} - {carried_on} as opening_hours"),
        )

    @cached_property
    def ranges(self) -> DataFrame:
        """The working ranges. Overlapping calendar rows are one range; rows that only touch are not."""
        openings = F.expr(
            "filter(sequence(0, 23), hour -> getbit(opening_hours, hour) = 1)"
        )
        # x ^ (x + 1) has one bit more than x has trailing ones: the opening hour and those that carry on.
        following = "shiftright(open_hours - opening_hours, opening + 1)"
        hours = F.expr(f"bit_count({following} ^ ({following} + 1))")
        return self.open_days.withColumn("opening", F.explode(openings)).select(
            *self.keys,
            "day_id",
            timestamp_at_hour("day_id", F.col("opening")).alias("range_start"),
            timestamp_at_hour("day_id", F.col("opening") + hours).alias("range_end"),
            (hours * 60).alias("range_minutes"),
        )

    @cached_property
    def numbered_ranges(self) -> DataFrame:
        """``ranges`` with a ``range_no`` from 1, their readings, and a ``stretch_no`` shared by ranges that touch."""
        in_order = self._in_order("range_start")
        length = micros_between("range_start", "range_end")
        closing_reading = F.sum(length).over(in_order)
        after_pause = (
            ~F.lag("range_end").over(in_order).eqNullSafe(F.col("range_start"))
        )
        return self.ranges.select(
            "*",
            F.row_number().over(in_order).cast("long").alias("range_no"),
            (closing_reading - length).alias("opening_reading"),
            closing_reading.alias("closing_reading"),
            after_pause.cast("int").alias("stretch_no"),
        ).withColumn("stretch_no", F.sum("stretch_no").over(in_order))

    @cached_property
    def _every_day(self) -> DataFrame:
        """Each day's masks and the hours and ranges before it, closed days and one day on either side included."""
        in_order = self._in_order("day_id")
        day_no = F.expr(
            self._day_no(f"bigint(datediff(day_id, date '{self._origin.isoformat()}'))")
        )
        open_days = self.open_days.withColumns(
            {
                "open_day": day_no,
                "previous_day": F.lag(day_no).over(in_order),
                "next_day": F.lead(day_no).over(in_order),
                "hours_so_far": F.sum(F.bit_count("open_hours")).over(in_order),
                "ranges_so_far": F.sum(F.bit_count("opening_hours")).over(in_order),
            }
        )
        up_to_open_day = f"sequence(coalesce(previous_day + 1, -1), if(next_day is null, {self._day_count}, open_day))"
        return open_days.selectExpr(
            "*", f"explode({up_to_open_day}) as _day_no"
        ).selectExpr(
            *self.keys,
            "_day_no",
            "if(_day_no = open_day, open_hours, 0) as _open",
            "if(_day_no = open_day, opening_hours, 0) as _opening",
            "hours_so_far - if(_day_no <= open_day, bit_count(open_hours), 0) as _hours_before",
            "ranges_so_far - if(_day_no <= open_day, bit_count(opening_hours), 0) as _ranges_before",
        )

    def _long_closures(self) -> list[tuple[int, int]]:
        """The longest times in which no calendar opens: the first closed day, and how many more follow it."""
        days = self._rows.select(
            F.datediff("day_id", date_literal(self._origin)).alias("day")
        ).distinct()
        closures = days.selectExpr(
            "day + 1 as first_closed",
            "lead(day) over (order by day) - day - 2 as skipped",
        )
        return (
            closures.filter(f"skipped >= {_LONG_CLOSURE_DAYS}")
            .orderBy(F.desc("skipped"))
            .take(_MAX_CLOSURES)
        )

    def _day_no(self, day: str) -> str:
        """SQL for the row of ``_every_day`` that describes a day, which is counted from the calendar's first."""
        return " - ".join(
            [
                day,
                *[
                    f"least(greatest({day} - {first}, 0), {more})"
                    for first, more in self._closures
                ],
            ]
        )

    def _look_up(
        self, rows: DataFrame, instants: Mapping[str, Column | str], value: str
    ) -> DataFrame:
        # Instants beyond the calendar look up the closed day on either side of it.
        day_no = self._day_no(f"_offset div {MICROS_PER_DAY}")
        day = {
            "_day_no": F.expr(
                f"if(_offset < 0, -1, least({day_no}, {self._day_count}))"
            ),
            "_offset": F.abs("_offset"),
        }
        found = F.expr(f"if(_offset is null, null, coalesce({value}, 0))")
        for name, time in instants.items():
            timed = rows.withColumn(
                "_offset", micros_between(instant(self._origin), time)
            ).withColumns(day)
            rows = (
                self._attach(timed, self._every_day, self._day_bound, "_day_no")
                .withColumn(name, found)
                .drop("_offset", "_open", "_opening", "_hours_before", "_ranges_before")
            )
        return rows

    def _attach(
        self, rows: DataFrame, lookup: DataFrame, row_bound: int, *on: str
    ) -> DataFrame:
        """Left-join the lookup's rows of the same calendar, and drop the columns ``on`` which they match."""
        renamed = {name: f"_lookup_{name}" for name in (*self.keys, *on)}
        same = " and ".join(
            f"{name} {'=' if name in on else '<=>'} {other}"
            for name, other in renamed.items()
        )
        joined = join_bounded(
            rows, lookup.withColumnsRenamed(renamed), row_bound, F.expr(same), "left"
        )
        return joined.drop(*on, *renamed.values())

    def _in_order(self, column: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(column)
