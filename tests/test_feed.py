"""Tests for parsing and ingesting the text feed. The invalid lines are synthetic test data."""

from __future__ import annotations

from datetime import datetime

import pytest

from netclock.jobs.ingest import ingest_csv_lines
from netclock.sources.feed import parse_csv_lines, parse_json_lines
from netclock.sources.schemas import EVENT_LOG_SCHEMA, FEED_SCHEMA
from netclock.sources.tables import AppendOnlyTable
from tests.building import collect_sorted_rows, table

INVALID_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "0000-01-01 00:00:00",
    "2023-05-04 24:00:00",
    "2023-05-04 23:59:60",
    "2023-05-04T09:30:00",
    "2023-05-04 09:30:00.",
    "2023-05-04 09:30:00.1234567",
    "2023-05-04 09:30:00Z",
    " 2023-05-04 09:30:00",
    "2023-5-4 09:30:00",
    "2023-05-04",
    "２０２３-05-04 09:30:00",
]

# Maps each line to its expected rejection reason or, for valid lines, its leading column values.
CSV_LINES = {
    "p,2023-05-04 09:30:00.25,a,s,,": (
        "p",
        datetime(2023, 5, 4, 9, 30, 0, 250_000),
        "a",
        "s",
        None,
        None,
    ),
    '"p,1","","say ""hi""", s ,,': ("p,1", None, 'say "hi"', " s "),
    '"""",2023-03-26 02:30:00,\\,,,': ('"', datetime(2023, 3, 26, 2, 30), "\\"),
    ",,,,,": (None,) * 6,
    "🙂" * 50 + ",,,,,": ("🙂" * 50,),
    "🙂" * 51 + ",,,,,": "too_long",
    'p,,"' + 'x""' * 100_000 + '",,,': "too_long",
    "x" * 51 + ",,,,,soon": "bad_time",
    ",".join(EVENT_LOG_SCHEMA.names): "header",
    ",".join(f'"{name}"' for name in EVENT_LOG_SCHEMA.names): "header",
    **{f"p,{timestamp},a,s,,": "bad_time" for timestamp in INVALID_TIMESTAMPS},
    **dict.fromkeys([None, "", ",,,,", ",,,,,,", "p;;;;;"], "malformed"),
    **dict.fromkeys(['p"q,,,,,', '"p"q,,,,,', ' "p",,,,,', '"p,,,,,'], "malformed"),
}

JSON_LINES = {
    '{"content": "", "process_id": "\\u00e9"}': ("é", None, "", None),
    '{"event_datetime": "2023-05-04 09:30:00", "content": null}': (
        None,
        datetime(2023, 5, 4, 9, 30),
        None,
    ),
    ' {"Process_Id": "p", "error": 1, "meta": {"content": "x"}, "meta": [1e3, null]}\t': (
        None,
    )
    * 6,
    "{}": (None,) * 6,
    '{"update_date": ""}': "bad_time",
    '{"content": "' + "x" * 51 + '"}': "too_long",
    **{
        f'{{"insert_date": "{timestamp}"}}': "bad_time"
        for timestamp in INVALID_TIMESTAMPS
    },
    **dict.fromkeys(
        [None, "", " ", "null", "1", '""', '"x"', "[]", "[{}]", "{", '{"content": "a'],
        "malformed",
    ),
    **dict.fromkeys(
        ["{}{}", "{},{}", "{} x", "{},", "{}]}", "{},{}]}", "{} // note"], "malformed"
    ),
    '{"process_id":"a"}],"items":[{"process_id":"b"}': "malformed",
    **dict.fromkeys(
        ['],"items":[{"process_id":"b"}', '{}],"items":[{},{}', '{},{}],"x":[{}'],
        "malformed",
    ),
    **dict.fromkeys(
        ["{'a': 1}", "{a: 1}", '{"a": 1,}', '{"a": NaN}', '{"a": 01}', '{"a": "\\q"}'],
        "malformed",
    ),
    **dict.fromkeys(
        ['{"content": "\\q"}', '{"content": "a\tb"}', '{"a": {"b": tru}}'], "malformed"
    ),
}


def create_feed_df(spark, line_format, lines):
    return table(
        spark,
        FEED_SCHEMA,
        [(line_id, line_format, line) for line_id, line in enumerate(lines)],
    )


@pytest.mark.parametrize(
    ("line_format", "parse", "cases"),
    [("csv", parse_csv_lines, CSV_LINES), ("json", parse_json_lines, JSON_LINES)],
)
def test_parser_returns_expected_verdict_and_values(
    any_spark, line_format, parse, cases
):
    feed_df = create_feed_df(any_spark, line_format, cases).union(
        create_feed_df(any_spark, "xml", ["{}"])
    )
    parsed_rows = collect_sorted_rows(
        parse(feed_df), "line_id", "verdict", *EVENT_LOG_SCHEMA.names
    )
    for (_, verdict, *values), (line, expected) in zip(
        parsed_rows, cases.items(), strict=True
    ):
        if isinstance(expected, str):
            assert (verdict, values) == (expected, [None] * 6), line
        else:
            assert (verdict, *values[: len(expected)]) == ("ok", *expected), line


def test_rerun_ingests_only_new_lines_and_keeps_duplicate_text(spark, tmp_path):
    lines = ["p,,,,,", "broken", "p,,,,,", "q,,,,,"]
    for line_count in (2, 2, 4):
        tables = ingest_csv_lines(
            create_feed_df(spark, "csv", lines[:line_count]), str(tmp_path)
        )
    assert collect_sorted_rows(tables.log.read(), "line_id", "process_id") == [
        (0, "p"),
        (2, "p"),
        (3, "q"),
    ]
    assert collect_sorted_rows(
        tables.quarantine.read(), "line_id", "line_text", "verdict"
    ) == [(1, "broken", "malformed")]


def test_rerun_completes_partially_committed_load(spark, tmp_path, monkeypatch):
    feed_df = create_feed_df(spark, "csv", ["p,,,,,", "broken"])
    with monkeypatch.context() as patch:
        # Skip the quarantine write to simulate a crash between the renames that commit the two tables.
        patch.setattr(
            AppendOnlyTable, "has", lambda self, load_id: "verdict" in self.schema.names
        )
        assert ingest_csv_lines(feed_df, str(tmp_path)).outcomes().count() == 1
    outcomes_df = ingest_csv_lines(feed_df, str(tmp_path)).outcomes()
    assert collect_sorted_rows(outcomes_df, "line_id", "verdict") == [
        (0, "ok"),
        (1, "malformed"),
    ]
