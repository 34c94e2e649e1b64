"""Edge-case tests for the column expression helpers."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from netclock.functions import keys, time
from netclock.functions.sql import quoted
from netclock.sources.inputs import create_single_row_df


def test_quoted_round_trips_special_characters(spark):
    values = ["", "it's", "back\\slash\\", "${spark.app.name}", "100%_", "Größe\n"]
    assert list(create_single_row_df(spark, *map(quoted, values)).first()) == values


def test_durations_are_exact_across_full_timestamp_range(any_spark):
    min_ts = time.instant(datetime.min)
    max_ts = time.instant(datetime.max)
    micros = time.micros_between(min_ts, max_ts)
    row = create_single_row_df(
        any_spark,
        micros,
        time.to_seconds(max_ts - min_ts),
        time.add_micros(min_ts, micros) == max_ts,
    ).first()
    expected = (datetime.max - datetime.min) // timedelta(microseconds=1)
    assert row == (expected, Decimal(expected) / 10**6, True)


def test_to_minutes_rounds_half_up(spark):
    minutes_df = create_single_row_df(
        spark,
        *map(time.to_minutes, ["29999999", "30000000", "150000000", "bigint(null)"]),
    )
    assert minutes_df.first() == (0, 1, 3, None)


def test_hour_key_round_trips_in_dst_gap(strained):
    key = keys.hour_key(time.instant(datetime(2023, 3, 26, 2, 30)))
    assert create_single_row_df(strained, key, keys.parse_hour_key(key)).first() == (
        "2023032602",
        datetime(2023, 3, 26, 2),
    )
