"""DuckDB SQL reference queries for the maintenance plans that have deterministic results."""

from __future__ import annotations

from netclock.plans.common_sql import HISTORY, RANGES

_TEXTS = ("process_id", "content", "process_status")
_TIMES = ("event_datetime", "update_date", "insert_date")
_COLUMNS = [
    "process_id",
    "event_datetime",
    "content",
    "process_status",
    "update_date",
    "insert_date",
]
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _validated_lines_query(source_query: str) -> str:
    """Build a query that returns the validation verdict and typed values of each parsed line.

    ``source_query`` must provide ``line_id``, ``is_whole``, ``is_header`` and a struct ``f`` of string fields.
    """
    invalid_timestamp = " or ".join(
        f"f.{name} is not null and not (regexp_full_match(f.{name}, '{_TIMESTAMP_PATTERN}') and f.{name} >= '0001'"
        f" and try_cast(f.{name} as timestamp) is not null)"
        for name in _TIMES
    )
    too_long = " or ".join(f"length(f.{name}) > 50" for name in _TEXTS)
    typed_columns = ", ".join(
        f"if(verdict = 'ok', try_cast(f.{name} as {'timestamp' if name in _TIMES else 'varchar'}), null) as {name}"
        for name in _COLUMNS
    )
    return f"""
select line_id, case when is_whole is not true then 'malformed' when is_header then 'header'
                     when {invalid_timestamp} then 'bad_time' when {too_long} then 'too_long' else 'ok' end as verdict, {typed_columns}
from ({source_query})"""


def _unquote(field: str) -> str:
    return f"""nullif(if({field} like '"%', replace({field}[2:-2], '""', '"'), {field}), '')"""


def _normalize_text(column: str) -> str:
    return f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def _needs_normalization(column: str, pattern: str) -> str:
    return f"not regexp_full_match({column}, '{pattern}') and regexp_full_match({_normalize_text(column)}, '{pattern}')"


INGEST_EVENT_LOG = _validated_lines_query(f"""
    select line_id, is_whole,
           struct_pack({", ".join(f"{name} := {_unquote(f'raw.{name}')}" for name in _COLUMNS)}) as f,
           {" and ".join(f"{_unquote(f'raw.{name}')} = '{name}'" for name in _COLUMNS)} as is_header
    from (select line_id, regexp_full_match(line_text, '{",".join([_CSV_FIELD_PATTERN] * 6)}') as is_whole,
                 regexp_extract(line_text, '^{",".join([_CSV_FIELD_PATTERN] * 6)}$', {_COLUMNS}) as raw
          from tracking_feed where line_format = 'csv')""")

_JSON_FIELDS_SQL = ", ".join(
    f"{name} := json_extract_string(message, '{name}')" for name in _COLUMNS
)

JUDGED_MESSAGES = _validated_lines_query(f"""
    select line_id, json_type(message) = 'OBJECT' as is_whole, false as is_header, struct_pack({_JSON_FIELDS_SQL}) as f
    from (select line_id, if(json_valid(line_text), line_text, null) as message
          from tracking_feed where line_format = 'json')""")

_QUALITY_CHECKS = {
    "null_id": "process_id is null",
    "null_time": "event_datetime is null",
    "null_content": "content is null",
    "null_status": "process_status is null",
    "padded_id": "process_id = '' or process_id like ' %' or process_id like '% '",
    "long_id": "length(process_id) > 10",
    "outside_calendar": "event_datetime::date not between (select min(day_id) from working_calendar)"
    " and (select max(day_id) from working_calendar)",
    "future_time": "event_datetime > insert_date",
    "misspelt_status": _needs_normalization("process_status", "BLOCK|STATUS_[1-6]"),
    "misspelt_content": _needs_normalization("content", "ACTION_[2-4]"),
    "repeated_row": "copy_no > 1",
    "tied_time": "statuses > 1 and process_id is not null and event_datetime is not null"
    " and process_status is not null",
}

VALIDATE_EVENT_LOG = f"""
with log as (
    select *, row_number() over (partition by {", ".join(_COLUMNS)}) as copy_no,
           count(distinct process_status) over (partition by process_id, event_datetime) as statuses
    from process_tracking
)""" + " union all ".join(
    f"\nselect '{name}' as check_name, count(*) as bad_rows, count(distinct process_id) as bad_processes"
    f" from log where {failure_condition}"
    for name, failure_condition in _QUALITY_CHECKS.items()
)

VALIDATE_CALENDAR = """
with periods as (
    select site, day_id, valid_range_start_id, valid_range_end, count(*) as copies,
           case when least(valid_range_start_id, valid_range_end) < 0
                  or greatest(valid_range_start_id, valid_range_end) > 24 then 'bad_hour'
                when valid_range_end <= valid_range_start_id then 'not_forward' end as fault
    from (from site_calendars union all by name from working_calendar) group by all
)
select * exclude (fault), coalesce(fault, if(exists (
    from periods o
    where o.fault is null and o.site is not distinct from p.site and o.day_id = p.day_id
      and o.valid_range_start_id < p.valid_range_end and p.valid_range_start_id < o.valid_range_end
      and (o.valid_range_start_id != p.valid_range_start_id or o.valid_range_end != p.valid_range_end)
), 'overlap', 'ok')) as verdict
from periods p"""

MERGE_LOG_CHANGES = """
with final as (
    from tracking_changes
    where change_type in ('I', 'U', 'D')
      and process_id is not null and event_datetime is not null and content is not null
    qualify row_number() over (partition by process_id, event_datetime, content
                               order by changed_at desc nulls last, change_id desc) = 1
)
from process_tracking anti join final using (process_id, event_datetime, content)
union all
select f.process_id, f.event_datetime, f.content, f.process_status, f.changed_at,
       if(l.process_id is null, f.changed_at, l.insert_date)
from final f left join process_tracking l using (process_id, event_datetime, content) where f.change_type != 'D'"""

REPAIR_EVENT_LOG = f"""
with registered as (
    select {_normalize_text("process_id")} as plain, min(process_id) as registered_id
    from process_registry group by plain having count(*) = 1
),
flagged as (
    select *, coalesce(registered_id != process_id, false) as id_repaired,
           coalesce(insert_date is not null and event_datetime is null or event_datetime > insert_date
                    or event_datetime = '1970-01-01' and event_datetime != insert_date, false) as time_repaired,
           coalesce({_QUALITY_CHECKS["misspelt_content"]}, false) as content_repaired,
           coalesce({_QUALITY_CHECKS["misspelt_status"]}, false) as status_repaired
    from process_tracking left join registered on plain = {_normalize_text("process_id")}
)
select * exclude (plain, registered_id) replace (
    if(id_repaired, registered_id, process_id) as process_id,
    if(time_repaired, insert_date, event_datetime) as event_datetime,
    if(content_repaired, {_normalize_text("content")}, content) as content,
    if(status_repaired, {_normalize_text("process_status")}, process_status) as process_status
) from flagged"""

# Covers only the columns of ``infer_working_calendar`` that are computed directly rather than inferred.
HOURLY_ACTIVITY = f"""
with {RANGES}
select hour_start, count(distinct process_id) as process_count,
       exists (from ranges where range_start <= hour_start and hour_start < range_end) as in_calendar
from range(timestamp '2023-01-02', timestamp '2024-02-01', interval 1 hour) hours(hour_start)
left join process_tracking on date_trunc('hour', event_datetime) = hour_start group by hour_start"""

DEDUPE_EVENT_LOG = """
select process_id, event_datetime, content, process_status,
       max(update_date) as update_date, min(insert_date) as insert_date, count(*) as copies
from process_tracking group by all"""

ARCHIVE_FINISHED_PROCESSES = """
with finished as (
    select process_id, date_trunc('month', min(event_datetime)
                                  filter (content = 'ACTION_4' and process_status = 'STATUS_6')) as done
    from process_tracking group by process_id having done is not null and max(event_datetime) < '2023-10-01'
)
select 'archive' as store, done::date as done_month, count(distinct process_id) as process_count, count(*) as row_count
from process_tracking join finished using (process_id) group by done
union all
select 'live', null, count(distinct process_id), count(*) from process_tracking anti join finished using (process_id)"""

LATE_ARRIVAL_PROFILE = """
select insert_date::date as load_day, count(*) as row_count,
       count(*) filter (insert_date > event_datetime + interval 24 hours) as late_rows,
       max(epoch_us(insert_date) - epoch_us(event_datetime)) as max_delay_us,
       count(process_id) filter (is_overtaken) as out_of_order_rows,
       count(distinct process_id) filter (is_overtaken) as disturbed_processes
from (select *, event_datetime < max(event_datetime) over (partition by process_id order by insert_date
                                     range between unbounded preceding and current row exclude group) as is_overtaken
      from process_tracking where event_datetime is not null and insert_date is not null)
group by load_day"""

KPI_SETTLING_PROFILE = f"""
with {HISTORY},
first_arrivals as (
    from process_tracking qualify 1 = row_number() over (
        partition by process_id, event_datetime, content, process_status order by insert_date nulls first)
),
settled as (
    select kpi_name, greatest(max(insert_date)::date - span_end::date, 0)::int as days_to_settle
    from spans join first_arrivals using (process_id)
    where event_datetime between span_start and span_end group by process_id, kpi_name, span_end
)
select kpi_name, days_to_settle, count(*) as span_count, max(share) as settled_share
from (select *, cume_dist() over (partition by kpi_name order by days_to_settle) as share from settled) group by all"""

APPROX_HEAVY_PROCESSES = """
select process_id, count(*) as estimated_rows, (sum(count(*)) over ())::bigint as total_rows
from process_tracking where process_id is not null group by process_id qualify estimated_rows * 200 >= total_rows"""
