"""DuckDB reference queries for the extract plans."""

from __future__ import annotations

from netclock.plans.common_sql import HISTORY, HOLDS, RUN_DATE, micros_between


def _micros_to_seconds(micros: str) -> str:
    return f"(({micros}) * 0.000001)::decimal(20, 6)"


def _count_rows_by(period: str) -> str:
    return f"select {period}, count(*) as row_count from process_tracking group by 1"


_HOLD_DURATION_US = micros_between("start_blocking", "end_blocking")
_HOLD_TOTALS = f"""{HOLDS},
totals as (select process_id, count(*) as hold_count, sum({_micros_to_seconds(_HOLD_DURATION_US)}) as held_seconds from holds group by 1)"""

SCAN_EVENT_LOG = "from process_tracking"

SCAN_CALENDAR = "from working_calendar"

DISTINCT_EVENTS = "select distinct process_id, event_datetime, content, process_status from process_tracking"

LABELLED_MILESTONE_EVENTS = """
select process_id, event_datetime, content, process_status, milestone_no
from process_tracking
join (values ('ACTION_2', 'STATUS_1', 0), ('ACTION_2', 'STATUS_2', 1), ('ACTION_2', 'STATUS_3', 2),
             ('ACTION_2', 'STATUS_4', 3), ('ACTION_3', 'STATUS_5', 4), ('ACTION_4', 'STATUS_6', 5)
     ) rules (content, process_status, milestone_no) using (content, process_status)
where process_id is not null and event_datetime is not null"""

MILESTONE_HOURS = f"""
with {HISTORY} select *, {", ".join(f"hour(t{n})::int as t{n}_hour" for n in range(6))} from milestones"""

MISSING_MILESTONES = f"""
with {HISTORY}
select process_id, string_agg(milestone, ',' order by milestone) as missing
from milestones unpivot include nulls (reached_at for milestone in (t0, t1, t2, t3, t4, t5))
where reached_at is null group by process_id"""

DATED_MILESTONES = f"with {HISTORY} select *, {RUN_DATE} as insert_date from milestones"

SPAN_KINDS = f"""
with {HISTORY}
select process_id, kpi_name, case when span_end < span_start then 'reversed'
                                  when span_end::date = span_start::date then 'same_day'
                                  when span_end::date > span_start::date then 'several_days' end as span_kind
from spans"""

SPAN_LENGTHS = f"select span_id, {micros_between('span_start', 'span_end')} as elapsed_us from process_spans"

SPAN_MINUTES = f"""
select span_id, (elapsed_us + 30000000) // 60000000 as elapsed_minutes from ({SPAN_LENGTHS}) where elapsed_us >= 0"""

LASTING_HOLDS = f"with {HOLDS} from holds"

HOLD_REVIEWS = f"""
with {HOLDS}
select hold_id, start_blocking + interval 2 days as review_at, end_blocking > review_at as is_overdue,
       {_micros_to_seconds(f"greatest({micros_between('review_at', 'end_blocking')}, 0)")} as overdue_seconds
from holds"""

HOLD_SHARES = f"""
with {HOLDS}
select hold_id, process_id, {_HOLD_DURATION_US} / sum({_HOLD_DURATION_US}) over (partition by process_id) as held_share from holds"""

REGISTERED_HOLD_TOTALS = f"""
with {_HOLD_TOTALS}
select process_id, coalesce(hold_count, 0) as hold_count, coalesce(held_seconds, 0) as held_seconds
from process_registry left join totals using (process_id)"""

MILESTONES_WITH_HOLDS = f"with {HISTORY}, {_HOLD_TOTALS} from milestones left join totals using (process_id)"

ARRIVAL_DELAYS = f"""
select process_id, event_datetime, {_micros_to_seconds(micros_between("event_datetime", "insert_date"))} as delay_seconds
from process_tracking"""

ROWS_PER_DAY = _count_rows_by("event_datetime::date as day_id")

ROWS_PER_DAY_KEY = _count_rows_by("strftime(event_datetime, '%Y%m%d') as day_key")

ROWS_PER_HOUR_OF_DAY = _count_rows_by("hour(event_datetime)::int as hour_of_day")

ROWS_PER_HOUR_LABEL = _count_rows_by("strftime(event_datetime, '%H') as hour_label")

ROWS_PER_HOUR_KEY = _count_rows_by("strftime(event_datetime, '%Y%m%d%H') as hour_key")

HOUR_KEY_STARTS = """
select strftime(event_datetime, '%Y%m%d%H') as hour_key, count(*) as row_count,
       date_trunc('hour', event_datetime) as hour_start
from process_tracking group by all"""
