"""DuckDB reference queries for the final output of the streaming plans, computed over the full tables."""

from __future__ import annotations

from netclock.plans.common_sql import HISTORY, KPIS_ON_RUN_DATE, RANGES, kpi_ctes_as_of
from netclock.plans.loads_sql import PROCESS_KPI_FACT
from netclock.plans.upkeep_sql import JUDGED_MESSAGES

STREAM_INGEST_EVENT_LOG = JUDGED_MESSAGES

STREAM_KPI_FACT = PROCESS_KPI_FACT

STREAM_PROCESS_STATE = f"""
with {HISTORY}
select process_id, event_datetime as last_event_at, process_status as last_status, t0, t1, t2, t3, t4, t5, row_count
from ordered join milestones using (process_id)
join (select process_id, count(event_datetime) as row_count from process_tracking group by all) using (process_id)
where next_at is null"""

STREAM_BLOCKED_INTERVALS = f"with {HISTORY} from blocks"

STREAM_HOURLY_ACTIVITY = f"""
with {RANGES}
select hour_start, exists (from ranges where range_start <= hour_start and hour_start < range_end) as is_working,
       count(*) as event_count, count(*) filter (process_status = 'BLOCK') as block_events
from (select distinct process_id, event_datetime, content, process_status,
                      date_trunc('hour', event_datetime) as hour_start
      from process_tracking where process_id is not null and event_datetime is not null)
group by hour_start"""

STREAM_TARGET_ALERTS = f"""
with {KPIS_ON_RUN_DATE} select process_id, kpi_name, net_minutes, is_open from so_far where net_minutes > target"""

_CHECK_TIMES = [
    f"timestamp '{day}'"
    for day in ("2024-01-01", "2024-01-16", "2024-02-01", "2024-02-08")
]
_ACTIVE_ALERTS = " union all ".join(
    f"""(with {kpi_ctes_as_of(check_time, f"(from process_tracking where insert_date is null or insert_date < {check_time})")}
         select {check_no} as check_no, process_id, kpi_name, net_minutes, is_open
         from so_far where net_minutes > target)"""
    for check_no, check_time in enumerate(_CHECK_TIMES, 1)
)

STREAM_TARGET_ALERTS_ADVANCING = f"""
with standing as ({_ACTIVE_ALERTS})
select [{", ".join(_CHECK_TIMES)}][check_no] as checked_at, process_id, kpi_name,
       case when was_open is null then 'raised' when is_open is null then 'withdrawn'
            when was_open > is_open then 'closed' end as alert_change, net_minutes, is_open
from standing
full join (select check_no + 1 as check_no, process_id, kpi_name, is_open as was_open from standing)
    using (check_no, process_id, kpi_name)
where checked_at is not null and alert_change is not null"""

STREAM_EVENTS_IN_HOLDS = """
select hold_id, process_id, event_datetime, content, process_status
from process_tracking join process_holds using (process_id)
where start_blocking <= event_datetime and event_datetime < end_blocking and process_status is distinct from 'BLOCK'"""
