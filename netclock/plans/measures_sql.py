"""DuckDB reference queries for the KPI measurement plans."""

from __future__ import annotations

from netclock.plans.common_sql import (
    HISTORY,
    HOLDS,
    KPIS,
    KPIS_ON_RUN_DATE,
    RANGES,
    UNBLOCKED_SEGMENTS,
    net_time_query,
    merged,
    micros_between,
    minutes,
    shared,
    working,
)

CALENDAR_RANGES = f"with {RANGES} from ranges"

EXTRACT_MILESTONES = f"with {HISTORY} from milestones"

LOCATE_MILESTONES = f"""
with {RANGES}, {HISTORY}
select m.*, milestone_time::date as day_id, hour(milestone_time)::int as hour_of_day, range_start, range_end
from (unpivot milestones on t0, t1, t2, t3, t4, t5 into name milestone value milestone_time) m
left join ranges on range_start <= milestone_time and milestone_time < range_end"""

JOIN_POINT_IN_RANGE = f"""
with {RANGES}
select process_id, event_datetime, content, process_status, range_start, range_end
from process_tracking left join ranges on range_start <= event_datetime and event_datetime < range_end"""

BLOCKED_INTERVALS = f"""
with {HISTORY}
select * exclude (released_at), start_blocking::date as day_id,
       {micros_between("start_blocking", "end_blocking")} as blocking_us
from blocks"""

SUM_INTERVALS = f"""
with {RANGES}, {HISTORY},
lengths as (
    select process_id, {micros_between("start_blocking", "end_blocking")} as elapsed,
           {working("start_blocking", "end_blocking")} as open_time
    from blocks
)
select process_id, count(elapsed) as block_count,
       (coalesce(sum(elapsed), 0)::bigint * 0.000001)::decimal(20, 6) as blocked_seconds,
       (coalesce(sum(open_time), 0)::bigint * 0.000001)::decimal(20, 6) as working_seconds,
       (blocked_seconds - working_seconds)::decimal(20, 6) as off_hours_seconds,
       {minutes("coalesce(sum(open_time), 0)")} as working_minutes
from milestones left join lengths using (process_id) group by process_id"""

_BLOCK_BOUNDARIES = f"""{HISTORY},
markers as (
    select process_id, boundary, rank() over (partition by process_id, boundary order by event_datetime) as boundary_no,
           event_datetime as marker_time
    from (select *, 'start' as boundary from ordered where process_status = 'BLOCK' and before != 'BLOCK'
          union all select *, 'end' from ordered where process_status = 'BLOCK' and after != 'BLOCK')
)"""

LAG_BLOCK_START = f"""
with {_BLOCK_BOUNDARIES} select process_id, marker_time as start_blocking from markers where boundary = 'start'"""

LEAD_BLOCK_END = f"with {_BLOCK_BOUNDARIES} select process_id, marker_time as end_blocking from markers where boundary = 'end'"

RANK_BOUNDARIES = f"with {_BLOCK_BOUNDARIES} from markers"

JOIN_BY_ORDINAL = f"""
with {_BLOCK_BOUNDARIES}
select s.process_id, s.boundary_no, s.marker_time as start_blocking, e.marker_time as end_blocking,
       (e.marker_time > s.marker_time) is true as is_positive, b.process_id is not null as is_true_block
from (from markers where boundary = 'start') s
left join (from markers where boundary = 'end') e using (process_id, boundary_no)
left join blocks b
  on b.process_id = s.process_id and b.start_blocking = s.marker_time and b.end_blocking = e.marker_time"""

KPI_T1_T0 = f"with {KPIS} select process_id, kpi_t1_t0 from fact"
KPI_T2_T0 = f"with {KPIS} select process_id, kpi_t2_t0 from fact"
KPI_T3_T0 = f"with {KPIS} select process_id, kpi_t3_t0 from fact"
KPI_T5_T4 = f"with {KPIS} select process_id, kpi_t5_t4 from fact"

KPI_WITH_HOLDS_AND_OUTAGES = f"""
with {KPIS}, {HOLDS},
every_pause as (
    select process_id, start_blocking, end_blocking from blocks
    union select process_id, start_blocking, end_blocking from holds
    union select process_id, outage_start, outage_end
    from spans join system_outages on outage_start < span_end and span_start < outage_end and outage_start < outage_end
),
pauses as ({merged("every_pause")})
select process_id, kpi_name, v.net_minutes, a.net_minutes as adjusted_minutes
from kpi_values v join ({net_time_query("spans", "pauses")}) a using (process_id, kpi_name)"""

KPI_BY_SITE_CALENDAR = f"""
with {HISTORY},
chosen as (
    select process_id, site
    from milestones left join (from process_registry semi join site_calendars using (site)) using (process_id)
),
hours as (
    select distinct site, day_id + to_hours(unnest(range(valid_range_start_id, valid_range_end))) as opens
    from (from site_calendars union all by name from working_calendar)
    where 0 <= valid_range_start_id and valid_range_start_id < valid_range_end and valid_range_end <= 24
),
signed as (
    select process_id, kpi_name, span_start as since, span_end as until, 1 as sign
    from spans where span_start <= span_end
    union all
    select process_id, kpi_name, greatest(span_start, start_blocking), least(span_end, end_blocking), -1
    from spans join blocks using (process_id) where span_start <= span_end
),
totals as (
    select process_id, kpi_name, {minutes("sum(sign * amount)")} as net_minutes
    from (select s.*, (select coalesce(sum({shared("opens, since", "opens + interval 1 hour, until")}), 0) from hours h
                       where h.site is not distinct from c.site and opens < until and opens + interval 1 hour > since
                      ) as amount
          from signed s join chosen c using (process_id))
    group by all
)
select process_id, site as calendar_site,
       max(net_minutes) filter (kpi_name = 'kpi_t1_t0') as kpi_t1_t0,
       max(net_minutes) filter (kpi_name = 'kpi_t2_t0') as kpi_t2_t0,
       max(net_minutes) filter (kpi_name = 'kpi_t3_t0') as kpi_t3_t0,
       max(net_minutes) filter (kpi_name = 'kpi_t5_t4') as kpi_t5_t4
from chosen left join totals using (process_id) group by all"""

KPI_BLOCK_UNTIL_RELEASE = f"""
with {KPIS},
unreleased as (select process_id, start_blocking, coalesce(released_at, '9999-12-31') as end_blocking from runs)
select process_id, kpi_name, v.net_minutes, u.net_minutes as until_release_minutes
from kpi_values v join ({net_time_query("spans", "unreleased")}) u using (process_id, kpi_name)"""

KPI_REPEAT_CYCLES = f"""
with {RANGES}, {HISTORY},
sides (kpi_name, is_end, content, process_status) as (values
    ('kpi_t1_t0', false, 'ACTION_2', 'STATUS_1'), ('kpi_t1_t0', true, 'ACTION_2', 'STATUS_2'),
    ('kpi_t2_t0', false, 'ACTION_2', 'STATUS_1'), ('kpi_t2_t0', true, 'ACTION_2', 'STATUS_3'),
    ('kpi_t3_t0', false, 'ACTION_2', 'STATUS_1'), ('kpi_t3_t0', true, 'ACTION_2', 'STATUS_4'),
    ('kpi_t5_t4', false, 'ACTION_3', 'STATUS_5'), ('kpi_t5_t4', true, 'ACTION_4', 'STATUS_6')
),
marks as (
    select distinct process_id, kpi_name, is_end, event_datetime
    from process_tracking join sides using (content, process_status)
    where process_id is not null and event_datetime is not null
),
cycles as (
    select s.process_id, s.kpi_name, min(s.event_datetime) as span_start, e.event_datetime as span_end
    from (from marks where not is_end) s asof left join (from marks where is_end) e
      on s.process_id = e.process_id and s.kpi_name = e.kpi_name and s.event_datetime <= e.event_datetime
    group by all
)
select process_id, kpi_name, rank() over (partition by process_id, kpi_name order by span_start) as cycle_no,
       span_start as cycle_start, span_end as cycle_end, net_minutes
from ({net_time_query("cycles")})"""

TARGET_DUE_TIMES = f"""
with {RANGES}, {HISTORY},
followed as (select *, timestamp '9999-12-31' as horizon from spans where span_start is not null), {UNBLOCKED_SEGMENTS},
running as (
    select *, sum({micros_between("piece_start", "piece_end")}) over (partition by process_id, kpi_name order by piece_start)
              - target * 60000000::bigint as excess
    from pieces
),
due as (
    select process_id, kpi_name, arg_min(piece_end - to_microseconds(excess::bigint), piece_start) as due_at
    from running where excess >= 0 group by all
)
select process_id, kpi_name, span_start, due_at, if(span_start <= span_end, span_end > due_at, null) as ended_late
from followed left join due using (process_id, kpi_name)"""

OPEN_SPAN_AGING = f"""
with {KPIS_ON_RUN_DATE}
select process_id, kpi_name, span_start, net_minutes as age_minutes, process_status as last_status
from so_far join ordered using (process_id) where is_open and next_at is null"""
