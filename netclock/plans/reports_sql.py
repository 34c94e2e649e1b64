"""DuckDB reference queries for the deterministic reporting plans."""

from __future__ import annotations

from netclock.plans.common_sql import (
    HISTORY,
    HOLDS,
    KPIS,
    KPIS_ON_RUN_DATE,
    RANGES,
    UNBLOCKED_SEGMENTS,
    kpi_ctes,
    net_time_query,
    merged,
    micros_between,
    kpi_diff_query,
    shared,
    working,
)
from netclock.plans.upkeep_sql import REPAIR_EVENT_LOG

_UNNEST_KPI_NAMES = (
    "unnest(['kpi_t1_t0', 'kpi_t2_t0', 'kpi_t3_t0', 'kpi_t5_t4']) as kpi_name"
)
_NET_SEGMENTS = f"""{KPIS},
followed as (select *, span_end as horizon from spans where span_start < span_end), {UNBLOCKED_SEGMENTS}"""
_END_MONTH = "date_trunc('month', span_end)::date as end_month"


def _percentile(percent: int) -> str:
    return f"list(net_minutes order by net_minutes)[(count(*) * {percent} + 99) // 100]"


KPI_TIME_BREAKDOWN = f"""
with {KPIS}
select process_id, kpi_name, span_start, span_end, {micros_between("span_start", "span_end")} as elapsed_us,
       elapsed_us - working_us as off_hours_us, blocked_us, working_us - blocked_us as net_us,
       (select count(*) from blocks b
        where b.process_id = v.process_id and greatest(start_blocking, span_start) < least(end_blocking, span_end)
       ) as block_count
from kpi_values v"""

NET_WORKING_SEGMENTS = f"""
with {_NET_SEGMENTS},
marked as (
    select *, piece_start is distinct from
              lag(piece_end) over (partition by process_id, kpi_name order by piece_start) as is_new
    from pieces
)
select process_id, kpi_name, segment_no, min(piece_start) as segment_start, max(piece_end) as segment_end
from (select *, count(*) filter (is_new) over (partition by process_id, kpi_name order by piece_start) as segment_no
      from marked)
group by all"""

KPI_GAP_AUDIT = f"""
with {RANGES}, {HISTORY}
select * exclude (target),
       case when span_start is null and span_end is null then 'no_milestones'
            when span_start is null then 'no_start' when span_end is null then 'no_end'
            when span_end < span_start then 'reversed'
            when not exists (from ranges) or span_start::date < (select min(day_id) from ranges)
              or span_end::date > (select max(day_id) from ranges) then 'outside_calendar' end as reason
from spans where reason is not null"""

KPI_REPAIR_IMPACT = (
    f"with repaired as ({REPAIR_EVENT_LOG}) {kpi_diff_query(kpi_ctes(log='repaired'))}"
)

RECONCILE_HOLDS_WITH_BLOCKS = f"""
with {RANGES}, {HISTORY}, {HOLDS}, held as ({merged("holds")}),
logged as (select process_id, start_blocking as span_start, end_blocking as span_end from blocks),
amounts as (
    select process_id, blocked_us as in_both, working_us as in_block, 0 as in_hold from ({net_time_query("logged", "held")})
    union all select process_id, 0, 0, {working("start_blocking", "end_blocking")} from held
)
select process_id, sum(in_both)::bigint as both_us, sum(in_block - in_both)::bigint as block_only_us,
       sum(in_hold - in_both)::bigint as hold_only_us
from amounts group by process_id"""

KPI_MONTHLY_SUMMARY = f"""
with {KPIS}
select kpi_name, {_END_MONTH}, count(*) as span_count, avg(net_minutes) as mean_minutes,
       {_percentile(50)} as p50_minutes, {_percentile(90)} as p90_minutes, max(net_minutes) as max_minutes
from kpi_values group by kpi_name, end_month"""

TARGET_COMPLIANCE_CUBE = f"""
with {KPIS}
select kpi_name, grouping(site, product, channel)::int as rolled_up, site, product, channel, count(*) as span_count,
       count(*) filter (net_minutes <= target) as met_count, met_count / span_count as met_share,
       avg(net_minutes) as mean_minutes
from kpi_values left join process_registry using (process_id) group by kpi_name, cube (site, product, channel)"""

KPI_ROLLING_TREND = f"""
with {KPIS}
select d.kpi_name, end_day, count(*) filter (span_end::date = end_day) as day_count, count(*) as period_count,
       avg(net_minutes) as period_mean, {_percentile(50)} as period_median
from (select distinct kpi_name, span_end::date as end_day from kpi_values) d
join kpi_values v on v.kpi_name = d.kpi_name and span_end::date between end_day - 27 and end_day
group by d.kpi_name, end_day"""

SLOWEST_PROCESSES = f"""
with {KPIS}
select kpi_name, {_END_MONTH},
       (row_number() over (partition by kpi_name, end_month order by net_minutes desc, process_id))::int as rank_no,
       process_id, net_minutes
from kpi_values qualify rank_no <= 10"""

KPI_OUTLIERS = f"""
with {KPIS},
by_product as (
    select process_id, kpi_name, product, net_minutes from kpi_values left join process_registry using (process_id)
),
quartiles as (
    select kpi_name, product, {_percentile(25)} as q1_minutes, {_percentile(75)} as q3_minutes
    from by_product group by kpi_name, product
)
select v.*, q1_minutes, q3_minutes
from by_product v join quartiles q on q.kpi_name = v.kpi_name and q.product is not distinct from v.product
where net_minutes > q3_minutes + 3 * (q3_minutes - q1_minutes)"""

KPI_SURVIVAL_CURVE = f"""
with {KPIS_ON_RUN_DATE},
steps as (
    select kpi_name, net_minutes,
           (select count(*) from so_far o where o.kpi_name = s.kpi_name and o.net_minutes >= s.net_minutes) as at_risk,
           count(*) as completed
    from so_far s where not is_open group by kpi_name, net_minutes
)
select *, product(1 - completed / at_risk) over (partition by kpi_name order by net_minutes) as open_share from steps"""

MILESTONE_FUNNEL = f"""
with {HISTORY},
steps as (
    select t0, step, [t0, t1, t2, t3, t4, t5][1:step + 1] as times
    from (select *, unnest(range(6)) as step from milestones) where t0 is not null
)
select date_trunc('month', t0)::date as cohort_month, 't' || step as milestone, count(times[-1]) as reached,
       count(*) filter (list_count(times) = step + 1 and times = list_sort(times)) as reached_in_order,
       reached / count(*) as reached_share
from steps group by cohort_month, step"""

BACKLOG_BY_DAY = f"""
with {HISTORY},
days as (select unnest(generate_series(min(day_id), max(day_id), interval 1 day))::date as day_id from working_calendar)
select n.kpi_name, day_id, count(*) filter (span_start::date = day_id) as opened,
       count(*) filter (span_end::date = day_id) as closed,
       count(span_start) filter (span_end::date is distinct from day_id) as still_open
from (select day_id, {_UNNEST_KPI_NAMES} from days) n
left join spans s on s.kpi_name = n.kpi_name and span_start <= coalesce(span_end, span_start)
                 and day_id between span_start::date and coalesce(span_end::date, day_id)
group by n.kpi_name, day_id"""

NET_TIME_BY_DAY = f"""
with {_NET_SEGMENTS},
running as (
    select kpi_name, day_id, count(distinct process_id) as spans,
           sum({shared("span_start, range_start", "span_end, range_end")}) as open_time
    from followed join ranges on span_start < range_end and range_start < span_end group by all
),
counted as (select kpi_name, day_id, sum({micros_between("piece_start", "piece_end")}) as net from pieces group by all)
select kpi_name, day_id, coalesce(spans, 0) as span_count,
       (coalesce(open_time, 0) - coalesce(net, 0))::bigint as blocked_us, coalesce(net, 0)::bigint as net_us
from (select distinct {_UNNEST_KPI_NAMES}, day_id from ranges)
left join running using (kpi_name, day_id) left join counted using (kpi_name, day_id)"""

OUTAGE_IMPACT = f"""
with {_NET_SEGMENTS}
select outage_id, n.kpi_name, count(distinct process_id) as affected_spans,
       sum(if(process_id is null, 0, {shared("piece_start, outage_start", "piece_end, outage_end")}))::bigint
           as affected_us
from (select *, {_UNNEST_KPI_NAMES} from system_outages) n
left join pieces p on p.kpi_name = n.kpi_name and piece_start < outage_end and outage_start < piece_end
where outage_start < outage_end group by all"""

BLOCKED_CONCURRENCY = f"""
with {RANGES}, {HISTORY},
during as (
    select range_start, process_id, greatest(range_start, start_blocking) as since, end_blocking
    from ranges join blocks on start_blocking < range_end and range_start < end_blocking
),
peaks as (
    select i.range_start, i.since as peak_at, count(*) as blocked
    from (select distinct range_start, since from during) i
    join during d on d.range_start = i.range_start and d.since <= i.since and i.since < d.end_blocking
    group by i.range_start, i.since
    qualify row_number() over (partition by i.range_start order by blocked desc, i.since) = 1
)
select range_start, range_end,
       (select count(distinct process_id) from during d where d.range_start = r.range_start) as blocked_processes,
       coalesce(blocked, 0) as peak_blocked, peak_at
from ranges r left join peaks using (range_start)"""

KPI_CHANGE_ATTRIBUTION = f"""
with {KPIS},
dated as (
    select kpi_name, date_trunc('month', span_end)::date as own_month, site, product, net_minutes
    from kpi_values left join process_registry using (process_id)
),
months as (select kpi_name, own_month, count(*) as total from dated group by all),
compared as (
    select d.kpi_name, b.own_month as end_month, site, product, a.total as total0, b.total as total1,
           count(*) filter (d.own_month = a.own_month) as n0, avg(net_minutes) filter (d.own_month = a.own_month) as m0,
           count(*) filter (d.own_month = b.own_month) as n1, avg(net_minutes) filter (d.own_month = b.own_month) as m1
    from months a join months b on a.kpi_name = b.kpi_name and a.own_month + interval 1 month = b.own_month
    join dated d on d.kpi_name = a.kpi_name and d.own_month in (a.own_month, b.own_month) group by all
)
select kpi_name, end_month, site, product, n0 as previous_count, n1 as span_count,
       (n1 / total1 - n0 / total0) * (coalesce(m0, m1) + coalesce(m1, m0)) / 2 as mix_minutes,
       (coalesce(m1, m0) - coalesce(m0, m1)) * (n0 / total0 + n1 / total1) / 2 as speed_minutes
from compared"""

QUEUE_OVERTAKING = f"""
with {KPIS}, queued as (from kpi_values left join process_registry using (process_id))
select s.process_id, s.kpi_name, s.site, s.net_minutes,
       count(*) filter (o.span_start < s.span_start and o.span_end > s.span_start) as ahead_at_start,
       count(*) filter (o.span_start < s.span_start and o.span_end > s.span_end) as overtook,
       count(*) filter (o.span_start > s.span_start and o.span_end < s.span_end) as overtaken_by
from queued s join queued o on s.kpi_name = o.kpi_name and s.site is not distinct from o.site group by all"""
