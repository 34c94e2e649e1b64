"""Shared CTEs and SQL expressions over the input tables, used by the DuckDB reference queries.

They implement the business rules directly, as sums of clipped overlaps, and share no algorithm with the Spark code.
"""

from __future__ import annotations

RUN_DATE = "date '2024-02-01'"


def micros_between(start: str, end: str) -> str:
    """Build SQL for the microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def shared(starts: str, ends: str) -> str:
    """Build SQL for the overlap of several periods in microseconds, given comma-separated starts and ends."""
    return f"greatest({micros_between(f'greatest({starts})', f'least({ends})')}, 0)"


def minutes(micros: str) -> str:
    """Build SQL that converts microseconds to minutes, rounding half up."""
    return f"((({micros}) + 30000000) // 60000000)::int"


def working(start: str, end: str) -> str:
    """Build a scalar subquery for the working time in a period, in microseconds."""
    return f"""(select coalesce(sum({shared(f"w.range_start, {start}", f"w.range_end, {end}")}), 0)::bigint
        from ranges w where w.range_start < {end} and w.range_end > {start})"""


def ranges(calendar: str = "working_calendar") -> str:
    """Build the ``ranges`` CTE, which filters a calendar to valid rows and merges overlapping ones."""
    return f"""
ranges as (
    select day_id, day_id + to_hours(min(opening)) as range_start, day_id + to_hours(max(closing)) as range_end,
           (max(closing) - min(opening)) * 60 as range_minutes
    from (select *, count(*) filter (reach is null or reach <= opening)
                        over (partition by day_id order by opening, closing) as range_no
          from (select *, max(closing) over (partition by day_id order by opening, closing
                                             rows between unbounded preceding and 1 preceding) as reach
                from (select distinct day_id, valid_range_start_id as opening, valid_range_end as closing
                      from {calendar})
                where 0 <= opening and opening < closing and closing <= 24))
    group by day_id, range_no
)"""


def merged(periods: str) -> str:
    """Build a query that merges each process's overlapping or adjacent periods."""
    return f"""
    select process_id, min(start_blocking) as start_blocking, max(end_blocking) as end_blocking, count(*) as hold_count
    from (select *, count(*) filter (reach is null or reach < start_blocking)
                        over (partition by process_id order by start_blocking) as period_no
          from (select *, max(end_blocking) over (partition by process_id order by start_blocking
                                                  rows between unbounded preceding and 1 preceding) as reach
                from {periods}))
    group by process_id, period_no"""


MILESTONE_TIMES = """
    min(event_datetime) filter (content = 'ACTION_2' and process_status = 'STATUS_1') as t0,
    min(event_datetime) filter (content = 'ACTION_2' and process_status = 'STATUS_2') as t1,
    min(event_datetime) filter (content = 'ACTION_2' and process_status = 'STATUS_3') as t2,
    min(event_datetime) filter (content = 'ACTION_2' and process_status = 'STATUS_4') as t3,
    min(event_datetime) filter (content = 'ACTION_3' and process_status = 'STATUS_5') as t4,
    min(event_datetime) filter (content = 'ACTION_4' and process_status = 'STATUS_6') as t5"""


def history(
    log: str = "process_tracking", tie_break: str = "", times: str = MILESTONE_TIMES
) -> str:
    """Build CTEs for each process's ``milestones``, ``ordered`` events, blocked ``runs``, ``blocks`` and ``spans``."""
    return f"""
milestones as (
    select process_id, {times}
    from {log} where process_id is not null group by process_id
),
ordered as (
    select *, row_number() over w as event_no, lead(event_datetime) over w as next_at,
           lag(process_status) over w as before, lead(process_status) over w as after,
           count(*) filter (process_status is distinct from 'BLOCK') over w as run_no
    from (select distinct process_id, event_datetime, {tie_break} process_status
          from {log} where process_id is not null and event_datetime is not null)
    window w as (partition by process_id order by event_datetime, {tie_break} process_status nulls last)
),
runs as (
    select process_id, min(event_datetime) as start_blocking, max(event_datetime) as end_blocking,
           arg_max_null(next_at, event_no) as released_at
    from ordered where process_status = 'BLOCK' group by process_id, run_no
),
blocks as (select * from runs where start_blocking < end_blocking),
spans as (
    select process_id, 'kpi_t1_t0' as kpi_name, t0 as span_start, t1 as span_end, 240 as target from milestones
    union all select process_id, 'kpi_t2_t0', t0, t2, 720 from milestones
    union all select process_id, 'kpi_t3_t0', t0, t3, 1440 from milestones
    union all select process_id, 'kpi_t5_t4', t4, t5, 480 from milestones
)"""


def net_time_query(spans: str, blocks: str = "blocks") -> str:
    """Build a query that adds ``working_us``, ``blocked_us`` and ``net_minutes`` to spans. Blocks must not overlap."""
    overlap_sql = shared(
        "r.range_start, b.start_blocking, s.span_start",
        "r.range_end, b.end_blocking, s.span_end",
    )
    return f"""
    select *, {minutes("working_us - blocked_us")} as net_minutes
    from (select s.*,
                 if(s.span_start <= s.span_end, {working("s.span_start", "s.span_end")}, null) as working_us,
                 if(s.span_start <= s.span_end,
                    (select coalesce(sum({overlap_sql}), 0)::bigint
                     from {blocks} b join ranges r on r.range_start < b.end_blocking and r.range_end > b.start_blocking
                     where b.process_id = s.process_id), null) as blocked_us
          from {spans} s)"""


def kpi_ctes(
    log: str = "process_tracking",
    calendar: str = "working_calendar",
    tie_break: str = "",
    times: str = MILESTONE_TIMES,
) -> str:
    """Build the ``ranges`` and ``history`` CTEs, plus non-null ``kpi_values`` and one ``fact`` row per process."""
    return f"""{ranges(calendar)}, {history(log, tie_break, times)},
kpi_values as ({net_time_query("(select * from spans where span_start <= span_end)")}),
fact as (
    select * from milestones left join (
        select process_id,
               max(net_minutes) filter (kpi_name = 'kpi_t1_t0') as kpi_t1_t0,
               max(net_minutes) filter (kpi_name = 'kpi_t2_t0') as kpi_t2_t0,
               max(net_minutes) filter (kpi_name = 'kpi_t3_t0') as kpi_t3_t0,
               max(net_minutes) filter (kpi_name = 'kpi_t5_t4') as kpi_t5_t4
        from kpi_values group by process_id) using (process_id)
)"""


RANGES = ranges()
HISTORY = history()
KPIS = kpi_ctes()

HOLDS = """
holds as (
    select hold_id, process_id, start_blocking, end_blocking
    from process_holds where process_id is not null and start_blocking < end_blocking
)"""


def kpi_diff_query(new_kpi_ctes: str) -> str:
    """Build a query for the KPI values that differ between the input tables and ``new_kpi_ctes``."""
    return f"""
select process_id, kpi_name, o.net_minutes as old_minutes, n.net_minutes as new_minutes
from (with {KPIS} from kpi_values) o full join (with {new_kpi_ctes} from kpi_values) n using (process_id, kpi_name)
where o.net_minutes is distinct from n.net_minutes"""


def kpi_ctes_as_of(as_of: str, log: str = "process_tracking") -> str:
    """Build CTEs ending in ``so_far``: spans started before ``as_of``, with open spans measured up to that time."""
    started_spans = f"""(select * replace (coalesce(span_end, {as_of}) as span_end), spans.span_end is null as is_open
                   from spans where span_start <= coalesce(spans.span_end, span_start))"""
    return f"{RANGES}, {history(f'(from {log} where event_datetime < {as_of})')}, so_far as ({net_time_query(started_spans)})"


KPIS_ON_RUN_DATE = kpi_ctes_as_of(RUN_DATE)

# The ``pieces`` CTE holds the unblocked working intervals of each span in ``followed``, from its start to ``horizon``.
UNBLOCKED_SEGMENTS = """
unblocked as (
    select process_id,
           lag(end_blocking, 1, '0001-01-01') over (partition by process_id order by start_blocking) as since,
           start_blocking as until
    from (select process_id, start_blocking, end_blocking from blocks
          union all select process_id, timestamp '9999-12-31 23:59:59', null from milestones)
),
pieces as (
    select s.*, r.day_id, greatest(s.since, r.range_start) as piece_start, least(s.until, r.range_end) as piece_end
    from (select s.*, greatest(span_start, u.since) as since, least(horizon, u.until) as until
          from followed s join unblocked u using (process_id)) s
    join ranges r on r.range_start < s.until and r.range_end > s.since and s.since < s.until
)"""
