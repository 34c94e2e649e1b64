"""DuckDB reference queries for the deterministic process mining plans."""

from __future__ import annotations

from netclock.plans.common_sql import (
    HISTORY,
    KPIS,
    RANGES,
    micros_between,
    minutes,
    working,
)

STAYS = f"""{RANGES},
changes as (
    select process_id, process_status, event_datetime as stay_start
    from process_tracking where process_id is not null and event_datetime is not null and process_status is not null
    qualify process_status is distinct from
            lag(process_status) over (partition by process_id order by event_datetime, process_status)
),
stays as (
    select *, {working("stay_start", "stay_end")} as working_us
    from (select *, row_number() over w as stay_no, lead(process_status) over w as next_status,
                 coalesce(lead(stay_start) over w, stay_start) as stay_end
          from changes window w as (partition by process_id order by stay_start, process_status))
)"""

TIME_IN_STATUS = f"""
with {STAYS}
select process_id, process_status, count(*) as stay_count,
       sum({micros_between("stay_start", "stay_end")})::bigint as elapsed_us, sum(working_us)::bigint as working_us
from stays group by process_id, process_status"""

KPI_TIME_BY_STATUS = f"""
with {STAYS}, {HISTORY},
parts as (
    select kpi_name, process_status, process_id,
           {working("greatest(span_start, stay_start)", "least(span_end, stay_end)")} as amount
    from spans join stays using (process_id) where span_start < span_end
)
select kpi_name, process_status, count(distinct process_id) as span_count, sum(amount) / 3600000000 as working_hours,
       sum(amount) / sum(sum(amount)) over (partition by kpi_name) as time_share
from parts where amount > 0 group by kpi_name, process_status"""

STATUS_TRANSITIONS = f"""
with {STAYS}
select process_status as from_status, next_status as to_status, count(*) as transition_count,
       count(distinct process_id) as process_count,
       count(*) / sum(count(*)) over (partition by process_status) as from_share,
       avg(working_us) / 60000000 as mean_working_minutes
from stays where next_status is not null group by process_status, next_status"""

PROCESS_VARIANTS = f"""
with {KPIS},
paths as (
    select process_id, string_agg(process_status, ' > ' order by first_at, process_status) as variant_path
    from (select process_id, process_status, min(event_datetime) as first_at
          from ordered where process_status is not null group by all)
    group by process_id
)
select variant_path, count(*) as process_count, count(kpi_t3_t0) as measured_count, avg(kpi_t3_t0) as mean_minutes
from paths join fact using (process_id) group by variant_path"""

MILESTONE_CONFORMANCE = """
with recursive labels (content, process_status, label) as (values
    ('ACTION_2', 'STATUS_1', 0), ('ACTION_2', 'STATUS_2', 1), ('ACTION_2', 'STATUS_3', 2),
    ('ACTION_2', 'STATUS_4', 3), ('ACTION_3', 'STATUS_5', 4), ('ACTION_4', 'STATUS_6', 5)
),
trace as (
    select distinct process_id, event_datetime, label from process_tracking join labels using (content, process_status)
    where process_id is not null and event_datetime is not null
),
rising as (
    select process_id, label, 1 as steps, min(event_datetime) as reached_at from trace group by process_id, label
    union all
    select t.process_id, t.label, r.steps + 1, min(t.event_datetime)
    from rising r join trace t on t.process_id = r.process_id and t.label > r.label and t.event_datetime >= r.reached_at
    group by t.process_id, t.label, r.steps
)
select process_id, trace_length, matched_steps, trace_length - matched_steps as extra_steps,
       6 - matched_steps as missing_steps
from (select process_id, count(*) as trace_length from trace group by process_id)
join (select process_id, max(steps) as matched_steps from rising group by process_id) using (process_id)"""

RESUBMISSION_CHAINS = f"""
with recursive {RANGES}, {HISTORY},
chains as (
    select process_id, process_id as root_process_id, 0::bigint as link_count
    from process_registry r where not exists (from process_registry p where p.process_id = r.previous_process_id)
    union all
    select r.process_id, root_process_id, link_count + 1
    from chains c join process_registry r on r.previous_process_id = c.process_id
)
select r.process_id, root_process_id, link_count,
       if(root.t0 <= own.t3, {minutes(working("root.t0", "own.t3"))}, null) as working_minutes,
       root_process_id is null as is_circular
from process_registry r left join chains c using (process_id)
left join milestones root on root.process_id = root_process_id
left join milestones own on own.process_id = r.process_id"""

COMPARE_PROCESS_MODELS = f"""
with {STAYS},
traces as (
    select process_id, if(min(stay_start) < date '2023-11-01', 'training', 'later') as trace_set,
           ['start'] || list(':' || process_status order by stay_no) || ['end'] as trace
    from stays group by process_id
),
steps as (
    select process_id, trace_set, trace[n] as a, trace[n + 1] as b, trace[n + 2] as c
    from (select *, unnest(range(1, len(trace))) as n from traces)
),
models as (select unnest([0, 1, 5, 20, 50]) as min_percent),
allowed as (
    select min_percent, a, b, true as fits from steps, models where trace_set = 'training' group by min_percent, a, b
    having 100 * count(distinct process_id) >= min_percent * (select count(*) from traces where trace_set = 'training')
),
triples as (select min_percent, x.a, x.b, y.b as c from allowed x join allowed y using (min_percent) where x.b = y.a),
scores as (
    select min_percent, trace_set, count(*) as trace_count, count(*) filter (share = 1) as fitting_traces,
           avg(share) as fitness
    from (select min_percent, trace_set, process_id, count(fits) / count(*) as share
          from (from steps, models) left join allowed using (min_percent, a, b) group by all)
    group by all
)
select min_percent, trace_set, (select count(*) from allowed m where m.min_percent = s.min_percent) as model_steps,
       trace_count, fitting_traces, fitness,
       (select count(taken) / nullif(count(*), 0)
        from triples t left join (select distinct a, b, c, true as taken from steps where trace_set = s.trace_set)
            using (a, b, c)
        where t.min_percent = s.min_percent) as model_precision
from scores s"""
