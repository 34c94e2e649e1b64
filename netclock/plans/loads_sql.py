"""DuckDB reference queries for the load plans."""

from __future__ import annotations

from netclock.plans.common_sql import (
    HISTORY,
    KPIS,
    RANGES,
    RUN_DATE,
    kpi_ctes,
    net_time_query,
    kpi_diff_query,
)
from netclock.plans.upkeep_sql import (
    INGEST_EVENT_LOG,
    JUDGED_MESSAGES,
    MERGE_LOG_CHANGES,
)


def _load(condition: str, load_date: str) -> str:
    filtered_log = f"(from process_tracking where {condition})"
    return f"(with {kpi_ctes(filtered_log)} select *, date '{load_date}' as insert_date from fact)"


PROCESS_KPI_FACT = f"with {KPIS} select *, {RUN_DATE} as insert_date from fact"

CREATE_KPI_TABLE = f"""
select *, 'loaded' as verdict from ({PROCESS_KPI_FACT}) where length(process_id) <= 10
union all by name
select distinct process_id, if(process_id is null, 'null_id', 'id_too_long') as verdict
from process_tracking where process_id is null or length(process_id) > 10"""

APPEND_KPIS = " union all ".join(
    _load(f"insert_date is null or insert_date < '{day}'", day)
    for day in ("2024-01-01", "2024-02-01", "2024-02-01")
)

_MULTI_STATUS_MILESTONE_TIMES = """
    min(event_datetime) filter (content = 'ACTION_2' and process_status = 'STATUS_1') as t0,
    min(event_datetime) filter (content = 'ACTION_2' and process_status in ('STATUS_2', 'STATUS_3', 'STATUS_4')) as t1,
    min(event_datetime) filter (content = 'ACTION_2' and process_status in ('STATUS_3', 'STATUS_4')) as t2,
    min(event_datetime) filter (content = 'ACTION_2' and process_status in ('STATUS_4', 'STATUS_7')) as t3,
    min(event_datetime) filter (content = 'ACTION_3' and process_status = 'STATUS_5') as t4,
    min(event_datetime) filter (content = 'ACTION_4' and process_status = 'STATUS_6') as t5"""

KPI_FACT_STATUS_LISTS = f"with {kpi_ctes(times=_MULTI_STATUS_MILESTONE_TIMES)} select *, {RUN_DATE} as insert_date from fact"

KPI_WAREHOUSE_LOAD = f"""{_load("insert_date is null or insert_date < '2024-01-01'", "2024-01-01")}
union all {_load("true", "2024-02-01")}"""

RESIZE_KPI_WAREHOUSE = f"""
with stored as (
    select 'log' as table_role, if(insert_date >= '2024-01-01', 4, 2) as since_stage, [process_id] as key, 0 as minutes
    from process_tracking
    union all
    select 'calendar', 2, [day_id::varchar, valid_range_start_id::varchar], 0 from working_calendar
    union all
    select 'fact', if(insert_date > '2024-01-01', 4, 2), [process_id],
           list_sum([kpi_t1_t0, kpi_t2_t0, kpi_t3_t0, kpi_t5_t4])
    from ({KPI_WAREHOUSE_LOAD})
)
select stage_no, t.table_role, if(stage_no < 3, 4, resized) as bucket_count,
       count(key) as row_count, count(distinct key) as key_count,
       if(t.table_role = 'fact', coalesce(sum(minutes), 0), null)::bigint as kpi_minutes
from (values (1), (2), (3), (4)) stages(stage_no)
cross join (values ('log', 32), ('calendar', 4), ('fact', 10)) t(table_role, resized)
left join stored s on s.table_role = t.table_role and since_stage <= stage_no
group by stage_no, t.table_role, resized"""

_FACT_VALUE_COLUMNS = (
    "t0, t1, t2, t3, t4, t5, kpi_t1_t0, kpi_t2_t0, kpi_t3_t0, kpi_t5_t4"
)
_MONTHLY_LOADS = " union all ".join(
    _load(f"insert_date is null or insert_date < '{day}'", day)
    for day in ("2023-12-01", "2024-01-01", "2024-02-01")
)

COMPACT_FACT_HISTORY = f"""
select process_id, (row_number() over w)::int as version_no, {_FACT_VALUE_COLUMNS},
       insert_date as valid_from, lead(insert_date) over w as valid_to
from (from ({_MONTHLY_LOADS})
      qualify row({_FACT_VALUE_COLUMNS}) is distinct from lag(row({_FACT_VALUE_COLUMNS})) over (partition by process_id order by insert_date))
window w as (partition by process_id order by insert_date)"""

KPI_FACT_INCREMENTAL_UPSERT = f"""
with arrived as (
    select *, coalesce(greatest(insert_date, update_date), '0001-01-01') as arrival
    from process_tracking where arrival < {RUN_DATE}
), {kpi_ctes("arrived")}
select fact.*, case when latest < '2024-01-01' then date '2024-01-01'
                    when latest < '2024-01-16' then date '2024-01-16' else {RUN_DATE} end as insert_date
from fact join (select process_id, max(arrival) as latest from arrived group by process_id) using (process_id)"""

KPI_FACT_BACKFILL = " union all ".join(
    _load(f"event_datetime < '{day}'", day)
    for day in ("2023-04-01", "2023-07-01", "2023-10-01", "2024-01-01")
)

KPI_RESTATE_AFTER_CORRECTIONS = f"with corrected as ({MERGE_LOG_CHANGES}) {kpi_diff_query(kpi_ctes(log='corrected'))}"

_REVISED_CALENDAR = """
revised as (
    from working_calendar anti join calendar_revisions using (day_id)
    union all
    select day_id, valid_range_start_id, valid_range_end
    from calendar_revisions qualify revision_no = max(revision_no) over (partition by day_id)
)"""

KPI_RESTATE_AFTER_CALENDAR_REVISION = (
    f"with {_REVISED_CALENDAR} {kpi_diff_query(kpi_ctes(calendar='revised'))}"
)

NIGHTLY_WAREHOUSE_RUN = f"""
with appended as (
    from process_tracking
    union all
    select * exclude (line_id, verdict) from ({INGEST_EVENT_LOG} union all {JUDGED_MESSAGES}) where verdict = 'ok'
),
corrected as (with process_tracking as (from appended) from ({MERGE_LOG_CHANGES})), {_REVISED_CALENDAR},
earlier as (with {KPIS} select process_id, row({_FACT_VALUE_COLUMNS})::varchar as was from fact),
later as (with {kpi_ctes("corrected", "revised")} select *, row({_FACT_VALUE_COLUMNS})::varchar as is_now from fact)
select process_id,
       case when was is null then 'added' when is_now is null then 'removed'
            when was = is_now then 'unchanged' else 'changed' end as outcome, {_FACT_VALUE_COLUMNS},
       case outcome when 'removed' then null when 'unchanged' then {RUN_DATE} else {RUN_DATE} + 1 end as insert_date,
       coalesce(row_count, 0) as log_rows
from earlier full join later using (process_id)
left join (select process_id, count(*) as row_count from corrected group by all) using (process_id)"""

CONFIGURED_KPIS = f"""
with {RANGES}, {HISTORY},
configured as (
    select process_id, kpi_name, min(event_datetime) filter (span_side = 'start') as span_start,
           min(event_datetime) filter (span_side = 'end') as span_end
    from process_tracking join kpi_rules using (content, process_status)
    where process_id is not null group by all having coalesce(span_start, span_end) is not null
)
select * exclude (working_us, blocked_us) from ({net_time_query("configured")})"""
