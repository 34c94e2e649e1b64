"""DuckDB reference queries for the span and hold plans."""

from __future__ import annotations

from netclock.plans.common_sql import (
    HOLDS,
    RANGES,
    net_time_query,
    merged,
    micros_between,
    shared,
)

_MERGED_HOLDS = f"{RANGES}, {HOLDS}, held as ({merged('holds')})"

_LOCATED_SPANS = f"""{_MERGED_HOLDS},
located as (
    select s.*, h.range_start as head_start, h.range_end as head_end, t.range_start as tail_start
    from process_spans s
    left join ranges h on h.range_start <= span_start and span_start < h.range_end
    left join ranges t on t.range_start <= span_end and span_end < t.range_end
),
crossing as (from located where span_start <= span_end and (head_start = tail_start) is not true)"""

_CONTAINED_RANGES = f"""{RANGES}, {HOLDS},
contained as (from process_spans join ranges on span_start < range_start and range_end < span_end)"""

NET_WORKING_MINUTES = f"with {_MERGED_HOLDS} select * exclude (span_start, span_end) from ({net_time_query('process_spans', 'held')})"

HEAD_WORKING_TIME = f"""
with {_LOCATED_SPANS}, heads as (select * replace (coalesce(head_end, span_start) as span_end) from crossing)
select span_id, head_end as range_end, blocked_us, working_us - blocked_us as head_us
from ({net_time_query("heads", "held")})"""

TAIL_WORKING_TIME = f"""
with {_LOCATED_SPANS}, tails as (select * replace (coalesce(tail_start, span_end) as span_start) from crossing)
select span_id, tail_start as range_start, blocked_us, working_us - blocked_us as tail_us
from ({net_time_query("tails", "held")})"""

INTERIOR_WORKING_TIME = f"""
with {_LOCATED_SPANS},
whole_ranges as (
    select span_id, process_id, range_start as span_start, range_end as span_end
    from crossing c join ranges on c.span_start < range_start and range_end <= c.span_end
)
select span_id, count(m.working_us) as range_count, coalesce(sum(m.blocked_us), 0)::bigint as blocked_us,
       coalesce(sum(m.working_us - m.blocked_us), 0)::bigint as interior_us
from crossing left join ({net_time_query("whole_ranges", "held")}) m using (span_id) group by span_id"""

SAME_RANGE_WORKING_TIME = f"""
with {_LOCATED_SPANS}, inside as (from located where span_start <= span_end and head_start = tail_start)
select span_id, head_start as range_start, blocked_us, working_us - blocked_us as net_us, net_minutes
from ({net_time_query("inside", "held")})"""

MERGE_HOLDS = f"with {HOLDS} {merged('holds')}"

JOIN_OVERLAPPING_BLOCKS = f"""
with {HOLDS}
select span_id, s.process_id, hold_id,
       if(hold_id is null, 0, {shared("span_start, start_blocking", "span_end, end_blocking")}) as overlap_us
from process_spans s
left join holds h on h.process_id = s.process_id and end_blocking > span_start and start_blocking < span_end"""

JOIN_HEAD_BLOCKS = f"""
with {_LOCATED_SPANS}
select span_id, head_end as range_end, hold_id, start_blocking, end_blocking
from located s left join holds h on h.process_id = s.process_id and start_blocking::date = span_start::date
                                and end_blocking > span_start and start_blocking <= head_end"""

JOIN_TAIL_BLOCKS = f"""
with {_LOCATED_SPANS}
select span_id, tail_start as range_start, hold_id, start_blocking, end_blocking
from located s left join holds h on h.process_id = s.process_id and start_blocking::date = span_end::date
                                and end_blocking > tail_start and start_blocking <= span_end"""

JOIN_CONTAINED_RANGES = f"""
with {RANGES}
select span_id, process_id, range_start, range_end, range_minutes
from process_spans left join ranges on span_start < range_start and range_end < span_end"""

ANTI_JOIN_COVERED_RANGES = f"""
with {_CONTAINED_RANGES}
select span_id, process_id, range_start, range_end
from contained c
where not exists (
    from holds h where h.process_id = c.process_id and start_blocking < range_start and range_end < end_blocking
)"""

JOIN_BLOCK_START_IN_RANGE = f"""
with {_CONTAINED_RANGES}
select span_id, range_start, hold_id, start_blocking,
       coalesce({micros_between("start_blocking", "range_end")}, 0) as remaining_us
from contained c
left join holds h on h.process_id = c.process_id and range_start < start_blocking and start_blocking < range_end"""

JOIN_BLOCK_END_IN_RANGE = f"""
with {_CONTAINED_RANGES}
select span_id, range_start, hold_id, end_blocking, coalesce({micros_between("range_start", "end_blocking")}, 0) as passed_us
from contained c
left join holds h on h.process_id = c.process_id and range_start < end_blocking and end_blocking < range_end"""
