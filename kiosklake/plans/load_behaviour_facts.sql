-- Use of every element of every view; the keys, whose numbers are open, are left out.
with e as (
  select *, coalesce(case when trim(token) <> '' then token end, case when trim(device) <> '' then device end, ticks) as session,
    try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as eventtime
  from kiosk_events
  where lower(module) = 'kiosk' and category in ('insight', 'Order', 'StoreTiming', 'BusinessHours', 'Session') and data is not null and data <> ''
), l as (
  select * from e qualify row_number() over (partition by location, session, category, type, eventtime order by _ts desc, id desc, bronze_path desc) = 1
), p as (
  select *, json_valid(data) as ok from l
), f as (
  select location, session, category, type, eventtime,
    case when ok then nullif(trim(json_extract_string(data, '$.view')), '') end as view,
    case when ok then coalesce(nullif(trim(json_extract_string(data, '$.element')), ''), 'None') end as element,
    case when ok then coalesce(nullif(trim(json_extract_string(data, '$.elementId')), ''), 'None') end as sourceelementid,
    case when ok and regexp_full_match(trim(json_extract_string(data, '$.quantity')), '[+-]?[0-9]+') then try_cast(trim(json_extract_string(data, '$.quantity')) as int) end as quantity,
    case when ok then nullif(trim(json_extract_string(data, '$.itemSessionId')), '') end as itemsessionid
  from p
)
select view, element, sourceelementid, count(*) as events, count(distinct struct_pack(l := location, s := session)) as sessions, min(eventtime) as firstused, max(eventtime) as lastused
from f group by all
