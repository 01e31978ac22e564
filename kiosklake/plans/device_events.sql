-- One row per device-event key of known company/location pairs, newest arrival wins.
with ev as (
  select e.*, coalesce(case when trim(token) <> '' then token end, case when trim(device) <> '' then device end, ticks) as session,
    lower(category) as lcat, lower(type) as ltype,
    try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as eventtime
  from kiosk_events e
  where lower(module) = 'kiosk'
    and exists (select 1 from org_links l where l.organizationid = e.company and l.locationid = e.location)
)
select location, session, lcat as category, ltype as type, eventtime,
  cast(strftime(eventtime, '%Y%m%d%H') as int) as dateid, id as eventid, data
from ev where eventtime is not null
qualify row_number() over (partition by location, session, lcat, ltype, eventtime order by _ts desc, id desc, bronze_path desc) = 1
