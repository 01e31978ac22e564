-- Earliest Item/Selected kiosk event per session, device and UTC hour.
with e as (
  select token, device, try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from kiosk_events where category = 'Item' and type = 'Selected' and module = 'kiosk' and application = 'nge'
)
select token, device, cast(strftime(t, '%Y%m%d%H') as int) as dateid, min(t) as firsttime from e where t is not null group by all
