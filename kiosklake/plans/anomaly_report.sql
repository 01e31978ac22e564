-- One row of anomaly counts over orders and events.
with o as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), e as (
  select _ts, try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t from kiosk_events
)
select (select count(*) from o where not coalesce(regexp_full_match(businessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_cast(businessDate as date) is not null, false)) as nullbusinessdate,
  count(*) filter (where t is null) as badinstants,
  count(*) filter (where t > timestamp '2025-04-01 00:00:00') as futureevents,
  count(*) filter (where _ts < floor(epoch_us(t) / 1000000)) as earlyarrivals
from e
