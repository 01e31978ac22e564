-- Critical order-submit events per location and order with first and last times.
with e as (
  select id, location,
    case when json_valid(data) then json_extract_string(data, '$.orderId') end as orderid,
    case when json_valid(data) then json_extract_string(data, '$.error') end as error,
    coalesce(try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp),
             try_strptime(trim(instant), '%m/%d/%Y %I:%M:%S %p')) as t
  from kiosk_events
  where lower(module) = 'connector' and lower(severity) = 'critical' and lower(category) = 'order' and lower(type) = 'ordersubmitresponse'
)
select location, orderid, count(distinct id) as occurrences, min(t) as firstseen, max(t) as lastseen,
  arg_max(error, (t, id)) as lasterror
from e group by all
