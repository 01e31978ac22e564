-- One check-in row per (location, order) from the newest check-in event.
with e as (
  select *, case when json_extract(data, '$.request') is not null then json_extract(data, '$.request')::varchar else data end as p
  from kiosk_events where lower(category) = 'order' and lower(type) = 'usercheckedin' and json_valid(data)
), o as (
  select *, json_extract_string(p, '$.OrderId') as orderid from e
), l as (
  select * from o where trim(orderid) <> '' qualify row_number() over (partition by location, orderid order by _ts desc, id desc) = 1
)
select location, orderid, json_extract_string(p, '$.Order.OrderIdentity.Name') as customername,
  case when json_array_length(json_extract(p, '$.Payments')) = 0 then 'unpaid' else 'paid' end as paymentstatus,
  case when coalesce(json_array_length(json_extract(p, '$.Payments')), 1) <> 0 then (try_cast(json_extract_string(p, '$.Payments[0].TotalPaid') as decimal(20,0)) / 100)::decimal(14,2) end as amountpaid,
  case when coalesce(json_array_length(json_extract(p, '$.Payments')), 1) <> 0 then
    ((try_cast(json_extract_string(p, '$.Payments[0].PreTipTotal') as decimal(20,0)) + try_cast(json_extract_string(p, '$.Payments[0].TipAmount') as decimal(20,0))) / 100)::decimal(14,2) end as ordertotal
from l
