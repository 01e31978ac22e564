-- Header fact: newest placed version per (location, header id).
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
)
select locationId as locationid, id as transactionheaderid,
  case when length(orderId) > 4 then orderId when kioskSessionId is not null then 'ord-' || kioskSessionId else 'ord-' || regexp_replace(id, '^ordevt-', '') end as orderid,
  kioskSessionId as ordersessionid, kioskSource.kioskId as kioskid,
  try_cast(nullif(regexp_extract(orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as orderdateutc,
  totals.total as total, totals.subTotal as subtotal,
  cast(case when coalesce(len(items), 0) = 0 then coalesce(len(combos), 0) else len(items) end as int) as itemcount,
  coalesce(len(paymentDetails), 0) > 0 as ispaid, coalesce(isTestOrder, false) as istest
from h
