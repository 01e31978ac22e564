-- One header row per placed order document version.
select id, orderId, locationId, kioskSessionId, _ts, kioskSource.kioskId as kioskid, kioskSource.name as kioskname,
  orderIdentity.name as customername, totals.total as total, totals.subTotal as subtotal, totals.tax as tax, totals.tip as tip,
  totalsCents.total as totalcents,
  cast(case when coalesce(len(items), 0) = 0 then coalesce(len(combos), 0) else len(items) end as int) as itemcount
from order_docs where type = 'order-placed'
