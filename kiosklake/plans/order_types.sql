-- Order-type dimension per location and kiosk with the newest label.
with x as (
  select locationId as locationid, kioskSource.kioskId as kioskid, id, _ts,
    coalesce(nullif(trim(orderType), ''), nullif(trim(orderTypeLabel), '')) as ordertypeid,
    coalesce(nullif(trim(orderTypeLabel), ''), nullif(trim(orderType), '')) as label
  from order_docs where type = 'order-placed'
)
select locationid, kioskid, ordertypeid, arg_max(label, (_ts, id)) as label, count(distinct id) as orders
from x where ordertypeid is not null group by all
