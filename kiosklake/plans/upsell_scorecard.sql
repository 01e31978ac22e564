-- Per location in January 2025: orders, gross sales, upsell and paid-modifier revenue.
with o as (
  select *, try_cast(nullif(regexp_extract(orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), w as (
  select * from o where coalesce(isTestOrder, false) = false and t >= timestamp '2025-01-01' and t < timestamp '2025-02-01'
), up as (
  select w.locationId, sum(i.totalPrice) as s from w, unnest(w.items) as u(i) where i.upsellSource is not null group by 1
), md as (
  select w.locationId, sum(op.totalPrice) as s from w, unnest(w.items) as u(i), unnest(i.options) as v(op) where op.price > 0 group by 1
), base as (
  select locationId, count(*) as orders, coalesce(sum(totals.subTotal), 0) as grosssales from w group by 1
)
select b.locationId as locationid, b.orders, b.grosssales::decimal(22,3) as grosssales,
  coalesce(up.s, 0)::decimal(22,3) as upsellrevenue, coalesce(md.s, 0)::decimal(22,3) as modifierrevenue,
  (coalesce(up.s, 0) + coalesce(md.s, 0))::decimal(23,3) as totalupsell
from base b left join up using (locationId) left join md using (locationId)
