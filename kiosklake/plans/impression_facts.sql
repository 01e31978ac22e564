-- Modifier impression fact with the order's local time; first repeated key wins.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), x as (
  select h.locationId, h.id, u.mp, u.m.itemId as itemid, v.rp, v.r,
    timezone(coalesce(z.zone, 'America/New_York'), try_cast(nullif(regexp_extract(h.orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) at time zone 'UTC') as orderdatelocal
  from h left join zones z on z.locationid = h.locationId,
    unnest(h.upsellInformation.modifierImpressions) with ordinality as u(m, mp), unnest(u.m.recommendations) with ordinality as v(r, rp)
)
select locationId as locationid, id as transactionheaderid, itemid, r.modifierId as modifierid, r.position as position, r.score as score,
  r.selected as selected, orderdatelocal
from x qualify row_number() over (partition by locationId, id, itemid, r.modifierId, r.position order by mp, rp) = 1
