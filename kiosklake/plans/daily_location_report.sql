-- Money totals and upsell-level counts of 2025-02-14 per live location, zero-filled.
with locs as (
  select id as locationid from organizations
  qualify row_number() over (partition by id order by modifiedon desc) = 1
    and organizationkind = 1 and status = 2 and isactive and coalesce(istest, false) = false
), o as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), d as (
  select * from o where coalesce(isTestOrder, false) = false
    and case when regexp_full_match(businessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(businessDate as date) end = date '2025-02-14'
), m as (
  select locationId, count(*) as orders, sum(totals.total) as total, sum(totals.subTotal) as subtotal, sum(totals.tax) as tax,
    sum(totals.tip) as tip, sum(totals.discount) as discount from d group by 1
), lv as (
  select d.locationId, regexp_replace(lower(i.upsellSource.upsellLevelType), '[-_ ]', '', 'g') as lvl from d, unnest(d.items) as u(i)
), c as (
  select locationId, count(*) filter (where lvl = 'item') as itemlevel, count(*) filter (where lvl = 'order') as orderlevel,
    count(*) filter (where lvl = 'aiitem') as aiitemlevel, count(*) filter (where lvl = 'aiorder') as aiorderlevel from lv group by 1
)
select l.locationid, coalesce(m.orders, 0) as orders, coalesce(m.total, 0)::decimal(22,3) as total, coalesce(m.subtotal, 0)::decimal(22,3) as subtotal,
  coalesce(m.tax, 0)::decimal(22,3) as tax, coalesce(m.tip, 0)::decimal(22,3) as tip, coalesce(m.discount, 0)::decimal(22,3) as discount,
  coalesce(c.itemlevel, 0) as itemlevel, coalesce(c.orderlevel, 0) as orderlevel, coalesce(c.aiitemlevel, 0) as aiitemlevel, coalesce(c.aiorderlevel, 0) as aiorderlevel
from locs l left join m on m.locationId = l.locationid left join c on c.locationId = l.locationid
