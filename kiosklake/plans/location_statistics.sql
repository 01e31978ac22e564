-- Per location: orders, sales, mean ticket, loyalty orders, labels and ranked top items.
with o as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), w as (select * from o where coalesce(isTestOrder, false) = false
), base as (
  select locationId, count(*) as orders, sum(totals.total)::decimal(22,3) as sales, count(loyaltyUser.id) as loyaltyorders,
    list_sort(list_distinct(list(nullif(trim(orderTypeLabel), '')))) as ordertypelabels
  from w group by 1
), lines as (
  select w.locationId, i.menuItemId as itemid, count(*) as lines from w, unnest(w.items) as u(i) where i.menuItemId is not null group by all
), ranked as (
  select *, dense_rank() over (partition by locationId order by lines desc) as dr, lines / sum(lines) over (partition by locationId) as share from lines
), top as (
  select locationId, list({'itemid': itemid, 'lines': lines, 'share': share} order by lines desc, itemid) as topitems from ranked where dr <= 20 group by 1
)
select b.locationId as locationid, b.orders, b.sales, b.sales::double / b.orders as meanticket, b.loyaltyorders, b.ordertypelabels,
  coalesce(t.topitems, []) as topitems
from base b left join top t using (locationId)
