-- Per loyalty customer: orders, mean spend, ranked favourite items and upsell counts.
with o as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), w as (
  select * from o where coalesce(isTestOrder, false) = false and loyaltyUser.id in (select frequentcustomerid from loyalty_customers)
), base as (
  select loyaltyUser.id as frequentcustomerid, count(*) as orders, avg(totals.total::double) as meanspend,
    sum(coalesce(list_sum(list_transform(upsellInformation.upsellPrompt, lambda p: coalesce(len(p.offeredItems), 0))), 0))::bigint as offered,
    sum(coalesce(list_sum(list_transform(upsellInformation.upsellPrompt, lambda p: coalesce(len(p.selectedItems), 0))), 0))::bigint as taken
  from w group by 1
), lines as (
  select w.loyaltyUser.id as c, w.locationId as l, i.menuItemId as item, count(*) as n from w, unnest(w.items) as u(i) where i.menuItemId is not null group by all
), overall as (
  select c, list(item order by n desc, item) as favourites from (select c, item, sum(n) as n from lines group by all) group by c
), per_loc as (
  select c, list({'locationid': l, 'items': items} order by l) as locationfavourites
  from (select c, l, list(item order by n desc, item) as items from lines group by all) group by c
)
select b.frequentcustomerid, b.orders, b.meanspend, coalesce(o.favourites, []) as favourites, coalesce(p.locationfavourites, []) as locationfavourites,
  b.offered, b.taken
from base b left join overall o on o.c = b.frequentcustomerid left join per_loc p on p.c = b.frequentcustomerid
