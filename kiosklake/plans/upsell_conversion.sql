-- Per offered menu item: times offered, times selected, quantity selected and current price.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), o as (
  select v.o.itemId as itemid, list_filter(coalesce(u.p.selectedItems, []), lambda s: s.itemId = v.o.itemId)[1] as m
  from h, unnest(h.upsellInformation.upsellPrompt) as u(p), unnest(u.p.offeredItems) as v(o)
  where starts_with(v.o.itemId, 'itm-')
), price as (
  select menuitemid, (pricecents / 100)::decimal(12,2) as price from menu_entries
  qualify row_number() over (partition by menuitemid order by gms_modified_on desc nulls last, mapping_modified_on desc nulls last, locationid) = 1
)
select itemid, count(*) as offered, count(m) as selected,
  coalesce(sum(case when m is null then null when lower(trim(m.quantity)) = 'true' then 1
       when regexp_full_match(trim(m.quantity), '[+-]?[0-9]+') then cast(trim(m.quantity) as int) else 0 end), 0)::bigint as quantity,
  any_value(price.price) as price
from o left join price on price.menuitemid = o.itemid group by itemid
