-- Modifier impressions with modifier and item attributes.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), x as (
  select h.locationId, h.id, u.m.itemId as itemid, u.m.strategy as strategy, v.r
  from h, unnest(h.upsellInformation.modifierImpressions) as u(m), unnest(u.m.recommendations) as v(r)
), md as (
  select modifierid, modifiername, price from modifier_entries
  qualify row_number() over (partition by modifierid order by modifier_modified_on desc nulls last, mapping_modified_on desc nulls last, menuitemid, modifiergroupid) = 1
), it as (
  select menuitemid, menuitemname, catalogid from menu_entries
  qualify row_number() over (partition by menuitemid order by gms_modified_on desc nulls last, mapping_modified_on desc nulls last, locationid) = 1
)
select x.locationId as locationid, x.id as transactionheaderid, x.itemid, it.menuitemname as itemname, it.catalogid, x.r.modifierId as modifierid,
  md.modifiername, md.price, x.r.position as position, x.r.selected as selected, x.strategy
from x left join md on md.modifierid = x.r.modifierId left join it on it.menuitemid = x.itemid
