-- Recorded modifier actions with the order line, quantity and price they belong to.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), a as (
  select h.locationId, h.id, h.items, a from h, unnest(h.upsellInformation.modifierInteractions) as u(a)
), m as (
  select *, list_filter(coalesce(items, []), lambda i: i.menuItemId = a.itemId and len(list_filter(coalesce(i.options, []), lambda o: o.modifierId = a.modifierId)) > 0)[1] as it from a
)
select locationId as locationid, id as transactionheaderid, a.itemId as itemid, a.modifierId as modifierid, a.modifierGroupId as modifiergroupid,
  a.action as action, it.orderItemId as orderitemid,
  list_filter(it.options, lambda o: o.modifierId = a.modifierId)[1].quantity as modifierquantity,
  list_filter(it.options, lambda o: o.modifierId = a.modifierId)[1].price as modifierprice, 5 as sourceid
from m
