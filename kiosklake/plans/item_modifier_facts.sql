-- Item modifier fact keyed by header, line, group and modifier; first option wins.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), x as (
  select h.id, h.locationId, u.ip, u.i.orderItemId as orderitemid, v.op, v.o
  from h, unnest(h.items) with ordinality as u(i, ip), unnest(u.i.options) with ordinality as v(o, op)
  where u.i.orderItemId is not null and v.o.modifierId is not null
)
select id as transactionheaderid, orderitemid, o.modifierGroupId as modifiergroupid, o.modifierId as modifierid, locationId as locationid,
  cast(coalesce(o.quantity, 1) as int) as quantity, o.freeQuantity as freequantity, o.price as price, o.totalPrice as totalprice
from x qualify row_number() over (partition by id, orderitemid, o.modifierGroupId, o.modifierId order by ip, op) = 1
