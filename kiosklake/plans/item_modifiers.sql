-- One row per option of each item of placed order document versions.
select id, locationId, i.orderItemId as orderitemid, i.menuItemId as menuitemid, o.modifierId as modifierid, o.modifierGroupId as modifiergroupid,
  o.modifierGroupName as modifiergroupname, o.name as name, o.quantity as quantity, o.freeQuantity as freequantity, o.price as price,
  o.totalPrice as totalprice, o.isDefault as isdefault
from order_docs, unnest(items) as u(i), unnest(i.options) as v(o) where type = 'order-placed'
