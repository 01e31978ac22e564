-- One row per combo component selection of every placed document version.
select d.id, d.locationId, c.comboId as comboid, c.orderItemId as combolineid, c.quantity as comboquantity,
  s.componentId as componentid, s.name as componentname, s.item.menuItemId as itemid, s.item.name as itemname,
  cast(round(s.item.totalPrice * 100, 0) as bigint) as componentpricecents
from order_docs d, unnest(d.combos) as u(c), unnest(c.componentSelections) as v(s)
where d.type = 'order-placed'
