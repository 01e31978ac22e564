-- One row per item of placed order document versions.
select id, locationId, _ts, i.orderItemId as orderitemid, i.itemSessionId as itemsessionid, i.menuItemId as menuitemid, i.name as name,
  i.categoryId as categoryid, i.categoryName as categoryname, i.quantity as quantity, i.unitPrice as unitprice, i.totalPrice as totalprice,
  i.unitPriceCents as unitpricecents, i.totalPriceCents as totalpricecents, i.upsellSource.upsellId as upsellid,
  i.upsellSource.upsellLevelType as upselllevel, cast(coalesce(len(i.options), 0) as int) as noptions
from order_docs, unnest(items) as u(i) where type = 'order-placed'
