-- Denormalised order lines with location, item, type, kiosk and customer.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), l as (select id, name from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1)
select h.id as transactionheaderid, i.orderItemId as orderitemid, h.locationId as locationid, l.name as locationname,
  i.categoryName as categoryname, i.name as itemname, i.quantity as quantity, i.totalPrice as totalprice, h.orderTypeLabel as ordertypelabel,
  h.kioskSource.name as kioskname, h.loyaltyUser.id as frequentcustomerid
from h left join l on l.id = h.locationId, unnest(h.items) as u(i)
