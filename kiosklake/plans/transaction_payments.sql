-- Newest version of each payment transaction with its header.
with p as (
  select d.id, d.locationId, d._ts, u.pos, u.p
  from order_docs d, unnest(d.paymentDetails) with ordinality as u(p, pos)
  where d.type = 'order-placed' and u.p.transactionId is not null
)
select p.transactionId as transactionid, id as transactionheaderid, locationId as locationid,
  p.paymentIntegrationId as paymentintegrationid, p.paymentMethod as paymentmethod, p.status as status, p.amount as amount
from p qualify row_number() over (partition by p.transactionId order by _ts desc, id desc, pos) = 1
