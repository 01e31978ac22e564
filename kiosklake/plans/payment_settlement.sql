-- Payments, refunds and net amount per location, business date, provider and status.
with elements as (
  select d.id, d.locationId, d.businessDate, d._ts, u.pos, u.p
  from order_docs d, unnest(d.paymentDetails) with ordinality as u(p, pos)
  where d.type = 'order-placed' and coalesce(d.isTestOrder, false) = false and u.p.transactionId is not null
), payments as (
  select * from elements qualify row_number() over (partition by p.transactionId order by _ts desc, id desc, pos) = 1
), refunds as (
  select * from order_docs where type in ('order-refund-amount', 'order-refund-transaction')
  qualify row_number() over (partition by id order by _ts desc) = 1
), back as (
  select originalTransactionId as t, count(*) as n, sum(refundedAmount) as amount from refunds group by 1
)
select locationId as locationid, try_cast(businessDate as date) as businessdate, p.paymentIntegrationId as paymentintegrationid, lower(p.status) as status,
  count(*) as payments, coalesce(sum(p.amount), 0) as amount, coalesce(sum(n), 0)::bigint as refunds, coalesce(sum(back.amount), 0) as refunded,
  coalesce(sum(p.amount), 0) - coalesce(sum(back.amount), 0) as net
from payments left join back on p.transactionId = back.t
group by 1, 2, 3, 4
