-- Payments, refunds and payment status of every order that is no test.
with o as (
  select locationId, id, isTestOrder from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), elements as (
  select d.locationId, d.id, d._ts, unnest(d.paymentDetails) as p, generate_subscripts(d.paymentDetails, 1) as place from order_docs d where d.type = 'order-placed'
), p as (
  select * from elements where p.transactionId is not null
  qualify row_number() over (partition by p.transactionId order by _ts desc, id desc, place) = 1
), r as (
  select * from order_docs where type in ('order-refund-amount', 'order-refund-transaction')
  qualify row_number() over (partition by id order by _ts desc) = 1
), taken as (
  select locationId, id, count(*) as payments, coalesce(sum(p.amount), 0) as amount from p group by all
), back as (
  select p.locationId, p.id, count(*) as refunds, coalesce(sum(r.refundedAmount), 0) as refunded, first(r.refundType order by r._ts desc, r.id desc) as last
  from r join p on r.originalTransactionId = p.p.transactionId group by all
)
select o.locationId as locationid, o.id as transactionheaderid, coalesce(payments, 0) as payments, coalesce(amount, 0)::decimal(22,3) as amount,
  coalesce(refunds, 0) as refunds, coalesce(refunded, 0)::decimal(22,3) as refunded,
  case when refunds > 0 then case when lower(last) = 'fullrefund' then 'Fully refunded' else 'Partially refunded' end when payments > 0 then 'paid' end as paymentstatus
from o left join taken using (locationId, id) left join back using (locationId, id)
where isTestOrder is distinct from true
