-- Refunds with a matching payment, per order, with the newest refund's status.
with r as (
  select * from order_docs where type in ('order-refund-amount', 'order-refund-transaction')
  qualify row_number() over (partition by id order by _ts desc) = 1
), p as (
  select distinct u.p.transactionId as t from order_docs d, unnest(d.paymentDetails) as u(p) where d.type = 'order-placed' and u.p.transactionId is not null
), k as (select * from r where originalTransactionId in (select t from p))
select locationId as locationid, orderId as orderid, count(*) as refunds, sum(refundedAmount)::decimal(22,3) as refundedtotal,
  case when lower(arg_max(refundType, (_ts, id))) = 'fullrefund' then 'Fully refunded' else 'Partially refunded' end as refundstatus
from k group by all
