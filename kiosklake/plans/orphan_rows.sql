-- Survey responses without a placed order, and refunds without a payment.
select 'survey_without_order' as "check", cast(surveytransid as varchar) as rowid, min(locationid) as locationid
from survey_responses s
where orderid is null or not exists (select 1 from order_docs o where o.type = 'order-placed' and o.locationId = s.locationid and o.orderId = s.orderid)
group by 1, 2
union all
select 'refund_without_payment', id, min(locationId)
from order_docs r
where type in ('order-refund-amount', 'order-refund-transaction')
  and (originalTransactionId is null or originalTransactionId not in (
    select u.p.transactionId from order_docs d, unnest(d.paymentDetails) as u(p) where d.type = 'order-placed' and u.p.transactionId is not null))
group by 1, 2
