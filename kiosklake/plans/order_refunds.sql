-- Refund document versions.
select id, type, orderId, locationId, _ts, originalTransactionId as originaltransactionid, refundTransactionId as refundtransactionid,
  refundType as refundtype, refundedAmount as refundedamount
from order_docs where type in ('order-refund-amount', 'order-refund-transaction')
