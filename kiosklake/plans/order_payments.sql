-- One row per payment element of placed order document versions.
select id, locationId, _ts, p.transactionId as transactionid, p.paymentIntegrationId as paymentintegrationid, p.paymentMethod as paymentmethod,
  p.status as status, p.amount as amount, p.tenderInfo.cardInfo.cardType as cardtype, p.tenderInfo.cardInfo.lastFour as lastfour
from order_docs, unnest(paymentDetails) as u(p) where type = 'order-placed'
