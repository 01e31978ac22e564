-- Per organisation: customers, active, inactive, orders, spend, mean spend per order.
select organizationid, count(*) as customers, count(*) filter (where isactive) as active,
  count(*) filter (where not isactive) as inactive, sum(ordercount)::bigint as orders, sum(amountspent) as spend,
  case when sum(ordercount) <> 0 then sum(amountspent)::double / sum(ordercount) end as meanspend
from loyalty_customers group by organizationid
