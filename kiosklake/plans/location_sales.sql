-- Per location: orders, spend, mean spend, first and last order time.
with orders as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
)
select locationId as locationid, count(*) as orders, sum(totals.total) as spend,
  sum(totals.total)::double / count(*) as meanspend,
  min(try_cast(nullif(regexp_extract(orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp)) as firstorder,
  max(try_cast(nullif(regexp_extract(orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp)) as lastorder
from orders where coalesce(isTestOrder, false) = false
group by locationId
