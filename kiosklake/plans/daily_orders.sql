-- Orders and active locations per business date.
with orders as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
)
select try_cast(businessDate as date) as businessdate, count(distinct locationId) as locations, count(*) as orders
from orders where coalesce(isTestOrder, false) = false
group by 1
