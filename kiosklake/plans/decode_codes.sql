-- Placed orders (newest version per id) per channel label.
with orders as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc) = 1
)
select case channel when 0 then 'Kiosk' when 1 then 'OnlineOrdering' when 2 then 'External' end as channellabel, count(*) as orders
from orders group by 1
