-- Per location: compared orders, amount mismatches and net difference.
with o as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), d as (
  select locationId, (totals.total - totals.tip - totals.serviceCharge - totals.charityAmount)
     - (totals.subTotal - totals.discount - totals.reward + totals.tax) as diff
  from o
  where totals.total is not null and totals.tip is not null and totals.serviceCharge is not null and totals.charityAmount is not null
    and totals.subTotal is not null and totals.discount is not null and totals.reward is not null and totals.tax is not null
)
select locationId as locationid, count(*) as orders, count(*) filter (where diff <> 0) as mismatches, sum(diff)::decimal(22,3) as netdifference
from d group by locationId
