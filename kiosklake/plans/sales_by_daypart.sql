-- Orders and spend in six local-time dayparts.
with orders as (
  select * from order_docs where type = 'order-placed' and coalesce(isTestOrder, false) = false
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), t as (
  select o.*, hour(timezone(coalesce(z.zone, 'America/New_York'),
     try_cast(nullif(regexp_extract(o.orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) at time zone 'UTC')) as h
  from orders o left join zones z on z.locationid = o.locationId
)
select case when h between 0 and 5 then 'Overnight_0_5' when h between 6 and 9 then 'Breakfast_6_9' when h between 10 and 13 then 'Lunch_10_13'
  when h between 14 and 15 then 'Afternoon_Snack_14_15' when h between 16 and 21 then 'Dinner_16_21' when h between 22 and 23 then 'Late_Night_22_23' end as daypart,
  count(*) as orders, sum(totals.total)::decimal(22,3) as spend
from t group by 1
