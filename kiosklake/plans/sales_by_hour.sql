-- Orders and spend for each of the 24 local hours, zero-filled.
with orders as (
  select * from order_docs where type = 'order-placed' and coalesce(isTestOrder, false) = false
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), timed as (
  select o.*, hour(timezone(coalesce(z.zone, 'America/New_York'),
     try_cast(nullif(regexp_extract(o.orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) at time zone 'UTC')) as h
  from orders o left join zones z on z.locationid = o.locationId
)
select cast(r.range as int) as hour, count(t.id) as orders, coalesce(sum(t.totals.total), 0)::decimal(22,3) as spend
from range(24) r left join timed t on t.h = r.range
group by r.range
