-- Every hour of four years with its calendar attributes, the hour 52 weeks before and the orders placed in it.
with latest as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), placed as (
  select date_trunc('hour', timezone(coalesce(z.zone, 'America/New_York'),
     try_cast(nullif(regexp_extract(o.orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) at time zone 'UTC')) as h, count(*) as n
  from latest o left join zones z on z.locationid = o.locationId where coalesce(o.isTestOrder, false) = false
  group by 1
), hours as (
  select unnest(generate_series(timestamp '2023-01-01 00:00:00', timestamp '2026-12-31 23:00:00', interval 1 hour)) as t
)
select strftime(t, '%Y%m%d%H')::int as dateid, t::date as date, hour(t)::int as hour, dayofweek(t)::int as weekday,
  (floor(date_diff('day', date '2023-01-01', t::date) / 7)::int % 52 + 1)::int as week, month(t)::int as month, quarter(t)::int as quarter, year(t)::int as year,
  dayofyear(t)::int as dayofyear, case when hour(t) between 3 and 11 then 'Breakfast' when hour(t) between 12 and 16 then 'Lunch' else 'Dinner' end as daypart,
  case when t >= timestamp '2023-12-31 00:00:00' then strftime(t - interval 364 day, '%Y%m%d%H')::int end as priordateid, coalesce(n, 0)::bigint as orders
from hours left join placed on h = t
