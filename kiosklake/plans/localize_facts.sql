-- Local order time, local hour id and business date per header.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), t as (
  select h.locationId, h.id, h.businessDate, coalesce(z.zone, 'America/New_York') as zone,
    timezone(coalesce(z.zone, 'America/New_York'), try_cast(nullif(regexp_extract(h.orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) at time zone 'UTC') as loc
  from h left join zones z on z.locationid = h.locationId
)
select locationId as locationid, id as transactionheaderid, zone as timezone, loc as orderdatelocal,
  cast(strftime(loc, '%Y%m%d%H') as int) as dateid,
  coalesce(case when regexp_full_match(businessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(businessDate as date) end, cast(loc as date)) as businessdate
from t
