-- Top 10 items per known loyalty customer, location and local daypart, plus All Day.
with orders as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), live as (
  select * from orders where coalesce(isTestOrder, false) = false and loyaltyUser.id in (select frequentcustomerid from loyalty_customers)
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), timed as (
  select l.*, timezone(coalesce(z.zone, 'America/New_York'),
           try_cast(nullif(regexp_extract(l.orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) at time zone 'UTC') as orderlocal
  from live l left join zones z on z.locationid = l.locationId
), lines as (
  select loyaltyUser.id as frequentcustomerid, locationId as locationid, orderlocal, i.menuItemId as itemid, 'item' as itemtype
  from timed, unnest(items) as u(i) where i.menuItemId is not null
  union all
  select loyaltyUser.id, locationId, orderlocal, c.comboId, 'combo' from timed, unnest(combos) as u(c)
), parts as (
  select frequentcustomerid, locationid, itemid, itemtype, 'All Day' as daypart from lines
  union all
  select frequentcustomerid, locationid, itemid, itemtype,
    case when hour(orderlocal) between 6 and 10 then 'Breakfast' when hour(orderlocal) between 11 and 13 then 'Lunch'
         when hour(orderlocal) between 14 and 16 then 'Afternoon/Snack' when hour(orderlocal) between 17 and 20 then 'Dinner'
         else 'Late Night' end
  from lines where orderlocal is not null
), counted as (select frequentcustomerid, locationid, daypart, itemid, itemtype, count(*) as frequency from parts group by all)
select frequentcustomerid, locationid, daypart,
  cast(row_number() over (partition by frequentcustomerid, locationid, daypart order by frequency desc, itemid asc nulls last, itemtype) as int) as rank,
  itemid, itemtype, frequency
from counted qualify rank <= 10
