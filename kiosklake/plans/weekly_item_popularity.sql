-- Weekly share of each menu item at its location and over its owner's locations.
with orders as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), lines as (
  select l.organizationid, o.locationId as locationid, year(try_cast(businessDate as date)) as year, week(try_cast(businessDate as date)) as week, u.i
  from orders o join (select distinct organizationid, locationid from org_links where organizationtype = 0) l on l.locationid = o.locationId, unnest(o.items) as u(i)
  where coalesce(o.isTestOrder, false) = false and try_cast(businessDate as date) is not null and u.i.menuItemId is not null
), counted as (
  select organizationid, locationid, year, week, i.menuItemId as menuitemid, max(i.unitPrice) as unitprice, count(*) as locationlines
  from lines group by all
)
select organizationid, locationid, year::int as year, week::int as week, menuitemid, unitprice, locationlines,
  100.0::double * locationlines / sum(locationlines) over (partition by organizationid, locationid, year, week) as locationpct,
  (sum(locationlines) over (partition by organizationid, year, week, menuitemid))::bigint as organizationlines,
  100.0::double * sum(locationlines) over (partition by organizationid, year, week, menuitemid) / sum(locationlines) over (partition by organizationid, year, week) as organizationpct
from counted
