-- Orders per location for the busiest location and its owning organisation.
with per_loc as (select locationId as locationid, count(distinct id) as orders from order_docs group by 1
), l as (select locationid from per_loc order by orders desc, locationid limit 1
), o as (select min(organizationid) as scopeid from org_links where organizationtype = 0 and locationid in (select locationid from l)
), scopes as (
  select locationid as scopeid, locationid from l
  union all
  select distinct o.scopeid, k.locationid from o join org_links k on k.organizationid = o.scopeid and k.organizationtype = 0 where o.scopeid is not null
)
select s.scopeid, s.locationid, coalesce(p.orders, 0) as orders from scopes s left join per_loc p on p.locationid = s.locationid
