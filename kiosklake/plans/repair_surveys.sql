-- Survey responses with organisation, local completion time and hour id; item surveys need a menu item.
with r as (
  select * from survey_responses qualify row_number() over (partition by surveytransid order by modifiedon desc) = 1
), k as (
  select * from r where itemid is null or exists (select 1 from menu_entries m where m.locationid = r.locationid and m.menuitemid = r.itemid)
), zones as (
  select id as locationid, coalesce(z.name, 'America/New_York') as zone
  from (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1) o
  left join pg_timezone_names() z on z.name = trim(o.timezone)
), own as (select locationid, min(organizationid) as organizationid from org_links where organizationtype = 0 group by 1)
select k.surveytransid, k.locationid, own.organizationid, k.itemid,
  timezone(coalesce(z.zone, 'America/New_York'), k.modifiedon) as completedlocal,
  cast(strftime(timezone(coalesce(z.zone, 'America/New_York'), k.modifiedon), '%Y%m%d%H') as int) as dateid
from k left join zones z on z.locationid = k.locationid left join own on own.locationid = k.locationid
