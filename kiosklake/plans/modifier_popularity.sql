-- Items each modifier is added to in ISO week 2025-05, per location and organisation.
with o as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by locationId, id order by _ts desc) = 1
), w as (
  select * from o where coalesce(isTestOrder, false) = false
    and case when regexp_full_match(businessDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(businessDate as date) end is not null
    and isoyear(try_cast(businessDate as date)) = 2025 and week(try_cast(businessDate as date)) = 5
), lines as (
  select w.locationId, i.menuItemId as itemid, op.modifierId as modifierid
  from w, unnest(w.items) as u(i), unnest(i.options) as v(op) where i.menuItemId is not null and op.modifierId is not null
), own as (
  select locationid, min(organizationid) as organizationid from org_links where organizationtype = 0 group by 1
), both_levels as (
  select 'location' as level, locationId as scope, modifierid, itemid, count(*) as adds from lines group by all
  union all
  select 'organization', own.organizationid, modifierid, itemid, count(*) from lines join own on own.locationid = lines.locationId group by all
)
select level, scope, modifierid, itemid, adds, (adds * 100 // sum(adds) over (partition by level, scope, modifierid))::bigint as pct,
  cast(row_number() over (partition by level, scope, modifierid order by adds desc, itemid) as int) as rank
from both_levels
