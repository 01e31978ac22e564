-- Modifier mapping rows for every location of the organisation owning the most locations.
with owned as (
  select organizationid, count(distinct locationid) as n from org_links where organizationtype = 0 group by 1
), scope as (select organizationid from owned order by n desc, organizationid limit 1
), locs as (select distinct locationid from org_links where organizationtype = 0 and organizationid in (select organizationid from scope)
), cats as (select distinct locationid, catalogid from menu_entries where locationid in (select locationid from locs)
), m as (
  select * from modifier_entries
  qualify row_number() over (partition by menuitemid, modifiergroupid, modifierid order by mapping_modified_on desc, catalogid) = 1
)
select distinct c.locationid, m.menuitemid, m.modifiergroupid, m.modifierid, m.modifiergroupname, m.modifiername, m.min_selection,
  m.max_selection, m.isdefault, m.price
from cats c join m on m.catalogid = c.catalogid
