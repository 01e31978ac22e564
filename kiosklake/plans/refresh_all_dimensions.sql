-- Distinct non-null natural keys of each staged dimension.
select 'catalog' as dimension, count(distinct catalogid) as rowcount from menu_entries
union all select 'category_hierarchy', count(*) from (select distinct locationid, categoryid, menuitemid from menu_entries where locationid is not null and categoryid is not null and menuitemid is not null)
union all select 'itemcategory', count(*) from (select distinct locationid, categoryid from menu_entries where locationid is not null and categoryid is not null)
union all select 'menuitem', count(distinct menuitemid) from menu_entries
union all select 'kiosk', count(*) from (select distinct locationid, kioskid from kiosks where locationid is not null and kioskid is not null)
union all select 'modifier', count(distinct modifierid) from modifier_entries
union all select 'modifier_group', count(distinct modifiergroupid) from modifier_entries
union all select 'modifier_group_mapping', count(*) from (select distinct modifiergroupid, modifierid from modifier_entries where modifiergroupid is not null and modifierid is not null)
union all select 'organizationlocation', count(*) from (select distinct organizationid, locationid from org_links where organizationid is not null and locationid is not null)
union all select 'frequentcustomer', count(distinct frequentcustomerid) from loyalty_customers
