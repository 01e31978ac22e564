-- Category to item to modifier group to modifier bridge per catalog.
select distinct i.catalogid, i.categoryid, i.menuitemid, m.modifiergroupid, m.modifierid
from (select distinct catalogid, categoryid, menuitemid from menu_entries) i
join (select distinct catalogid, menuitemid, modifiergroupid, modifierid from modifier_entries) m
  on m.catalogid = i.catalogid and m.menuitemid = i.menuitemid
