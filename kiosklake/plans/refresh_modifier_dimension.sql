-- Newest staged version of each modifier.
select modifierid, modifiername, price, isactive, isdefault, modifier_modified_on at time zone 'UTC' as modifier_modified_on
from modifier_entries
qualify row_number() over (partition by modifierid order by modifier_modified_on desc nulls last, mapping_modified_on desc nulls last, menuitemid, modifiergroupid) = 1
