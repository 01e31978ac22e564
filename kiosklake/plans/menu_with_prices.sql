-- Active menu items and combos at their newest price.
select menuitemid, menuitemname, itemtype as entitytype, catalogid, (pricecents / 100)::decimal(12,2) as price
from (select * from menu_entries
      qualify row_number() over (partition by menuitemid order by gms_modified_on desc nulls last, mapping_modified_on desc nulls last, locationid) = 1)
where isactive
