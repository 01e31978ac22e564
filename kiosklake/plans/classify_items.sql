-- Menu entries classified by ordered keyword rules on the category name.
with m as (select distinct locationid, categoryid, menuitemid, categoryname, lower(categoryname) as c from menu_entries)
select locationid, categoryid, menuitemid, categoryname,
  case when c is null or c = '' then 'Undefined'
       when c like '%beverage%' then 'Drink'
       when c like '%sauce%' or c like '%extra%' then 'Other'
       when c like '%fixin%' then 'Side'
       when c like '%sweet%' then 'Dessert'
       when c like '%biscuit%meal%' or c like '%boneless%chicken%' or c like '%family%meal%' or c like '%dinner%'
         or c like '%tender%platter%' or c like '%kid%meal%' then 'Meal'
       when c like '%limited%time%menu%' or c like '%bo%favorites%' or c like '%sandwich%' or c like '%biscuits%'
         or c like '%individual%' or c like '%regional%favorites%' or c like '%salad%' then 'Main' end as itemclass,
  case when c is null or c = '' then 0
       when c like '%beverage%' then 3
       when c like '%sauce%' or c like '%extra%' then 6
       when c like '%fixin%' then 2
       when c like '%sweet%' then 4
       when c like '%biscuit%meal%' or c like '%boneless%chicken%' or c like '%family%meal%' or c like '%dinner%'
         or c like '%tender%platter%' or c like '%kid%meal%' then 5
       when c like '%limited%time%menu%' or c like '%bo%favorites%' or c like '%sandwich%' or c like '%biscuits%'
         or c like '%individual%' or c like '%regional%favorites%' or c like '%salad%' then 1 end as itemclasstype
from m
