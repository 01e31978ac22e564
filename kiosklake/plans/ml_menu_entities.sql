-- Menu item attributes with rating count and mean per location and category.
with h as (
  select * from menu_entries qualify row_number() over (partition by locationid, categoryid, menuitemid order by mapping_modified_on desc, catalogid) = 1
), r as (
  select * from survey_responses qualify row_number() over (partition by surveytransid order by modifiedon desc) = 1
), k as (
  select itemid, count(*) as ratingcount, round(sum(cast(trim(rating) as int))::decimal(38,0) / count(*), 2)::decimal(10,2) as ratingmean
  from r where surveytransstatus = '2' and itemid is not null and regexp_full_match(trim(rating), '[+-]?[0-9]+') group by itemid
)
select locationid, categoryid, categoryname, menuitemid, menuitemname, itemtype, pricecents, isactive,
  coalesce(k.ratingcount, 0) as ratingcount, k.ratingmean
from h left join k on k.itemid = h.menuitemid
