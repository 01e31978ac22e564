-- One boolean flag per feature from the newest settings of each organisation.
with o as (
  select id, case when json_valid(settings) then try_cast(settings::json as struct(id varchar, value boolean)[]) end as s
  from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1
)
select id,
  case when len(list_filter(s, lambda e: e.id = 'feature-loyalty')) > 0 then list_bool_or(list_transform(list_filter(s, lambda e: e.id = 'feature-loyalty'), lambda e: coalesce(e.value, false))) end as loyalty,
  case when len(list_filter(s, lambda e: e.id = 'feature-upsell-ai')) > 0 then list_bool_or(list_transform(list_filter(s, lambda e: e.id = 'feature-upsell-ai'), lambda e: coalesce(e.value, false))) end as upsellai,
  case when len(list_filter(s, lambda e: e.id = 'feature-surveys')) > 0 then list_bool_or(list_transform(list_filter(s, lambda e: e.id = 'feature-surveys'), lambda e: coalesce(e.value, false))) end as surveys,
  case when len(list_filter(s, lambda e: e.id = 'feature-charity')) > 0 then list_bool_or(list_transform(list_filter(s, lambda e: e.id = 'feature-charity'), lambda e: coalesce(e.value, false))) end as charity,
  case when len(list_filter(s, lambda e: e.id = 'feature-tips')) > 0 then list_bool_or(list_transform(list_filter(s, lambda e: e.id = 'feature-tips'), lambda e: coalesce(e.value, false))) end as tips,
  case when len(list_filter(s, lambda e: e.id = 'feature-table-tent')) > 0 then list_bool_or(list_transform(list_filter(s, lambda e: e.id = 'feature-table-tent'), lambda e: coalesce(e.value, false))) end as tabletent
from o
