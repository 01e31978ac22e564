-- Survey id by item id pairs of each session's newest sent survey.
with s as (
  select *, try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from kiosk_events where category = 'Survey' and type = 'Sent' and trim(token) <> ''
  qualify row_number() over (partition by location, token order by t desc nulls last, _ts desc, id desc) = 1
), p as (
  select location, token,
    case when json_valid(data) then json_extract_string(data, '$.orderId') end as orderid,
    case when json_valid(data) then json_extract_string(data, '$.surveyIds') end as sraw,
    case when json_valid(data) then json_extract_string(data, '$.itemId') end as iraw
  from s
), l as (
  select location, token, orderid,
    case when starts_with(trim(sraw), '[') then cast(sraw::json as varchar[]) else string_split(sraw, ',') end as sl,
    case when starts_with(trim(iraw), '[') then cast(iraw::json as varchar[]) else string_split(iraw, ',') end as il
  from p
)
select distinct location, token, orderid, trim(sv) as surveyid, trim(iv) as itemid
from l, unnest(sl) as a(sv), unnest(il) as b(iv)
where trim(sv) <> '' and trim(iv) <> ''
