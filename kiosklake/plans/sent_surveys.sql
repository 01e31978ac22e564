-- Newest survey-sent event per session with its payload lists as text.
with s as (
  select *, try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from kiosk_events where category = 'Survey' and type = 'Sent' and trim(token) <> ''
  qualify row_number() over (partition by location, token order by t desc nulls last, _ts desc, id desc) = 1
)
select location, token, id as eventid,
  case when json_valid(data) then json_extract_string(data, '$.orderId') end as orderid,
  case when json_valid(data) then json_extract_string(data, '$.surveyIds') end as surveyids,
  case when json_valid(data) then json_extract_string(data, '$.itemId') end as itemids
from s
