-- Latest cancel, abandon or exception per session on a non-test kiosk as an abort header.
with k as (
  select kioskid from kiosks qualify row_number() over (partition by kioskid order by modifiedon desc, locationid desc) = 1 and coalesce(istest, false) = false
), e as (
  select *, try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from kiosk_events
  where category in ('Order', 'insight') and type in ('Cancelled', 'OrderCancelled', 'Abandoned', 'Exception')
    and trim(token) <> '' and device in (select kioskid from k)
), l as (
  select * from e qualify row_number() over (partition by location, token order by t desc nulls last, _ts desc, id desc) = 1
)
select 'abort-' || id as transactionheaderid, location, token,
  case when json_valid(data) and trim(json_extract_string(data, '$.order.sessionId')) <> '' then 'ord-' || json_extract_string(data, '$.order.sessionId') end as orderid,
  case when type in ('Abandoned', 'Exception') then 'Abandoned' else 'Cancelled' end as orderstatus,
  case when contains(coalesce(data, ''), '"channel":1') then 'OnlineOrdering' when contains(coalesce(data, ''), '"channel":2') then 'External' else 'Kiosk' end as channel,
  0::decimal(12,3) as total
from l
