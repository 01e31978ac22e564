-- Newest notification per failed-order incident and session.
select id, token, location, case when json_valid(data) then json_extract_string(data, '$.orderId') end as orderid,
  case when json_valid(data) then json_extract_string(data, '$.error') end as error, _ts
from kiosk_events
where lower(module) = 'connector' and lower(severity) = 'critical' and lower(category) = 'order' and lower(type) = 'ordersubmitresponse'
qualify row_number() over (partition by id, token order by _ts desc, bronze_path desc) = 1
