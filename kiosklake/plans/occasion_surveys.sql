-- Occasion survey responses plus skipped surveys of placed orders.
with r as (
  select * from survey_responses qualify row_number() over (partition by surveytransid order by modifiedon desc) = 1
)
select 'response' as source, locationid, orderid, surveyid, rating,
  coalesce(surveytype, case when regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?') then 1 else 2 end)::int as surveytype
from r where itemid is null
union all
select distinct 'skipped', location, json_extract_string(data, '$.orderId'), null, null, null::int
from kiosk_events
where category = 'Survey' and type = 'SurveySkipped' and json_valid(data)
  and json_extract_string(data, '$.orderId') in (select orderId from order_docs where type = 'order-placed' and orderId is not null)
