-- Completed survey responses of January 2025 with calendar attributes.
with r as (
  select * from survey_responses qualify row_number() over (partition by surveytransid order by modifiedon desc) = 1
), c as (
  select *, (modifiedon at time zone 'UTC') as m from r
  where surveytransstatus = '2' and modifiedon >= timestamptz '2025-01-01 00:00:00+00' and modifiedon < timestamptz '2025-02-01 00:00:00+00'
)
select surveytransid, locationid, surveyid, itemid, rating, cast(m as date) as date, hour(m) as hour, dayofweek(m) as weekday,
  cast((floor(datediff('day', date '2023-01-01', cast(m as date)) / 7)::bigint % 52 + 52) % 52 + 1 as int) as week,
  case when hour(m) between 3 and 11 then 'Breakfast' when hour(m) between 12 and 16 then 'Lunch' else 'Dinner' end as daypart
from c
