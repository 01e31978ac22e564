-- The earliest answered version of every survey, or else its latest version.
with v as (
  select *, coalesce(surveytransstatus = '2', false) as answered from survey_responses
), s as (
  select * from v
  qualify row_number() over (partition by surveytransid order by answered desc, case when answered then modifiedon end, modifiedon desc) = 1
), owner as (
  select locationid, min(organizationid) as organizationid from org_links where organizationtype = 0 group by all
)
select surveytransid, organizationid, s.locationid, orderid, surveyid, itemid, answered as isresponded, rating,
  case when answered then modifiedon at time zone 'UTC' end as completedon
from s left join owner using (locationid)
