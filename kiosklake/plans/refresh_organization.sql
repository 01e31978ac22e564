-- Newest organisation and location rows with their kiosk counts.
with o as (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1)
select id, name, organizationkind, parentorganizationid, status, isactive, istest,
  case when trim(timezone) <> '' then timezone end as timezone, case when trim(subscriptionplan) <> '' then subscriptionplan end as subscriptionplan,
  (select count(distinct kioskid) from kiosks k where k.locationid = o.id) as kiosks
from o
