-- Repeated natural keys per checked table.
with k as (
  select 'order_docs' as tablename, count(*) as n from order_docs group by id
  union all select 'kiosk_events', count(*) from kiosk_events group by id, location
  union all select 'survey_responses', count(*) from survey_responses group by surveytransid
  union all select 'org_links', count(*) from org_links group by organizationid, locationid, organizationtype
)
select tablename, count(*) filter (where n > 1) as duplicatekeys, (sum(n) - count(*))::bigint as surplusrows, max(n) as worstcopies
from k group by tablename
