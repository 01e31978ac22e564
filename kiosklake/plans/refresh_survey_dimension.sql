-- One row per organisation and survey; the keys, whose numbers are open, are left out.
select l.organizationid, surveyid, arg_max(surveytype, struct_pack(m := r.modifiedon, t := surveytransid)) filter (where surveytype is not null) as surveytype,
  min(r.modifiedon) at time zone 'UTC' as createdon, max(r.modifiedon) at time zone 'UTC' as modifiedon
from survey_responses r join (select distinct organizationid, locationid from org_links where organizationtype = 0) l using (locationid)
group by all
