-- Loyalty accounts sharing organisation, phone and source.
with c as (
  select *, count(*) over (partition by organizationid, phone, source) as groupsize,
    count(*) filter (where isactive) over (partition by organizationid, phone, source) as activecount,
    cast(row_number() over (partition by organizationid, phone, source order by createdon, frequentcustomerid) as int) as agerank
  from loyalty_customers where phone is not null
)
select frequentcustomerid, organizationid, phone, source, groupsize, activecount, agerank from c where groupsize > 1
