-- Non-test kiosks with status 2 at active locations.
with k as (select * from kiosks qualify row_number() over (partition by locationid, kioskid order by modifiedon desc) = 1
), l as (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1)
select locationid, kioskid from k
where status = 2 and coalesce(istest, false) = false and locationid in (select id from l where organizationkind = 1 and isactive)
