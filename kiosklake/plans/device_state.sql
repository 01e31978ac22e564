-- Health snapshots of live kiosks mapped to states, with minutes since the status change.
with k as (
  select * from kiosks qualify row_number() over (partition by kioskid order by modifiedon desc, locationid desc) = 1
), o as (
  select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1
), live as (
  select kioskid from k where status = 2 and locationid in (select id from o where status = 2)
), s as (
  select * from device_health where deviceid in (select kioskid from live)
  qualify row_number() over (partition by locationid, deviceid, healthdatatime order by statuschangetime desc nulls last, _ts desc, status asc nulls last) = 1
)
select locationid, deviceid, healthdatatime at time zone 'UTC' as healthdatatime, status,
  case status when 'Ok' then 'Up' when 'Dormant' then 'Caution' when 'Unknown' then 'Down' else 'PartialUp' end as state,
  case when statuschangetime is not null then greatest(0.0, (epoch_us(healthdatatime) - epoch_us(statuschangetime)) / 60000000.0) end as minutes
from s
