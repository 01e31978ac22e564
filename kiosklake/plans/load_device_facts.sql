-- The last known state of every live kiosk.
with k as (
  select * from kiosks qualify row_number() over (partition by kioskid order by modifiedon desc) = 1
), o as (
  select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1
), live as (
  select locationid, kioskid from k where status = 2 and istest is distinct from true and locationid in (select id from o where status = 2 and isactive)
), n as (
  select locationid, deviceid, count(distinct healthdatatime) as snapshots from device_health group by all
), s as (
  select * from device_health
  qualify row_number() over (partition by locationid, deviceid order by healthdatatime desc, statuschangetime desc nulls last, _ts desc nulls last, status desc nulls last) = 1
)
select live.locationid, kioskid, coalesce(snapshots, 0) as snapshots, healthdatatime at time zone 'UTC' as lastseen,
  case when healthdatatime is null then null when status = 'Ok' then 'Up' when status = 'Dormant' then 'Caution' when status = 'Unknown' then 'Down' else 'PartialUp' end as state,
  case when statuschangetime is not null then greatest(0.0, (epoch_us(healthdatatime) - epoch_us(statuschangetime)) / 60000000.0) end as minutes
from live left join n on n.locationid = live.locationid and n.deviceid = kioskid left join s on s.locationid = live.locationid and s.deviceid = kioskid
