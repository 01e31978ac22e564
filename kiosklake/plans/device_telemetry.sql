-- Hourly peaks of known kiosks rescaled to fractions.
with r as (
  select deviceid, locationid, cast(strftime(readingtime at time zone 'UTC', '%Y%m%d%H') as int) as dateid, metric, cast(trim(value) as double) as v
  from device_readings
  where serialnumber is not null and serialnumber <> 'no-serial' and regexp_full_match(trim(value), '[0-9]+(\.[0-9]+)?')
), p as (
  select deviceid, locationid, dateid, max(v) filter (where metric = 'CpuUsage') as c, max(v) filter (where metric = 'MemoryUsage') as m
  from r where deviceid in (select kioskid from kiosks) group by all
)
select deviceid, locationid, dateid,
  case when c > 1 then c / 100 when c <= 1 and starts_with(deviceid, 'ksk-') then c end as cpuvalue,
  case when m > 1 then m / 100 when m <= 1 and starts_with(deviceid, 'ksk-') then m end as memoryvalue
from p
