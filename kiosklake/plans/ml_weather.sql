-- Hourly weather features with the owning organisation and date parts.
with d as (
  select * from weather_days qualify row_number() over (partition by locationid, weatherdate order by syncedat desc) = 1
), h as (
  select locationid, weatherdate, unnest(json_keys(weatherinfo, '$.Hours')) as k, weatherinfo from d where json_valid(weatherinfo)
), own as (select locationid, min(organizationid) as organizationid from org_links where organizationtype = 0 group by 1)
select h.locationid, own.organizationid, weatherdate,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".Hour') as int) as hour,
  year(weatherdate) as year, month(weatherdate) as month, week(weatherdate) as isoweek, isodow(weatherdate) as weekday,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".TemperatureInCelcius') as double) as temperature,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".Humidity') as int) as humidity,
  json_extract_string(weatherinfo, '$.Hours."' || k || '".Condition') as condition,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".PrecipitationMm') as double) as precipitationmm
from h left join own on own.locationid = h.locationid
