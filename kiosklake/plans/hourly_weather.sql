-- One typed row per hour of each location's last weather sync per day.
with d as (
  select * from weather_days qualify row_number() over (partition by locationid, weatherdate order by syncedat desc) = 1
), v as (select *, json_valid(weatherinfo) as ok from d
), h as (
  select locationid, weatherdate, unnest(json_keys(weatherinfo, '$.Hours')) as k, weatherinfo from v where ok
)
select locationid, weatherdate,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".Hour') as int) as hour,
  cast(strftime(weatherdate, '%Y%m%d') as int) * 100 + try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".Hour') as int) as dateid,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".TemperatureInCelcius') as double) as temperature,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".FeelsLikeInCelcius') as double) as feelslike,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".Humidity') as int) as humidity,
  json_extract_string(weatherinfo, '$.Hours."' || k || '".Condition') as condition,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".WindKph') as int) as windkph,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".PrecipitationMm') as double) as precipitationmm,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".CloudCover') as int) as cloudcover,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".UvIndex') as int) as uvindex,
  try_cast(json_extract(weatherinfo, '$.Hours."' || k || '".IsDay') as boolean) as isday
from h
