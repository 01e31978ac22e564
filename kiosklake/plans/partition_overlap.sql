-- Per landing hour: event-time span and gap to the previous hour's latest event.
with e as (
  select regexp_extract(bronze_path, '([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})', 1) as hour,
    try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from kiosk_events
), h as (select hour, min(t) as mintime, max(t) as maxtime from e group by hour)
select hour, mintime, maxtime, (epoch_us(mintime) - epoch_us(lag(maxtime) over (order by hour))) / 60000000.0 as gapminutes from h
