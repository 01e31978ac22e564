-- Events after the watermark minus the overlap, with the new watermark.
with s as (select id, location, _ts, bronze_path from kiosk_events where _ts > 1740787200 - 600)
select *, (select max(_ts) from s) as newmark from s
