-- Raw nge events routed to kiosk events or order-submit incidents.
with r as (
  select *, case when lower(module) = 'kiosk' then 'kiosk'
    when lower(module) = 'connector' and lower(severity) = 'critical' and lower(category) = 'order' and lower(type) = 'ordersubmitresponse' then 'incident' end as route
  from kiosk_events where lower(application) = 'nge'
)
select route, id, location, min(_ts) as firstts, count(*) as copies from r where route is not null group by all
