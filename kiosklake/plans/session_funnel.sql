-- Sessions per location reaching each funnel step.
with s as (
  select location, token,
    max(lower(category) = 'session' and lower(type) = 'started')::int as started,
    max(lower(category) = 'service' and lower(type) = 'select')::int as menu,
    max(lower(category) = 'item' and lower(type) = 'selected')::int as item,
    max(lower(category) = 'checkout' and lower(type) = 'viewed')::int as checkout,
    max(lower(category) = 'payment' and lower(type) = 'create')::int as payment,
    max(lower(category) = 'order' and lower(type) = 'paidinfull')::int as paid,
    max(lower(category) = 'session' and lower(type) = 'closed')::int as closed
  from kiosk_events where lower(module) = 'kiosk' and trim(token) <> '' group by all
)
select location, count(*) as sessions, sum(started)::bigint as started, sum(menu)::bigint as menu, sum(item)::bigint as item,
  sum(checkout)::bigint as checkout, sum(payment)::bigint as payment, sum(paid)::bigint as paid, sum(closed)::bigint as closed,
  sum(paid)::double / count(*) as paidrate
from s group by location
