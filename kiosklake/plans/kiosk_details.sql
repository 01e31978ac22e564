-- Per location: kiosk count, order-type configuration text and payment providers.
with l as (
  select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1
), p as (
  select d.locationId, list_sort(list_distinct(list(regexp_replace(u.p.paymentIntegrationId, '^payment-integration-', '')))) as providers
  from order_docs d, unnest(d.paymentDetails) as u(p)
  where d.type = 'order-placed' and u.p.paymentIntegrationId is not null group by 1
)
select l.id as locationid, (select count(distinct kioskid) from kiosks k where k.locationid = l.id) as kiosks, l.ordertypes,
  coalesce(p.providers, []) as paymentproviders
from l left join p on p.locationId = l.id where l.organizationkind = 1
