-- Upsell groups seen in offers with their offer counts.
select o.upsellGroupId as upsellgroupid, count(*) as offers
from order_docs, unnest(upsellInformation.upsellPrompt) as u(p), unnest(p.offeredItems) as v(o)
where type = 'order-placed' and o.upsellGroupId is not null group by 1
