-- One row per upsell prompt: its first offers, and the selection that converted it or else the newest.
with prompts as (
  select d.locationId, d.id, d._ts, u.pos, u.p
  from order_docs d, unnest(d.upsellInformation.upsellPrompt) with ordinality as u(p, pos)
  where d.type = 'order-placed' and coalesce(d.isTestOrder, false) = false and u.p.promptId is not null and u.p.offeredItems is not null
), versions as (
  select *, coalesce(len(p.selectedItems), 0) > 0 as converted from prompts
  qualify row_number() over (partition by locationId, id, p.promptId, _ts order by pos) = 1
), ranked as (
  select *, first_value(p.offeredItems) over (partition by locationId, id, p.promptId order by _ts) as offered,
    row_number() over (partition by locationId, id, p.promptId order by converted desc, case when converted then _ts else -_ts end) as rank
  from versions
)
select locationId as locationid, id as transactionheaderid, p.promptId as recommendationid,
  list_transform(offered, lambda x: x.itemId) as offereditems, list_transform(p.selectedItems, lambda x: x.itemId) as selecteditems, converted as isconverted
from ranked where rank = 1
