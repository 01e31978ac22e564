-- One row per upsell prompt with offered and selected item ids.
select id, locationId, p.promptId as promptid, p.promptTime as prompttime, cast(len(p.offeredItems) as int) as noffered,
  cast(coalesce(len(p.selectedItems), 0) as int) as nselected,
  list_transform(p.offeredItems, lambda o: o.itemId) as offereditems, list_transform(p.selectedItems, lambda o: o.itemId) as selecteditems
from order_docs, unnest(upsellInformation.upsellPrompt) as u(p) where type = 'order-placed'
