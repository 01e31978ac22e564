-- One row per placed document version with modifier impression and interaction counts.
select id, locationId, _ts, cast(coalesce(len(upsellInformation.modifierImpressions), 0) as int) as nimpressions,
  cast(coalesce(len(upsellInformation.modifierInteractions), 0) as int) as ninteractions,
  coalesce(list_transform(upsellInformation.modifierImpressions, lambda m: m.itemId), []) as impressionitems
from order_docs where type = 'order-placed' and upsellInformation is not null
