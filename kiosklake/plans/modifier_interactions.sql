-- One row per recorded modifier action.
select id, locationId, a.itemId as itemid, a.modifierId as modifierid, a.modifierGroupId as modifiergroupid, a.action as action,
  try_cast(nullif(regexp_extract(a.recordedAt, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as recordedat
from order_docs, unnest(upsellInformation.modifierInteractions) as u(a) where type = 'order-placed'
