-- One row per recommended modifier of each modifier impression.
select id, locationId, m.itemId as itemid, m.strategy as strategy, r.modifierId as modifierid, r.position as position, r.score as score,
  r.selected as selected, r.preSelected as preselected, r.preDeselected as predeselected, r.confirmedRemoved as confirmedremoved
from order_docs, unnest(upsellInformation.modifierImpressions) as u(m), unnest(m.recommendations) as v(r) where type = 'order-placed'
