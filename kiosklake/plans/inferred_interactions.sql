-- Inferred modifier actions for orders without recorded actions.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), r as (
  select * from modifier_entries
  qualify row_number() over (partition by modifiergroupid, modifierid order by mapping_modified_on desc, menuitemid, catalogid) = 1
), o as (
  select h.locationId, h.id, i.orderItemId as orderitemid, op.modifierGroupId as modifiergroupid, op.modifierId as modifierid, op.quantity as q
  from h, unnest(h.items) as u(i), unnest(i.options) as v(op)
  where coalesce(len(h.upsellInformation.modifierInteractions), 0) = 0
), j as (
  select o.*, r.isdefault as d, r.min_selection as mn, r.max_selection as mx
  from o left join r on r.modifiergroupid = o.modifiergroupid and r.modifierid = o.modifierid
)
select locationId as locationid, id as transactionheaderid, orderitemid, modifiergroupid, modifierid,
  case when d = false and mn = 0 and mx >= 0 then 'optional' when d = false and mn >= 1 and mx >= 1 then 'required' when d = true then 'default' end as selectiontype,
  case when coalesce(d = false and mn = 0 and mx >= 0, false) and q >= 1 then 'added'
       when coalesce(d = false and mn >= 1 and mx >= 1, false) and q >= 1 then 'selected'
       when d = true and mn >= 1 and mx >= 1 and q >= 1 then 'kept'
       when d = true and mn >= 1 and mx >= 1 and q = 0 then 'removed' end as action,
  6 as sourceid
from j
