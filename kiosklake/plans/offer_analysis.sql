-- Offered versus selected items per prompt: item, category and unselected-category branches.
with h as (
  select * from order_docs where type = 'order-placed'
  qualify row_number() over (partition by id order by _ts desc, locationId) = 1
), p as (
  select h.id, h.locationId, u.p.promptId as promptid, u.p.selectedItems as sel, o
  from h, unnest(h.upsellInformation.upsellPrompt) as u(p), unnest(u.p.offeredItems) as v(o)
)
select distinct * from (
  select id as transactionheaderid, promptid, o.itemId as offeredid, 'item' as offertype,
    list_filter(coalesce(sel, []), lambda s: s.itemId = o.itemId)[1].itemId as selecteditemid,
    case when lower(trim(list_filter(coalesce(sel, []), lambda s: s.itemId = o.itemId)[1].quantity)) = 'true' then 1
         else try_cast(case when regexp_full_match(trim(list_filter(coalesce(sel, []), lambda s: s.itemId = o.itemId)[1].quantity), '[+-]?[0-9]+')
                            then trim(list_filter(coalesce(sel, []), lambda s: s.itemId = o.itemId)[1].quantity) end as int) end as quantity
  from p where starts_with(o.itemId, 'itm-')
  union all
  select p.id, p.promptid, p.o.itemId, 'category', s.itemId,
    case when lower(trim(s.quantity)) = 'true' then 1 else try_cast(case when regexp_full_match(trim(s.quantity), '[+-]?[0-9]+') then trim(s.quantity) end as int) end
  from p, unnest(p.sel) as w(s)
  where starts_with(p.o.itemId, 'cat-')
    and exists (select 1 from menu_entries m where m.locationid = p.locationId and m.categoryid = p.o.itemId and m.menuitemid = s.itemId)
  union all
  select id, promptid, o.itemId, 'category', null, null from p where starts_with(o.itemId, 'cat-') and coalesce(len(sel), 0) = 0
)
