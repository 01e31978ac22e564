-- Order document versions failing basic rules, with sorted reasons.
with d as (select * from order_docs qualify row_number() over (partition by id, _ts order by bronze_path) = 1
), r as (
  select id, _ts, list_sort(list_filter([
    case when type is null or type not in ('order-placed', 'order-refund-amount', 'order-refund-transaction') then 'unknown_type' end,
    case when try_cast(nullif(regexp_extract(orderDate, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) is null then 'bad_order_date' end,
    case when type = 'order-placed' and coalesce(len(items), 0) + coalesce(len(combos), 0) = 0 then 'no_lines' end,
    case when type = 'order-placed' and totals.total is not null and totals.tip is not null and totals.serviceCharge is not null
      and totals.charityAmount is not null and totals.subTotal is not null and totals.discount is not null and totals.reward is not null
      and totals.tax is not null
      and (totals.total - totals.tip - totals.serviceCharge - totals.charityAmount) <> (totals.subTotal - totals.discount - totals.reward + totals.tax)
      then 'amount_mismatch' end], lambda x: x is not null)) as reasons
  from d
)
select * from r where len(reasons) > 0
