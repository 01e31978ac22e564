-- Device events per location before and after their duplicates went.
with e as (
  select location, hash(struct_pack(a := coalesce(case when trim(token) <> '' then token end, case when trim(device) <> '' then device end, ticks), b := lower(category), c := lower(type), d := instant)) as k from kiosk_events
)
select location, count(*) as before, count(distinct k) as after, count(*) - count(distinct k) as removed from e group by all
