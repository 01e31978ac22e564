-- One row per kiosk with its location, organisation, live flag and order types.
with k as (select * from kiosks qualify row_number() over (partition by kioskid order by modifiedon desc, locationid desc) = 1
), l as (select * from organizations qualify row_number() over (partition by id order by modifiedon desc) = 1
), t as (
  select id, list_sort(list_transform(json_keys(ordertypes, '$.options'), lambda x: {'id': x,
      'label': json_extract_string(ordertypes, '$.options."' || x || '".label'),
      'enabled': try_cast(json_extract(ordertypes, '$.options."' || x || '".enabled') as boolean)})) as ot
  from l where json_valid(ordertypes)
)
select k.kioskid, k.locationid, l.parentorganizationid as organizationid, k.kioskname, k.kioskmode,
  coalesce(l.status = 2 and l.isactive and k.kioskmode = 1, false) as live, t.ot as ordertypes
from k left join l on l.id = k.locationid left join t on t.id = k.locationid
