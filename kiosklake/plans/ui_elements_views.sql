-- View and element names found in JSON object payloads, with first sighting.
with p as (
  select nullif(trim(json_extract_string(data, '$.view')), '') as view,
    coalesce(nullif(trim(json_extract_string(data, '$.element')), ''), 'None') as element,
    try_cast(nullif(regexp_extract(instant, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)', 1), '') as timestamp) as t
  from kiosk_events where json_valid(data) and starts_with(trim(data), '{')
)
select 'view' as kind, view as name, min(t) as firstseen from p where view is not null group by all
union all
select 'element', view || '/' || element, min(t) from p where view is not null group by all
