-- Event rows whose payload is present but not valid JSON.
select id, location, bronze_path, _ts, 'invalid json' as reason from kiosk_events
where data is not null and data <> '' and not json_valid(data)
