-- Rows, greatest first column (as text) and latest change per table.
select 'order_docs' as tablename, count(*) as rows, max(cast(id as varchar)) as maxkey, max(to_timestamp(_ts)) at time zone 'UTC' as lastchange from order_docs
union all select 'kiosk_events', count(*), max(cast(id as varchar)), max(to_timestamp(_ts)) at time zone 'UTC' from kiosk_events
union all select 'device_health', count(*), max(cast(locationid as varchar)), max(to_timestamp(_ts)) at time zone 'UTC' from device_health
union all select 'device_readings', count(*), max(cast(readingid as varchar)), max(readingtime) at time zone 'UTC' from device_readings
union all select 'weather_days', count(*), max(cast(locationid as varchar)), max(syncedat) at time zone 'UTC' from weather_days
union all select 'organizations', count(*), max(cast(id as varchar)), max(modifiedon) at time zone 'UTC' from organizations
union all select 'org_links', count(*), max(cast(organizationid as varchar)), max(sysinserttime) at time zone 'UTC' from org_links
union all select 'kiosks', count(*), max(cast(kioskid as varchar)), max(modifiedon) at time zone 'UTC' from kiosks
union all select 'menu_entries', count(*), max(cast(menuitemid as varchar)), max(mapping_modified_on) at time zone 'UTC' from menu_entries
union all select 'modifier_entries', count(*), max(cast(modifierid as varchar)), max(mapping_modified_on) at time zone 'UTC' from modifier_entries
union all select 'loyalty_customers', count(*), max(cast(frequentcustomerid as varchar)), max(to_timestamp(syscosmosts)) at time zone 'UTC' from loyalty_customers
union all select 'survey_responses', count(*), max(cast(surveytransid as varchar)), max(modifiedon) at time zone 'UTC' from survey_responses
