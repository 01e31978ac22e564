-- Per location: events kept and removed by a rollback at 2025-03-01.
select location, count(*) filter (where _ts < 1740787200) as kept, count(*) filter (where _ts >= 1740787200) as removed
from kiosk_events group by location
