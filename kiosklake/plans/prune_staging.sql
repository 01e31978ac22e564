-- Staged order documents kept as the 10-minute tail before the 2025-03-01 load mark.
select id, _ts, type, isTestOrder as istest from order_docs where _ts >= 1740787200 - 600 and coalesce(isTestOrder, false) = false
