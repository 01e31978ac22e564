-- Order documents not flagged as tests.
select id, _ts, isTestOrder from order_docs where coalesce(isTestOrder, false) = false
