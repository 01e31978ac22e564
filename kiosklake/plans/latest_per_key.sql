-- Newest version of every order document by arrival.
select id, _ts, type, locationId, guestCount, bronze_path from order_docs
qualify row_number() over (partition by id order by _ts desc, bronze_path) = 1
