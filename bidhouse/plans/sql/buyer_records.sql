-- Every buyer received. Those of the full export have no record_id and no delivered_on.
SELECT record_id, delivered_on, nullif(COLUMNS(* EXCLUDE (record_id, delivered_on)), '')
FROM buyer_deliveries
UNION ALL BY NAME
SELECT * FROM bronze_buyers
