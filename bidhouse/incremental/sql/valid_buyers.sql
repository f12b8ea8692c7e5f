-- Every valid buyer record received. Those of the full export have no record_id or delivered_on.
SELECT * FROM buyer_deliveries
WHERE id <> '' AND name <> '' AND username <> '' AND contains(email, '@')
UNION ALL BY NAME
SELECT * FROM silver_buyers
