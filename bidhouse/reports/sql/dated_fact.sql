-- The fact rows that lie inside the calendar, with its attributes.
SELECT * FROM gold_transactions JOIN dim_calendar ON calendar_date = date_transaction
