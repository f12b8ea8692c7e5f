SELECT
    h::INTEGER AS hour_of_day,
    count(*) FILTER (isodow(datetime) = 1) AS monday,
    count(*) FILTER (isodow(datetime) = 2) AS tuesday,
    count(*) FILTER (isodow(datetime) = 3) AS wednesday,
    count(*) FILTER (isodow(datetime) = 4) AS thursday,
    count(*) FILTER (isodow(datetime) = 5) AS friday,
    count(*) FILTER (isodow(datetime) = 6) AS saturday,
    count(*) FILTER (isodow(datetime) = 7) AS sunday
FROM range(24) AS hours(h)
LEFT JOIN dated_fact ON hour(datetime) = h
GROUP BY h
