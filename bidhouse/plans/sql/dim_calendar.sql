-- The calendar as of the export date, without its load time.
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_int,
    d::DATE AS calendar_date,
    year(d)::INTEGER AS calendar_year,
    monthname(d) AS calendar_month,
    month(d)::INTEGER AS month_of_year,
    dayname(d) AS calendar_day,
    (dayofweek(d) + 1)::INTEGER AS day_of_week,
    isodow(d)::INTEGER AS day_of_week_start_monday,
    if(dayname(d) IN ('Saturday', 'Sunday'), 'N', 'Y') AS is_week_day,
    day(d)::INTEGER AS day_of_month,
    if(day(d + INTERVAL 1 DAY) = 1, 'Y', 'N') AS is_last_day_of_month,
    dayofyear(d)::INTEGER AS day_of_year,
    week(d)::INTEGER AS week_of_year_iso,
    quarter(d)::INTEGER AS quarter_of_year
FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
