SELECT paris_date, CAST(strftime(paris_date, '%Y%m%d') AS INTEGER) AS key_date,
    CAST(year(paris_date) AS INTEGER) AS year, CAST(month(paris_date) AS INTEGER) AS month,
    CAST(day(paris_date) AS INTEGER) AS day, CAST(isodow(paris_date) - 1 AS INTEGER) AS weekday,
    dayname(paris_date) AS day_name, CAST(quarter(paris_date) AS INTEGER) AS quarter
FROM (SELECT paris_date FROM trips UNION SELECT paris_date FROM purchases)
