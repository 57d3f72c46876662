WITH days AS (
    SELECT unnest(generate_series(min(ledger_date) - 366, max(ledger_date) + 732, INTERVAL 1 DAY))::DATE AS d
    FROM ledger_content
)
SELECT d AS "date",
       year(d)::INT AS "year",
       month(d)::INT AS "month",
       monthname(d) AS monthname,
       day(d)::INT AS "day",
       dayofyear(d)::INT AS dayofyear,
       dayname(d) AS weekdayname,
       week(d)::INT AS calendarweek,
       strftime(d, '%d. %m. %Y') AS formatteddate,
       format('Q{}', quarter(d)) AS quartal,
       format('{}/Q{}', strftime(d, '%Y'), quarter(d)) AS yearquartal,
       strftime(d, '%Y/%m') AS yearmonth,
       strftime(d, '%G/%V') AS yearcalendarweek,
       if(isodow(d) >= 6, 'Weekend', 'Weekday') AS weekend,
       -- Fixed holidays and seasons, as month and day.
       if(md IN ('0101', '0704', '1225', '1226'), 'Holiday', 'No holiday') AS americanholiday,
       if(md IN ('0101', '0106', '0501', '0815', '1101', '1208', '1225', '1226'), 'Holiday', 'No holiday')
           AS austrianholiday,
       if(md IN ('0101', '0701', '1225', '1226'), 'Holiday', 'No holiday') AS canadianholiday,
       CASE WHEN md <= '0106' OR md >= '1226' THEN 'Winter break'
            WHEN md BETWEEN '0701' AND '0831' THEN 'Summer break'
            WHEN md >= '1115' THEN 'Christmas season'
            ELSE 'Normal' END AS period,
       date_trunc('week', d)::DATE AS cwstart,
       date_trunc('week', d)::DATE + 6 AS cwend,
       date_trunc('month', d)::DATE AS monthstart,
       last_day(d) AS monthend
FROM (SELECT d, strftime(d, '%m%d') AS md FROM days)
