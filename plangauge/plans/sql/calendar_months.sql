-- The months of 2025.
SELECT strftime(make_date(2025, range, 1), '%Y-%m') AS periodo,
       make_date(2025, range, 1) AS opens, last_day(make_date(2025, range, 1)) AS closes
FROM range(1, 13)
