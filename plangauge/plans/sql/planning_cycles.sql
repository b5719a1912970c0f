-- The four-month cycles of 2024 and 2025.
SELECT range AS place, concat(2024 + range // 3, '-Q', range % 3 + 1) AS ciclo,
       make_date(2024 + range // 3, range % 3 * 4 + 1, 1) AS opens,
       last_day(make_date(2024 + range // 3, range % 3 * 4 + 4, 1)) AS closes
FROM range(6)
