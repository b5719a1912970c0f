-- One row per undeleted work plan and business day of 2023 to 2026.
-- uses: named_plans
SELECT named_plans.*, worked_on,
       worked_on::TEXT IN ('2025-04-18', '2025-06-19', '2026-04-03', '2026-06-04') AS movable
FROM named_plans
JOIN (SELECT DATE '2023-01-01' + range::INT AS worked_on FROM range(1461))
  ON worked_on >= first_day AND worked_on <= last_day
WHERE active AND isodow(worked_on) <= 5
  AND strftime(worked_on, '%m-%d') NOT IN
      ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '11-20', '12-25')
