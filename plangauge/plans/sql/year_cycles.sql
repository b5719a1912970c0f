-- The three planning cycles of 2025.
-- uses: planning_cycles
SELECT ciclo AS periodo, place, opens, closes FROM planning_cycles WHERE year(opens) = 2025
