-- The undeleted work plans of 2025 that name a person.
-- uses: named_plans
FROM named_plans WHERE active AND in_period AND id_servidor IS NOT NULL
