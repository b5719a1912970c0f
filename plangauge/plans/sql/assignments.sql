-- Who is linked to which delivery in 2025.
-- uses: staffed_plans, delivery_links
FROM staffed_plans JOIN delivery_links USING (plan_id)
