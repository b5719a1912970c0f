-- Each link's exact hours in 2025.
-- uses: year_hours, delivery_links
SELECT *, available * fraction AS allotted FROM year_hours JOIN delivery_links USING (plan_id)
