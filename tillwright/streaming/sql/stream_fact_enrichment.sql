-- Each distinct order update as a fact line, marked if it is unmatched.
-- uses: enriched_updates
SELECT * EXCLUDE (changed_at, received_at), customer_name IS NULL OR category IS NULL AS quarantined
FROM enriched_updates
